-- uses: eligible_stays
WITH names AS (
    SELECT hadm_id, lower(regexp_replace(drug, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name
    FROM prescriptions
), sets AS (
    SELECT hadm_id, list(DISTINCT name) AS drugs FROM names WHERE name <> '' GROUP BY hadm_id
), pairs AS (
    SELECT hadm_id,
           lag(hadm_id) OVER timeline AS previous_hadm_id,
           coalesce(drugs, []) AS own,
           coalesce(lag(drugs) OVER timeline, []) AS previous
    FROM eligible_stays
    LEFT JOIN sets USING (hadm_id)
    WINDOW timeline AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)
SELECT hadm_id, previous_hadm_id,
       len(own) - len(list_intersect(own, previous)) AS n_started,
       len(previous) - len(list_intersect(own, previous)) AS n_stopped,
       len(list_intersect(own, previous)) AS n_continued
FROM pairs
WHERE previous_hadm_id IS NOT NULL
