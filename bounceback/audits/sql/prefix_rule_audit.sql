-- uses: translate_diagnoses
WITH rules AS (
    SELECT icd10_code AS prefix, category FROM code_map
    UNION
    SELECT 'K7' || unnest(range(8)), 'LIVER'
),
fits AS (
    SELECT hadm_id, icd10_code, prefix, category,
           length(prefix) = max(length(prefix)) OVER (PARTITION BY icd10_code) AS wins,
           EXISTS (FROM code_map m WHERE m.icd10_code = t.icd10_code AND m.category = r.category) AS is_listed
    FROM translate_diagnoses t
    JOIN rules r ON starts_with(icd10_code, prefix)
)
SELECT prefix,
       category,
       count(DISTINCT icd10_code) AS n_fitting,
       count(DISTINCT icd10_code) FILTER (wins) AS n_won,
       count(DISTINCT hadm_id) FILTER (wins) AS n_stays,
       count(DISTINCT icd10_code) FILTER (wins AND NOT is_listed) AS n_unlisted,
       min(icd10_code) FILTER (wins AND NOT is_listed) AS first_unlisted,
       CASE WHEN prefix <> upper(prefix) OR regexp_matches(prefix, '^[\t-\r\x85\pZ]|\.|[\t-\r\x85\pZ]$')
                THEN 'malformed'
            WHEN n_fitting = 0 THEN 'idle'
            WHEN n_won = 0 THEN 'shadowed'
            WHEN n_unlisted > 0 THEN 'widening'
            ELSE 'listed'
       END AS status
FROM rules
LEFT JOIN fits USING (prefix, category)
GROUP BY prefix, category
