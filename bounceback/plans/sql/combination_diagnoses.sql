-- uses: coded_diagnoses, eligible_stays, translate_diagnoses
WITH flagged AS (
    SELECT DISTINCT regexp_replace(icd9cm, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS icd9cm,
                    regexp_replace(icd10cm, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS part
    FROM gem
    WHERE combination = '1' AND icd10cm IS NOT NULL
),
parts AS (FROM flagged QUALIFY count(*) OVER (PARTITION BY icd9cm) >= 2),
bills AS (
    SELECT hadm_id, icd9cm, part
    FROM coded_diagnoses
    SEMI JOIN eligible_stays USING (hadm_id)
    JOIN parts ON icd9cm = normalised_code AND icd_version IS DISTINCT FROM 10
),
held AS (
    SELECT hadm_id, icd10_code AS part, true AS is_held FROM translate_diagnoses
    UNION
    SELECT hadm_id, part, true FROM bills
),
touched AS (SELECT DISTINCT hadm_id, icd9cm FROM held JOIN parts USING (part))
SELECT t.hadm_id,
       t.icd9cm,
       count(*) AS n_parts,
       count(is_held) AS n_held,
       n_held = n_parts AS complete,
       EXISTS (FROM bills b WHERE b.hadm_id = t.hadm_id AND b.icd9cm = t.icd9cm) AS billed,
       coalesce(string_agg(p.part, ',' ORDER BY p.part) FILTER (is_held IS NULL), '') AS missing_codes
FROM touched t
JOIN parts p USING (icd9cm)
LEFT JOIN held h ON h.hadm_id = t.hadm_id AND h.part = p.part
GROUP BY t.hadm_id, t.icd9cm
