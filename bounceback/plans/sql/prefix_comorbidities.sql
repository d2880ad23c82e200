-- uses: translate_diagnoses
WITH rules AS (
    SELECT icd10_code AS prefix, category FROM code_map
    UNION
    SELECT 'K7' || unnest(range(8)), 'LIVER'
),
winners AS (
    SELECT hadm_id, icd10_code, prefix, category
    FROM translate_diagnoses
    JOIN rules ON starts_with(icd10_code, prefix)
    QUALIFY length(prefix) = max(length(prefix)) OVER (PARTITION BY icd10_code)
),
found AS (
    SELECT hadm_id,
           category,
           count(DISTINCT icd10_code) AS n_codes,
           first(prefix ORDER BY length(prefix) DESC, prefix) AS prefix
    FROM winners
    GROUP BY hadm_id, category
)
SELECT *,
       EXISTS (
           FROM comorbidity_rules r
           JOIN found severe ON severe.category = r.suppressed_by
           WHERE r.category = f.category AND severe.hadm_id = f.hadm_id
       ) AS suppressed,
       NOT EXISTS (
           FROM translate_diagnoses t
           JOIN code_map m USING (icd10_code)
           WHERE t.hadm_id = f.hadm_id AND m.category = f.category
       ) AS recovered
FROM found f
