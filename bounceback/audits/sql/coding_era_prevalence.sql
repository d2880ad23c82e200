-- uses: translate_diagnoses, unsuppressed_categories, reported_categories
WITH eras AS (
    SELECT hadm_id,
           CASE count(*)
               WHEN count(*) FILTER (icd_version = 9) THEN 'icd9'
               WHEN count(*) FILTER (icd_version = 10) THEN 'icd10'
               ELSE 'mixed'
           END AS era
    FROM diagnoses_icd
    SEMI JOIN translate_diagnoses USING (hadm_id)
    GROUP BY hadm_id
)
SELECT era, category, count(*) AS n_stays, count(weight) AS n_flagged, n_flagged / n_stays AS prevalence
FROM (SELECT *, unnest((SELECT list(category) FROM reported_categories)) AS category FROM eras)
LEFT JOIN unsuppressed_categories USING (hadm_id, category)
GROUP BY era, category
