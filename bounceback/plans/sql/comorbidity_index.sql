-- uses: translate_diagnoses, unsuppressed_categories
SELECT hadm_id, count(category) AS n_comorbidities, coalesce(sum(weight), 0)::BIGINT AS readmit_index
FROM (SELECT DISTINCT hadm_id FROM translate_diagnoses)
LEFT JOIN unsuppressed_categories USING (hadm_id)
GROUP BY hadm_id
