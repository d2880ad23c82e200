-- uses: translate_diagnoses, unsuppressed_categories
SELECT hadm_id,
       count(*) FILTER (category = 'AIDS') > 0 AS elix_aids,
       count(*) FILTER (category = 'CHF') > 0 AS elix_chf,
       count(*) FILTER (category = 'CHRNLUNG') > 0 AS elix_chrnlung,
       count(*) FILTER (category = 'DM') > 0 AS elix_dm,
       count(*) FILTER (category = 'DMCX') > 0 AS elix_dmcx,
       count(*) FILTER (category = 'HTN_C') > 0 AS elix_htn_c,
       count(*) FILTER (category = 'METS') > 0 AS elix_mets,
       count(*) FILTER (category = 'RENLFAIL') > 0 AS elix_renlfail,
       count(*) FILTER (category = 'TUMOR') > 0 AS elix_tumor
FROM (SELECT DISTINCT hadm_id FROM translate_diagnoses)
LEFT JOIN unsuppressed_categories USING (hadm_id)
GROUP BY hadm_id
