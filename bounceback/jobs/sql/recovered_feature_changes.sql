-- uses: comorbidity_flags, prefix_comorbidities, reported_categories, medication_features, misspelt_drug_recovery
WITH exact_flags AS (
    SELECT hadm_id, flag FROM (UNPIVOT comorbidity_flags ON COLUMNS('elix_') INTO NAME flag VALUE is_set) WHERE is_set
    UNION ALL
    SELECT hadm_id, flag FROM (UNPIVOT medication_features ON COLUMNS('^on_') INTO NAME flag VALUE is_set) WHERE is_set
),
recovered_flags AS (
    SELECT hadm_id, 'elix_' || lower(category) AS flag
    FROM prefix_comorbidities
    WHERE NOT suppressed AND (category = 'LIVER' OR category IN (FROM reported_categories))
    UNION ALL
    SELECT hadm_id, flag
    FROM (UNPIVOT misspelt_drug_recovery ON COLUMNS('^on_') INTO NAME flag VALUE is_set)
    WHERE is_set
)
SELECT hadm_id, string_agg(flag, ',' ORDER BY flag) AS changed_columns
FROM ((FROM exact_flags EXCEPT FROM recovered_flags) UNION ALL (FROM recovered_flags EXCEPT FROM exact_flags))
GROUP BY hadm_id
