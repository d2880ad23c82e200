-- uses: stay_categories, reported_categories
SELECT hadm_id, category, coalesce(readmit_weight, 0) AS weight
FROM stay_categories present
SEMI JOIN reported_categories USING (category)
LEFT JOIN comorbidity_rules USING (category)
WHERE NOT EXISTS (
    FROM stay_categories severe WHERE severe.hadm_id = present.hadm_id AND severe.category = suppressed_by
)
