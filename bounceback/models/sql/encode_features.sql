-- uses: feature_table, numeric_features, patient_split
WITH training AS (
    SELECT hadm_id FROM patient_split WHERE split = 'train'
), measured AS (
    SELECT *, regexp_matches(feature, '^(elix|on)_') AS is_flag
    FROM numeric_features
    WHERE hadm_id IS NOT NULL AND feature <> 'readmitted_30d'
), quartiles AS (
    SELECT feature, quantile_cont(number, [0.25, 0.5, 0.75]) AS q
    FROM measured
    SEMI JOIN training USING (hadm_id)
    GROUP BY feature
), texts AS (
    UNPIVOT (SELECT hadm_id, admission_type, race, insurance, gender FROM feature_table)
    ON admission_type, race, insurance, gender INTO NAME feature VALUE category
)
SELECT hadm_id, feature AS input_name, coalesce(number, 0) AS value FROM measured WHERE is_flag
UNION ALL
SELECT hadm_id, feature || '_missing', (number IS NULL)::DOUBLE FROM measured WHERE NOT is_flag
UNION ALL
SELECT hadm_id, feature, greatest(-5, least(5, coalesce((number - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]), 0)))
FROM measured
LEFT JOIN quartiles USING (feature)
WHERE NOT is_flag
UNION ALL
SELECT hadm_id, feature || '=' || category, 1
FROM texts
SEMI JOIN (FROM texts SEMI JOIN training USING (hadm_id)) USING (feature, category)
