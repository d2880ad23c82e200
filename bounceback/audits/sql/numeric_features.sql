-- uses: feature_table
SELECT hadm_id, feature, if(isfinite(number), number, NULL) AS number
FROM (
    SELECT hadm_id, COLUMNS('^elix_|^on_|_last|^n_distinct|^prior_|^anchor_age|^readmitted')::DOUBLE
    FROM (FROM feature_table UNION ALL BY NAME SELECT NULL AS hadm_id)
)
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (hadm_id))))
