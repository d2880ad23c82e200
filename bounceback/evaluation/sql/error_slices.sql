-- uses: scored_outcomes, numeric_features
WITH flags AS (
    SELECT hadm_id, feature FROM numeric_features WHERE number = 1 AND regexp_matches(feature, '^(elix|on)_')
), slices AS (
    SELECT hadm_id, a.feature AS flag_a, nullif(b.feature, a.feature) AS flag_b
    FROM flags a
    JOIN flags b USING (hadm_id)
    WHERE a.feature <= b.feature
)
SELECT model_name, flag_a, flag_b,
       count(*) AS n_stays,
       avg(risk) AS mean_risk,
       avg(readmitted_30d) AS observed_rate,
       avg((risk - readmitted_30d) ** 2) AS brier,
       brier / nullif(any_value(model_brier), 0) AS brier_ratio,
       count(*) FILTER (readmitted_30d = 1 AND risk < 0.2) AS n_missed,
       n_stays < 30 AS small_group
FROM (
    SELECT *, avg((risk - readmitted_30d) ** 2) OVER (PARTITION BY model_name) AS model_brier FROM scored_outcomes
)
JOIN slices USING (hadm_id)
GROUP BY model_name, flag_a, flag_b
