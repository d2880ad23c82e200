-- uses: numeric_features
SELECT a.feature AS feature_a, b.feature AS feature_b,
       count(a.number + b.number) AS n_stays,
       nullif(corr(a.number, b.number), 'nan'::DOUBLE) AS correlation
FROM numeric_features a
JOIN numeric_features b ON a.hadm_id IS NOT DISTINCT FROM b.hadm_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
