-- uses: numeric_features, readmission_cohort
SELECT feature,
       count(number) FILTER (readmitted_30d = 1) AS n_1,
       avg(number) FILTER (readmitted_30d = 1) AS mean_1,
       stddev_samp(number) FILTER (readmitted_30d = 1) AS sd_1,
       count(number) FILTER (readmitted_30d = 0) AS n_0,
       avg(number) FILTER (readmitted_30d = 0) AS mean_0,
       stddev_samp(number) FILTER (readmitted_30d = 0) AS sd_0,
       (mean_1 - mean_0) / nullif(sqrt((sd_1 * sd_1 + sd_0 * sd_0) / 2), 0) AS standardised_difference
FROM numeric_features
LEFT JOIN readmission_cohort USING (hadm_id)
WHERE feature <> 'readmitted_30d'
GROUP BY feature
