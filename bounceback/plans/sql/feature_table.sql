-- uses: readmission_cohort, comorbidity_flags, last_lab_values, medication_features, prior_utilization
SELECT * EXCLUDE (anchor_year)
FROM readmission_cohort
LEFT JOIN comorbidity_flags USING (hadm_id)
LEFT JOIN last_lab_values USING (hadm_id)
LEFT JOIN medication_features USING (hadm_id)
LEFT JOIN prior_utilization USING (hadm_id)
LEFT JOIN patients USING (subject_id)
