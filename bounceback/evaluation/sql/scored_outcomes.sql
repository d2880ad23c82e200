-- uses: readmission_cohort, patient_split, stay_subgroups
SELECT DISTINCT ON (model_name, hadm_id)
       model_name, hadm_id, c.subject_id, dischtime, risk, c.readmitted_30d, split, g.race, gender, age_band
FROM risk_scores
JOIN readmission_cohort c USING (hadm_id)
JOIN patient_split USING (hadm_id)
JOIN stay_subgroups g USING (hadm_id)
WHERE risk BETWEEN 0 AND 1
ORDER BY model_name, hadm_id, scored_at DESC, score_id DESC
