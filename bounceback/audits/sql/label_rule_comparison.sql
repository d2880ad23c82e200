-- uses: readmission_cohort, readmission_cohort_strict, all_cause_readmission
SELECT c.readmitted_30d AS cohort_label,
       s.readmitted_30d AS strict_label,
       a.readmitted_30d AS all_cause_label,
       coalesce(a.days_to_next_admission < 30, false)::INT AS under_30_label,
       count(*) AS n_stays,
       count(DISTINCT c.subject_id) AS n_patients
FROM readmission_cohort c
LEFT JOIN readmission_cohort_strict s USING (hadm_id)
JOIN all_cause_readmission a USING (hadm_id)
GROUP BY ALL
