-- uses: readmission_cohort
SELECT *, coalesce(days_to_next_admission <= horizon_days, false)::INT AS readmitted
FROM (SELECT unnest([30, 90]) AS horizon_days, * EXCLUDE (readmitted_30d) FROM readmission_cohort)
