-- uses: readmission_cohort
SELECT count(*) AS n_stays,
       count(DISTINCT subject_id) AS n_patients,
       count(*) FILTER (readmitted_30d = 1) AS n_readmitted,
       avg(readmitted_30d) AS readmission_rate
FROM readmission_cohort
