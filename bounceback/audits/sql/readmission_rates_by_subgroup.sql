-- uses: readmission_cohort, stay_subgroups
SELECT g.race, gender, age_band,
       count(*) AS n_stays,
       count(DISTINCT subject_id) AS n_patients,
       sum(readmitted_30d)::BIGINT AS n_readmitted,
       n_readmitted / n_stays AS readmission_rate,
       n_stays < 30 AS small_group
FROM readmission_cohort
JOIN stay_subgroups g USING (hadm_id)
GROUP BY CUBE (g.race, gender, age_band)
HAVING count(*) > 0
