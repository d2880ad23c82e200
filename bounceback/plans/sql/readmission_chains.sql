-- uses: readmission_cohort
SELECT first(hadm_id ORDER BY admittime, hadm_id) AS index_hadm_id,
       subject_id, last_hadm_id,
       min(admittime) AS first_admittime,
       max(admittime) AS last_admittime,
       count(*) - 1 AS n_readmissions
FROM (
    SELECT *,
           first_value(if(readmitted_30d = 0, hadm_id, NULL) IGNORE NULLS) OVER (
               PARTITION BY subject_id ORDER BY admittime, hadm_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           ) AS last_hadm_id
    FROM readmission_cohort
)
GROUP BY subject_id, last_hadm_id
HAVING count(*) > 1
