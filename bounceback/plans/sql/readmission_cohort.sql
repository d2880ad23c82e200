-- uses: eligible_stays
SELECT *,
       lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS next_admittime,
       next_admittime::DATE - dischtime::DATE AS days_to_next_admission,
       coalesce(days_to_next_admission <= 30, false)::INT AS readmitted_30d
FROM eligible_stays
