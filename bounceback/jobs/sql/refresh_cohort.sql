-- uses: upsert_admissions, readmission_cohort, qualifying_stays
WITH rebuilt AS (
    SELECT subject_id, hadm_id, admittime, dischtime, admission_type, race, insurance,
           lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS next_admittime,
           next_admittime::DATE - dischtime::DATE AS days_to_next_admission,
           coalesce(days_to_next_admission <= 30, false)::INT AS readmitted_30d
    FROM upsert_admissions
    SEMI JOIN qualifying_stays USING (subject_id, hadm_id)
    WHERE deathtime IS NULL
      AND hospital_expire_flag = 0
      AND regexp_matches(upper(discharge_location), 'HOSPICE|DIED') IS NOT TRUE
)
SELECT hadm_id, if(was.hadm_id IS NULL, 'inserted', 'updated') AS change,
       now.subject_id, now.next_admittime, now.days_to_next_admission,
       was.readmitted_30d AS old_label, now.readmitted_30d AS new_label
FROM (FROM rebuilt EXCEPT FROM readmission_cohort) now
LEFT JOIN readmission_cohort was USING (hadm_id)
UNION ALL
SELECT hadm_id, 'deleted', subject_id, next_admittime, days_to_next_admission, readmitted_30d, NULL
FROM readmission_cohort
ANTI JOIN rebuilt USING (hadm_id)
