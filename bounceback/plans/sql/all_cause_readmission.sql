-- uses: eligible_stays
SELECT hadm_id, subject_id, next_hadm_id, next_admittime,
       next_admittime::DATE - dischtime::DATE AS days_to_next_admission,
       coalesce(days_to_next_admission <= 30, false)::INT AS readmitted_30d
FROM (
    SELECT *, lead(hadm_id) OVER timeline AS next_hadm_id, lead(admittime) OVER timeline AS next_admittime
    FROM admissions
    WINDOW timeline AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)
SEMI JOIN eligible_stays USING (hadm_id)
