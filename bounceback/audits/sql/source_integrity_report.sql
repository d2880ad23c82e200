WITH details AS (
    SELECT 'diagnoses_icd' AS table_name, subject_id, hadm_id, row_number() OVER (PARTITION BY t) AS copy
    FROM diagnoses_icd t
    UNION ALL
    SELECT 'labevents', subject_id, hadm_id, row_number() OVER (PARTITION BY t) FROM labevents t
    UNION ALL
    SELECT 'prescriptions', subject_id, hadm_id, row_number() OVER (PARTITION BY t) FROM prescriptions t
), detail_checks AS (
    SELECT table_name,
           count(copy) AS n_rows,
           count(copy) FILTER (p.subject_id IS NULL) AS unknown_patient,
           count(d.hadm_id) FILTER (a.hadm_id IS NULL) AS unknown_stay,
           count(*) FILTER (a.subject_id <> d.subject_id) AS wrong_patient,
           count(*) FILTER (copy > 1) AS repeated_row
    FROM (SELECT unnest(['diagnoses_icd', 'labevents', 'prescriptions']) AS table_name)
    LEFT JOIN details d USING (table_name)
    LEFT JOIN patients p ON p.subject_id = d.subject_id
    LEFT JOIN admissions a ON a.hadm_id = d.hadm_id
    GROUP BY table_name
), admission_checks AS (
    SELECT 'admissions' AS table_name,
           count(*) AS n_rows,
           count(*) FILTER (subject_id NOT IN (SELECT subject_id FROM patients)) AS unknown_patient,
           count(*) FILTER (dischtime IS NULL) AS no_discharge,
           count(*) FILTER (dischtime < admittime) AS discharge_before_admission,
           count(*) FILTER (hospital_expire_flag = if(deathtime IS NULL, 1, 0)) AS death_mismatch
    FROM admissions
)
SELECT table_name, check_name, n_rows, n_failed
FROM (
    UNPIVOT (FROM detail_checks UNION ALL BY NAME FROM admission_checks)
    ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME check_name VALUE n_failed
)
UNION ALL
SELECT 'prescriptions', 'stop_before_start', count(*), count(*) FILTER (stoptime < starttime) FROM prescriptions
