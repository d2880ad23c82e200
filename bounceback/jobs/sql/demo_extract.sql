SELECT subject_id,
       (SELECT count(*) FROM admissions t WHERE t.subject_id = p.subject_id) AS n_admissions,
       (SELECT count(*) FROM diagnoses_icd t WHERE t.subject_id = p.subject_id) AS n_diagnoses,
       (SELECT count(*) FROM labevents t WHERE t.subject_id = p.subject_id) AS n_labevents,
       (SELECT count(*) FROM prescriptions t WHERE t.subject_id = p.subject_id) AS n_prescriptions
FROM (FROM patients ORDER BY sha256(subject_id::TEXT) LIMIT 100) p
