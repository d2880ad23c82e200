-- uses: eligible_stays
SELECT stay.hadm_id,
       earlier.hadm_id AS prior_hadm_id,
       earlier.admission_type AS prior_type,
       earlier.admittime AS prior_admittime,
       earlier.dischtime AS prior_dischtime
FROM eligible_stays stay
JOIN admissions earlier USING (subject_id)
WHERE earlier.hadm_id <> stay.hadm_id AND earlier.dischtime <= stay.admittime
