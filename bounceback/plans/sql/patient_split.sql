-- uses: readmission_cohort
SELECT hadm_id, subject_id, readmitted_30d,
       CASE WHEN draw % 100 < 60 THEN 'train' WHEN draw % 100 < 80 THEN 'calibration' ELSE 'test' END AS split,
       if(split = 'train', draw // 100 % 5, NULL)::INT AS fold
FROM (SELECT *, ('0x' || left(sha256(subject_id::TEXT), 8))::BIGINT AS draw FROM readmission_cohort)
