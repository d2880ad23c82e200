-- uses: coded_diagnoses, eligible_stays
SELECT hadm_id, seq_num, icd_code, icd_version, icd10_code
FROM coded_diagnoses
SEMI JOIN eligible_stays USING (hadm_id)
WHERE icd10_code IS NOT NULL
