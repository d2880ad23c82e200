-- uses: coded_diagnoses
SELECT DISTINCT hadm_id, category
FROM coded_diagnoses
JOIN code_map USING (icd10_code)
