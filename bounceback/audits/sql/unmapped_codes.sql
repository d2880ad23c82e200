-- uses: coded_diagnoses, eligible_stays, translate_diagnoses
SELECT icd_version, normalised_code,
       count(*) AS n_rows,
       count(DISTINCT hadm_id) AS n_stays,
       count(DISTINCT hadm_id) FILTER (hadm_id NOT IN (SELECT hadm_id FROM translate_diagnoses))
           AS n_stays_without_codes
FROM coded_diagnoses
SEMI JOIN eligible_stays USING (hadm_id)
WHERE icd10_code IS NULL
GROUP BY icd_version, normalised_code
