-- uses: code_crosswalk
SELECT d.*, if(icd_version = 10, normalised_code, icd10cm) AS icd10_code
FROM (
    SELECT *,
           replace(upper(regexp_replace(icd_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '.', '')
               AS normalised_code
    FROM diagnoses_icd
) d
LEFT JOIN code_crosswalk ON icd9cm = normalised_code
