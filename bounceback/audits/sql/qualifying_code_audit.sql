-- uses: coded_diagnoses, qualifying_stays
WITH readings AS (
    SELECT hadm_id, icd_version, icd_code,
           [
               CASE WHEN starts_with(code, '250') THEN 9 WHEN left(code, 3) BETWEEN 'E08' AND 'E13' THEN 10 END
               FOR code IN [icd_code, normalised_code]
           ] AS diabetes_in
    FROM coded_diagnoses
)
SELECT icd_version, icd_code,
       CASE
           WHEN diabetes_in[1] = icd_version THEN 'qualifies'
           WHEN diabetes_in[2] = icd_version THEN 'misspelt'
           WHEN diabetes_in[2] IS NOT NULL THEN 'wrong_version'
       END AS verdict,
       count(DISTINCT hadm_id) AS n_stays,
       count(DISTINCT hadm_id) FILTER (hadm_id NOT IN (SELECT hadm_id FROM qualifying_stays)) AS n_stays_missed
FROM readings
WHERE verdict IS NOT NULL
GROUP BY icd_version, icd_code, verdict
