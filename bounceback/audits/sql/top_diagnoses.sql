-- uses: coded_diagnoses, readmission_cohort
WITH counts AS (
    SELECT icd_version, normalised_code AS icd_code, count(*) AS n_stays, avg(readmitted_30d) AS readmission_rate
    FROM (SELECT DISTINCT hadm_id, icd_version, normalised_code FROM coded_diagnoses)
    JOIN readmission_cohort USING (hadm_id)
    WHERE normalised_code IS NOT NULL AND icd_version IN (9, 10)
    GROUP BY ALL
)
SELECT icd_version, icd_code,
       (row_number() OVER (PARTITION BY icd_version ORDER BY n_stays DESC, icd_code))::INT AS rank,
       long_title, n_stays, readmission_rate
FROM counts
LEFT JOIN d_icd_diagnoses USING (icd_version, icd_code)
QUALIFY rank <= 25
