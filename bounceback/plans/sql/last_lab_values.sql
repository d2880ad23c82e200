-- uses: results_by_discharge
SELECT hadm_id,
       last(valuenum ORDER BY charttime, valuenum) FILTER (analyte = 'hba1c') AS hba1c_last,
       last(valuenum ORDER BY charttime, valuenum) FILTER (analyte = 'glucose') AS glucose_last,
       last(valuenum ORDER BY charttime, valuenum) FILTER (analyte = 'creatinine') AS creatinine_last
FROM results_by_discharge
GROUP BY hadm_id
