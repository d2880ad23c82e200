-- uses: eligible_stays, classified_orders, lab_summaries
WITH orders AS (
    SELECT hadm_id, starttime, try_cast(dose_val_rx AS DOUBLE) AS dose
    FROM classified_orders
    JOIN eligible_stays USING (hadm_id)
    WHERE is_insulin
      AND starttime <= dischtime
      AND upper(trim(dose_unit_rx, ' ')) = 'UNIT'
      AND regexp_full_match(dose_val_rx, ' *[0-9]+(\.[0-9]+)? *')
), doses AS (
    SELECT hadm_id,
           first(dose ORDER BY starttime, dose DESC) AS first_dose,
           last(dose ORDER BY starttime, dose) AS last_dose
    FROM orders
    GROUP BY hadm_id
)
SELECT hadm_id, first_dose, last_dose,
       CASE sign(last_dose - first_dose) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'steady' END AS dose_change,
       value_change AS creatinine_change,
       coalesce(dose_change = 'steady' AND value_change > 0, false) AS flagged
FROM doses
LEFT JOIN (FROM lab_summaries WHERE analyte = 'creatinine') USING (hadm_id)
