-- uses: results_by_discharge
SELECT DISTINCT ON (hadm_id, analyte)
       * EXCLUDE (storetime, dischtime), date_sub('day', charttime, dischtime) AS age_days
FROM results_by_discharge
ORDER BY charttime DESC, valuenum DESC, labevent_id DESC
