-- uses: key_lab_items, eligible_stays
SELECT analyte,
       CASE
           WHEN result.hadm_id IS NULL THEN 'no_stay'
           WHEN stay.hadm_id IS NULL THEN 'outside_cohort'
           WHEN valuenum IS NULL THEN 'no_number'
           WHEN charttime IS NULL OR dischtime IS NULL THEN 'no_time'
           WHEN charttime > dischtime THEN 'after_discharge'
           WHEN charttime < admittime THEN 'before_admission'
           ELSE 'during_stay'
       END AS fate,
       count(*) AS n_results,
       count(DISTINCT result.hadm_id) AS n_stays,
       count(*) / sum(count(*)) OVER (PARTITION BY analyte) AS share
FROM (SELECT DISTINCT * FROM labevents) result
JOIN key_lab_items USING (itemid)
LEFT JOIN eligible_stays stay ON stay.hadm_id = result.hadm_id
GROUP BY analyte, fate
