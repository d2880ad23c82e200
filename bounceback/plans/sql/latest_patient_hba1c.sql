-- uses: eligible_stays
SELECT DISTINCT ON (stay.hadm_id)
       stay.hadm_id, labevent_id, charttime, valuenum AS hba1c,
       date_sub('day', charttime, dischtime) AS age_days,
       if(labevent_id IS NULL, NULL, result.hadm_id IS NOT DISTINCT FROM stay.hadm_id) AS from_this_stay
FROM eligible_stays stay
LEFT JOIN (FROM labevents WHERE itemid = 50852 AND isfinite(valuenum)) result
  ON result.subject_id = stay.subject_id AND charttime <= dischtime
ORDER BY stay.hadm_id, charttime DESC, valuenum DESC, labevent_id
