-- uses: eligible_stays, prior_stays
SELECT hadm_id,
       count(prior_hadm_id) AS prior_admission_count,
       min(date_sub('day', prior_dischtime, admittime)) AS days_since_last_discharge
FROM eligible_stays
LEFT JOIN prior_stays USING (hadm_id)
GROUP BY hadm_id
