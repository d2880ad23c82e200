-- uses: eligible_stays, prior_stays
SELECT stay.hadm_id,
       count(*) FILTER (prior_dischtime >= admittime - INTERVAL 30 DAY) AS n_stays_30d,
       count(prior_hadm_id) AS n_stays_365d,
       count(*) FILTER (contains(upper(prior_type), 'EMER')) AS n_emergency_365d,
       sum(greatest(prior_dischtime::DATE - prior_admittime::DATE, 0))::BIGINT AS bed_days_365d
FROM eligible_stays stay
LEFT JOIN prior_stays ON prior_stays.hadm_id = stay.hadm_id AND prior_dischtime >= admittime - INTERVAL 365 DAY
GROUP BY stay.hadm_id
