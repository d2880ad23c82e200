-- uses: readmission_cohort
WITH exits AS (
    SELECT next_admittime IS NOT NULL AS returned,
           greatest(
               coalesce(days_to_next_admission, (SELECT max(admittime)::DATE FROM admissions) - dischtime::DATE), 0
           ) AS exit_day
    FROM readmission_cohort
    WHERE dischtime IS NOT NULL
), horizons AS (
    SELECT horizon::INT AS horizon_days,
           count(exit_day) AS n_at_risk,
           count(*) FILTER (returned AND exit_day = horizon) AS n_events
    FROM range(366) AS days (horizon)
    LEFT JOIN exits ON exit_day >= horizon
    GROUP BY horizon
)
SELECT *,
       sum(n_events) OVER so_far / nullif(max(n_at_risk) OVER (), 0) AS plain_rate,
       1 - product(1 - n_events / nullif(n_at_risk, 0)) OVER so_far AS adjusted_rate
FROM horizons
WINDOW so_far AS (ORDER BY horizon_days)
