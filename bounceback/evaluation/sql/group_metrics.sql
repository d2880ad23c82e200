-- uses: grouped_outcomes
SELECT model_name, dimension, subgroup,
       count(*) AS n_stays,
       count(DISTINCT subject_id) AS n_patients,
       sum(label)::BIGINT AS n_readmitted,
       avg(risk) AS mean_risk,
       avg((risk - label) ** 2) AS brier,
       -avg(ln(greatest(if(label = 1, risk, 1 - risk), 1e-6))) AS log_loss,
       avg(abs(bin_gap)) AS calibration_error,
       (sum(mid_rank * label) - n_readmitted * (n_readmitted + 1) / 2)
           / nullif(n_readmitted * (n_stays - n_readmitted), 0) AS auc,
       avg((risk < 0.2)::INT) FILTER (label = 1) AS false_negative_rate,
       avg((risk >= 0.2)::INT) FILTER (label = 0) AS false_positive_rate
FROM (
    SELECT *,
           (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mid_rank,
           avg(risk - label) OVER (PARTITION BY model_name, dimension, subgroup, bin) AS bin_gap
    FROM grouped_outcomes
    WINDOW by_risk AS (PARTITION BY model_name, dimension, subgroup ORDER BY risk)
)
GROUP BY model_name, dimension, subgroup
