-- uses: scored_outcomes
SELECT model_name,
       least(floor(risk * 10), 9)::INT AS bin,
       count(*) AS n_stays,
       sum(readmitted_30d)::BIGINT AS n_readmitted,
       avg(risk) AS mean_risk,
       avg(readmitted_30d) AS observed_rate
FROM scored_outcomes
GROUP BY model_name, bin
