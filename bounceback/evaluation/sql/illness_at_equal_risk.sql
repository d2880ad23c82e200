-- uses: scored_outcomes, comorbidity_index
SELECT model_name, decile, race,
       count(*) AS n_stays,
       avg(risk) AS mean_risk,
       avg(readmitted_30d) AS observed_rate,
       count(n_comorbidities) AS n_coded,
       avg(n_comorbidities) AS mean_comorbidities
FROM (
    SELECT *, (1 + 10 * (rank() OVER (model ORDER BY risk) - 1) // count(*) OVER model)::INT AS decile
    FROM scored_outcomes
    WINDOW model AS (PARTITION BY model_name)
)
LEFT JOIN comorbidity_index USING (hadm_id)
GROUP BY ALL
