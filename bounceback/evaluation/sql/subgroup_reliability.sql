-- uses: grouped_outcomes
SELECT model_name, dimension, subgroup, bin, n AS n_stays, mean_risk, k / n AS observed_rate,
       if(k = 0, 0, (2 * k + z * z - z * sqrt(z * z + 4 * k * (n - k) / n)) / (2 * (n + z * z))) AS rate_low,
       if(k = n, 1, (2 * k + z * z + z * sqrt(z * z + 4 * k * (n - k) / n)) / (2 * (n + z * z))) AS rate_high
FROM (
    SELECT model_name, dimension, subgroup, bin,
           count(*) AS n, sum(label) AS k, avg(risk) AS mean_risk, 1.96::DOUBLE AS z
    FROM grouped_outcomes
    WHERE dimension IN ('race', 'gender', 'age_band')
    GROUP BY ALL
)
