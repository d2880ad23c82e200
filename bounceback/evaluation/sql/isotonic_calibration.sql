-- uses: scored_outcomes
WITH points AS (
    SELECT model_name, risk, sum(readmitted_30d) AS k, count(*) AS n,
           sum(sum(readmitted_30d)) OVER so_far AS k_so_far,
           sum(count(*)) OVER so_far AS n_so_far
    FROM scored_outcomes
    WHERE split = 'calibration'
    GROUP BY model_name, risk
    WINDOW so_far AS (PARTITION BY model_name ORDER BY risk)
), knots AS (
    -- The fit at a point is the greatest, over starts up to it, of the least mean over ends from it on.
    SELECT model_name, knot, max(least_mean) AS fitted
    FROM (
        SELECT model_name, b.risk AS knot,
               min((b.k_so_far - a.k_so_far + a.k) / (b.n_so_far - a.n_so_far + a.n))
                   OVER (PARTITION BY model_name, a.risk ORDER BY b.risk DESC) AS least_mean
        FROM points a
        JOIN points b USING (model_name)
        WHERE a.risk <= b.risk
    )
    GROUP BY ALL
)
SELECT s.model_name, hadm_id, split, risk,
       coalesce(
           below.fitted + (above.fitted - below.fitted) * (risk - below.knot) / nullif(above.knot - below.knot, 0),
           below.fitted,
           above.fitted
       ) AS calibrated_risk
FROM scored_outcomes s
ASOF LEFT JOIN knots below ON s.model_name = below.model_name AND risk >= below.knot
ASOF LEFT JOIN knots above ON s.model_name = above.model_name AND risk <= above.knot
