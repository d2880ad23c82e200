-- uses: eligible_stays, classified_orders
WITH orders_by_class AS (
    SELECT hadm_id, starttime, stoptime,
           unnest(['insulin', 'metformin', 'sulfonylurea']) AS drug_class,
           unnest([is_insulin, is_metformin, is_sulfonylurea]) AS belongs
    FROM classified_orders
), periods AS (
    SELECT DISTINCT hadm_id, drug_class,
           greatest(starttime, admittime) AS begins,
           least(coalesce(stoptime, dischtime), dischtime) AS ends
    FROM orders_by_class
    JOIN eligible_stays USING (hadm_id)
    WHERE belongs AND starttime IS NOT NULL AND dischtime IS NOT NULL AND begins < ends
), course_edges AS (
    SELECT hadm_id, drug_class, begins AS moment, -1 AS side
    FROM periods own
    WHERE NOT EXISTS (
        FROM periods other
        WHERE other.hadm_id = own.hadm_id AND other.drug_class = own.drug_class
          AND other.begins < own.begins AND own.begins <= other.ends
    )
    UNION
    SELECT hadm_id, drug_class, ends, 1
    FROM periods own
    WHERE NOT EXISTS (
        FROM periods other
        WHERE other.hadm_id = own.hadm_id AND other.drug_class = own.drug_class
          AND other.begins <= own.ends AND own.ends < other.ends
    )
)
SELECT hadm_id, drug_class,
       count(*) FILTER (side = 1) AS n_courses,
       min(moment) AS first_start,
       max(moment) AS last_stop,
       sum(side * epoch_us(moment)) / 3600e6 AS hours_covered,
       sum(side * epoch_us(moment)) / (epoch_us(dischtime) - epoch_us(admittime)) AS share_of_stay,
       max(moment) = dischtime AS on_at_discharge
FROM course_edges
JOIN eligible_stays USING (hadm_id)
GROUP BY hadm_id, drug_class, admittime, dischtime
