-- uses: eligible_stays, classified_orders
SELECT hadm_id,
       count(DISTINCT drug) AS n_distinct_medications,
       max(is_insulin) AS on_insulin,
       max(is_metformin) AS on_metformin,
       max(is_sulfonylurea) AS on_sulfonylurea
FROM classified_orders
SEMI JOIN eligible_stays USING (hadm_id)
GROUP BY hadm_id
