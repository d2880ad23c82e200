-- uses: scored_outcomes
SELECT DISTINCT
       model_name,
       risk AS threshold,
       (sum(readmitted_30d) OVER flagged)::BIGINT AS true_positives,
       (sum(1 - readmitted_30d) OVER flagged)::BIGINT AS false_positives,
       true_positives / nullif(sum(readmitted_30d) OVER model, 0) AS sensitivity,
       false_positives / nullif(sum(1 - readmitted_30d) OVER model, 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision
FROM scored_outcomes
WINDOW model AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY risk DESC)
