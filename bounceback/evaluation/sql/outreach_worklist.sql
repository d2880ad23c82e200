-- uses: scored_outcomes
SELECT *,
       (row_number() OVER (weekly ORDER BY risk DESC, hadm_id))::INT AS rank,
       count(*) OVER weekly AS n_discharged
FROM (
    SELECT DISTINCT ON (model_name, week_start, subject_id)
           model_name, date_trunc('week', dischtime)::DATE AS week_start, subject_id, hadm_id, risk
    FROM scored_outcomes
    WHERE dischtime IS NOT NULL
    ORDER BY risk DESC, hadm_id
)
WINDOW weekly AS (PARTITION BY model_name, week_start)
QUALIFY rank <= ceil(n_discharged / 10)
