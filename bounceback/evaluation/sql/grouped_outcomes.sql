-- uses: scored_outcomes
SELECT model_name, subject_id, risk, readmitted_30d AS label,
       least(floor(risk * 10), 9)::INT AS bin,
       unnest(['all', 'split', 'race', 'gender', 'age_band']) AS dimension,
       unnest(['all', split, race, gender, age_band]) AS subgroup
FROM scored_outcomes
