-- uses: eligible_stays, prior_stays, stay_categories
SELECT hadm_id, category,
       count(prior_dischtime) > 0 AS preexisting,
       count(prior_dischtime) AS n_prior_stays,
       min(prior_dischtime) AS first_recorded
FROM stay_categories
SEMI JOIN eligible_stays USING (hadm_id)
LEFT JOIN (
    SELECT prior_stays.hadm_id, category, prior_dischtime
    FROM prior_stays
    JOIN stay_categories ON stay_categories.hadm_id = prior_hadm_id
) USING (hadm_id, category)
GROUP BY hadm_id, category
