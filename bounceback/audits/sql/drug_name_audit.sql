-- uses: classified_orders, eligible_stays
SELECT drug_class, drug,
       count(*) AS n_rows,
       count(DISTINCT hadm_id) AS n_stays,
       count(DISTINCT hadm_id) FILTER (hadm_id IN (SELECT hadm_id FROM eligible_stays)) AS n_cohort_stays
FROM (
    SELECT hadm_id, drug,
           unnest([
               if(is_insulin, 'insulin', NULL),
               if(names_insulin AND NOT is_insulin, 'insulin_excluded', NULL),
               if(is_metformin, 'metformin', NULL),
               if(is_sulfonylurea, 'sulfonylurea', NULL)
           ]) AS drug_class
    FROM classified_orders
)
WHERE drug_class IS NOT NULL
GROUP BY drug_class, drug
