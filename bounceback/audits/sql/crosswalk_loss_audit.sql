-- uses: coded_diagnoses, eligible_stays, crosswalk_candidates, stay_categories, reported_categories
WITH present AS (
    FROM stay_categories SEMI JOIN eligible_stays USING (hadm_id)
), lost AS (
    SELECT hadm_id, category, normalised_code
    FROM coded_diagnoses
    SEMI JOIN eligible_stays USING (hadm_id)
    JOIN crosswalk_candidates ON icd9cm = normalised_code
    JOIN code_map ON code_map.icd10_code = icd10cm
    ANTI JOIN present USING (hadm_id, category)
    WHERE icd_version IS DISTINCT FROM 10
)
SELECT category, n_present, n_present + n_lost AS n_possible, n_lost, n_source_codes
FROM (
    SELECT category,
           (SELECT count(*) FROM present WHERE present.category = r.category) AS n_present,
           (SELECT count(DISTINCT hadm_id) FROM lost WHERE lost.category = r.category) AS n_lost,
           (SELECT count(DISTINCT normalised_code) FROM lost WHERE lost.category = r.category) AS n_source_codes
    FROM reported_categories r
)
