-- uses: crosswalk_candidates
SELECT DISTINCT ON (icd9cm) *
FROM crosswalk_candidates
ORDER BY icd9cm, approximate NULLS LAST, icd10cm NULLS LAST
