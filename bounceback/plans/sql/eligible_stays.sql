-- uses: diabetic_stays
SELECT subject_id, hadm_id, admittime, dischtime, admission_type, race, insurance
FROM diabetic_stays
WHERE deathtime IS NULL
  AND hospital_expire_flag = 0
  AND regexp_matches(upper(discharge_location), 'HOSPICE|DIED') IS NOT TRUE
