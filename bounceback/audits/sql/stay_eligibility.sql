-- uses: diabetic_stays
SELECT hadm_id, subject_id, diabetic,
       deathtime IS NULL AS no_death_time,
       hospital_expire_flag IS NOT DISTINCT FROM 0 AS expire_flag_zero,
       regexp_matches(upper(discharge_location), 'HOSPICE|DIED') IS NOT TRUE AS not_hospice_or_died,
       CASE false
           WHEN diabetic THEN 'diabetic'
           WHEN no_death_time THEN 'no_death_time'
           WHEN expire_flag_zero THEN 'expire_flag_zero'
           WHEN not_hospice_or_died THEN 'not_hospice_or_died'
       END AS excluded_by
FROM (SELECT *, hadm_id IN (SELECT hadm_id FROM diabetic_stays) AS diabetic FROM admissions)
