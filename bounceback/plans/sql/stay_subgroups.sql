-- uses: eligible_stays
SELECT hadm_id,
       coalesce(race, '(missing)') AS race,
       coalesce(gender, '(missing)') AS gender,
       CASE
           WHEN anchor_age >= 80 THEN '80+'
           WHEN anchor_age >= 65 THEN '65-79'
           WHEN anchor_age >= 50 THEN '50-64'
           WHEN anchor_age < 50 THEN 'under 50'
           ELSE '(missing)'
       END AS age_band
FROM eligible_stays
LEFT JOIN patients USING (subject_id)
