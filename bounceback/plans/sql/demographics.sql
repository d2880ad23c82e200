-- uses: eligible_stays
SELECT hadm_id, gender, anchor_age,
       anchor_age + year(admittime) - anchor_year AS age_at_admission,
       anchor_age > 89 AS age_capped
FROM eligible_stays
JOIN patients USING (subject_id)
