-- uses: qualifying_stays
SELECT * FROM admissions SEMI JOIN qualifying_stays USING (subject_id, hadm_id)
