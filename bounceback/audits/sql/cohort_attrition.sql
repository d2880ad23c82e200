-- uses: diabetic_stays, eligible_stays
WITH steps (step, rule, n_stays, n_patients) AS (
    SELECT 1, 'all', count(*), count(DISTINCT subject_id) FROM admissions
    UNION ALL
    SELECT 2, 'diabetic', count(*), count(DISTINCT subject_id) FROM diabetic_stays
    UNION ALL
    SELECT 3, 'no_death_time', count(*), count(DISTINCT subject_id) FROM diabetic_stays WHERE deathtime IS NULL
    UNION ALL
    SELECT 4, 'expire_flag_zero', count(*), count(DISTINCT subject_id)
    FROM diabetic_stays
    WHERE deathtime IS NULL AND hospital_expire_flag = 0
    UNION ALL
    SELECT 5, 'not_hospice_or_died', count(*), count(DISTINCT subject_id) FROM eligible_stays
)
SELECT *, coalesce(lag(n_stays) OVER (ORDER BY step) - n_stays, 0) AS n_dropped FROM steps
