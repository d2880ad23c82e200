WITH RECURSIVE stays AS (
    SELECT hadm_id, subject_id, admittime, greatest(admittime, dischtime) AS ends FROM admissions
), connected (hadm_id, member) AS (
    SELECT hadm_id, hadm_id FROM stays
    UNION
    SELECT connected.hadm_id, b.hadm_id
    FROM connected
    JOIN stays a ON a.hadm_id = member
    JOIN stays b ON b.subject_id = a.subject_id AND a.admittime <= b.ends AND b.admittime <= a.ends
)
SELECT connected.hadm_id, subject_id,
       first(member ORDER BY admittime, member) AS episode_id,
       min(admittime) AS episode_start,
       max(ends) AS episode_end,
       count(*) AS n_stays
FROM connected
JOIN stays ON stays.hadm_id = member
GROUP BY connected.hadm_id, subject_id
