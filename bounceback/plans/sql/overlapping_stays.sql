WITH proper AS (FROM admissions WHERE dischtime > admittime)
SELECT a.hadm_id AS first_hadm_id, b.hadm_id AS second_hadm_id, subject_id,
       greatest(a.admittime, b.admittime) AS overlap_start,
       least(a.dischtime, b.dischtime) AS overlap_end,
       b.dischtime <= a.dischtime AS contained
FROM proper a
JOIN proper b USING (subject_id)
WHERE (a.admittime, a.hadm_id) < (b.admittime, b.hadm_id)
  AND a.admittime < b.dischtime
  AND b.admittime < a.dischtime
