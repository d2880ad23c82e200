SELECT labevent_id, result.subject_id, charttime,
       last(hadm_id ORDER BY admittime, hadm_id) AS linked_hadm_id,
       count(hadm_id) AS n_candidates
FROM (SELECT DISTINCT labevent_id, subject_id, charttime FROM labevents WHERE hadm_id IS NULL) result
LEFT JOIN admissions stay ON stay.subject_id = result.subject_id AND charttime BETWEEN admittime AND dischtime
GROUP BY ALL
