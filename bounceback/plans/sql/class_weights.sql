-- uses: patient_split
SELECT hadm_id, readmitted_30d,
       count(*) OVER () / count(DISTINCT readmitted_30d) OVER () / count(*) OVER (PARTITION BY readmitted_30d)
           AS weight
FROM patient_split
WHERE split = 'train'
