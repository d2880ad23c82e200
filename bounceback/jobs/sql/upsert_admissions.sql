-- uses: ingest_admission_files
WITH winners AS (
    SELECT DISTINCT ON (hadm_id) parsed.* EXCLUDE (line_id, file_name, status), line_id AS source_line_id
    FROM ingest_admission_files parsed
    JOIN admission_lines USING (line_id)
    WHERE status = 'ok'
    ORDER BY received_at DESC, line_id DESC
), merged AS (
    FROM winners
    UNION ALL BY NAME
    FROM admissions ANTI JOIN winners USING (hadm_id)
), same AS (
    SELECT * EXCLUDE (source_line_id) FROM merged
    INTERSECT
    FROM admissions
)
SELECT * EXCLUDE (source_line_id),
       CASE
           WHEN hadm_id IN (SELECT hadm_id FROM same) THEN 'unchanged'
           WHEN hadm_id IN (SELECT hadm_id FROM admissions) THEN 'updated'
           ELSE 'inserted'
       END AS change,
       source_line_id
FROM merged
