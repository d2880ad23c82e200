WITH split AS (
    SELECT line_id, file_name,
           [
               nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] AS fields
    FROM admission_lines
), bodies AS (
    SELECT *, first_value(fields) OVER in_file AS header
    FROM split
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY row_number() OVER in_file > 1
), cells AS (
    SELECT line_id, file_name, len(fields) <> len(header) AS misshapen, name,
           fields[list_position(header, name)] AS cell,
           CASE
               WHEN name LIKE '%id' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS BIGINT) IS NOT NULL
               WHEN name LIKE '%flag' THEN cell SIMILAR TO '-?\d+' AND try_cast(cell AS INT) IS NOT NULL
               WHEN name LIKE '%time' THEN len(cell) = 19 AND try_cast(cell AS TIMESTAMP)::TEXT = cell
               ELSE true
           END AS well_formed
    FROM (SELECT *, unnest((SELECT list(column_name) FROM (DESCRIBE admissions))) AS name FROM bodies)
), lines AS (
    SELECT line_id, file_name,
           CASE
               WHEN misshapen THEN 'bad_shape'
               WHEN bool_or(cell IS NOT NULL AND well_formed IS NOT TRUE) THEN 'bad_value'
               WHEN bool_or(cell IS NULL AND name IN ('hadm_id', 'subject_id', 'admittime')) THEN 'missing_key'
               ELSE 'ok'
           END AS status,
           if(status = 'ok', map_from_entries(list((name, cell))), NULL) AS stay
    FROM cells
    GROUP BY line_id, file_name, misshapen
)
SELECT line_id, file_name, status,
       stay['hadm_id']::BIGINT AS hadm_id,
       stay['subject_id']::BIGINT AS subject_id,
       stay['admittime']::TIMESTAMP AS admittime,
       stay['dischtime']::TIMESTAMP AS dischtime,
       stay['deathtime']::TIMESTAMP AS deathtime,
       stay['admission_type'] AS admission_type,
       stay['admission_location'] AS admission_location,
       stay['discharge_location'] AS discharge_location,
       stay['insurance'] AS insurance,
       stay['race'] AS race,
       stay['hospital_expire_flag']::INT AS hospital_expire_flag
FROM lines
