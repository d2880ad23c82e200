WITH split AS (
    SELECT line_id, file_name,
           [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] AS fields
    FROM admission_lines
), headers AS (
    SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS header FROM split GROUP BY file_name
), expected AS (
    SELECT column_name FROM (DESCRIBE admissions)
), listed AS (
    SELECT file_name, header, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name FROM headers
    UNION ALL
    SELECT file_name, header, NULL, column_name FROM headers JOIN expected ON NOT list_contains(header, column_name)
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell
    FROM split
    JOIN headers USING (file_name)
    WHERE line_id <> header_id AND len(fields) = len(header)
), profiles AS (
    SELECT file_name, position, count(*) AS n,
           count(*) FILTER (cell SIMILAR TO '-?\d+' AND try_cast(cell AS BIGINT) IS NOT NULL) AS n_ids,
           count(*) FILTER (len(cell) = 19 AND try_cast(cell AS TIMESTAMP)::TEXT = cell) AS n_times
    FROM cells
    WHERE cell <> ''
    GROUP BY ALL
)
SELECT file_name, position, column_name,
       CASE
           WHEN position IS NULL THEN 'missing'
           WHEN column_name = '' THEN 'unnamed'
           WHEN list_position(header, column_name) < position THEN 'repeated'
           WHEN column_name IN (FROM expected) THEN 'bound'
           ELSE 'extra'
       END AS role,
       coalesce(n, 0) AS n_values,
       CASE WHEN n_ids > n / 2 THEN 'bigint' WHEN n_times > n / 2 THEN 'timestamp' WHEN n > 0 THEN 'string' END
           AS detected_type,
       CASE detected_type WHEN 'bigint' THEN n - n_ids WHEN 'timestamp' THEN n - n_times ELSE 0 END AS n_misfits
FROM listed
LEFT JOIN profiles USING (file_name, position)
