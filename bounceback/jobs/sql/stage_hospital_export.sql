WITH cells AS (
    SELECT 'patients' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM patients) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'admissions', *
    FROM (SELECT COLUMNS(*)::TEXT FROM admissions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'diagnoses_icd', *
    FROM (SELECT COLUMNS(*)::TEXT FROM diagnoses_icd) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'labevents', *
    FROM (SELECT COLUMNS(*)::TEXT FROM labevents) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'prescriptions', *
    FROM (SELECT COLUMNS(*)::TEXT FROM prescriptions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), layouts AS (
    SELECT 'patients' AS table_name, column_name, column_type FROM (DESCRIBE patients)
    UNION ALL
    SELECT 'admissions', column_name, column_type FROM (DESCRIBE admissions)
    UNION ALL
    SELECT 'diagnoses_icd', column_name, column_type FROM (DESCRIBE diagnoses_icd)
    UNION ALL
    SELECT 'labevents', column_name, column_type FROM (DESCRIBE labevents)
    UNION ALL
    SELECT 'prescriptions', column_name, column_type FROM (DESCRIBE prescriptions)
)
SELECT table_name, column_name,
       count(cells.column_name) AS n_rows,
       n_rows - count(cell) AS n_null,
       if(column_type = 'VARCHAR', coalesce(sum(length(cell)), 0), NULL)::BIGINT AS n_chars
FROM layouts
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
