-- uses: feature_table
WITH missing AS (
    SELECT COLUMNS(*) IS NULL
    FROM (
        SELECT * REPLACE (
            nullif(hba1c_last, 'nan') AS hba1c_last,
            nullif(glucose_last, 'nan') AS glucose_last,
            nullif(creatinine_last, 'nan') AS creatinine_last
        )
        FROM feature_table
    )
), counts AS (
    UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM missing)
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
SELECT column_name,
       (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS rank,
       n_missing,
       n_missing / (SELECT nullif(count(*), 0) FROM feature_table) AS null_rate,
       (SELECT count(*) FROM feature_table) AS n_rows,
       (count(*) OVER ())::INT AS n_columns
FROM counts
QUALIFY rank <= 10
