-- uses: feature_table
SELECT * RENAME (readmitted_30d AS readmitted) FROM feature_table
