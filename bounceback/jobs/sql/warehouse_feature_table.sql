-- uses: feature_table
FROM feature_table
