-- uses: medication_features
WITH words AS (
    -- DuckDB counts edits in bytes. No keyword has a letter beyond ASCII, so one byte can stand for any of those.
    SELECT drug, regexp_replace(unnest(regexp_extract_all(lower(drug), '\pL+')), '[^a-z]', '?', 'g') AS word
    FROM (SELECT DISTINCT drug FROM prescriptions)
),
keywords AS (
    SELECT unnest(['insulin', 'hyperkalemia', 'metformin', 'glipizide', 'glyburide', 'glimepiride']) AS keyword
),
misspelt AS (
    SELECT drug, string_agg(keyword, ' ') AS meant
    FROM words
    JOIN keywords ON levenshtein(word, keyword) <= 2 AND NOT contains(lower(drug), keyword)
    GROUP BY drug
),
recovered AS (
    SELECT hadm_id,
           max(contains(understood, 'insulin') AND NOT contains(understood, 'hyperkalemia')) AS on_insulin,
           max(contains(understood, 'metformin')) AS on_metformin,
           max(regexp_matches(understood, 'glipizide|glyburide|glimepiride')) AS on_sulfonylurea,
           count(DISTINCT drug) FILTER (meant IS NOT NULL) AS n_misspelt
    FROM (
        SELECT *, lower(drug) || ' ' || coalesce(meant, '') AS understood
        FROM prescriptions
        LEFT JOIN misspelt USING (drug)
    )
    GROUP BY hadm_id
)
SELECT r.*,
       [r.on_insulin, r.on_metformin, r.on_sulfonylurea]
           IS DISTINCT FROM [m.on_insulin, m.on_metformin, m.on_sulfonylurea] AS changed
FROM recovered r
JOIN medication_features m USING (hadm_id)
