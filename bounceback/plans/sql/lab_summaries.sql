-- uses: eligible_stays, key_lab_items
WITH labels (name, analyte) AS (
    VALUES ('urea nitrogen', 'bun'), ('hemoglobin', 'hemoglobin'), ('sodium', 'sodium'), ('potassium', 'potassium')
), items AS (
    FROM key_lab_items
    UNION ALL
    SELECT itemid, analyte
    FROM d_labitems
    ANTI JOIN key_lab_items USING (itemid)
    JOIN labels ON name = lower(regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    WHERE regexp_full_match(lower(fluid), '[\t-\r\x85\pZ]*blood[\t-\r\x85\pZ]*')
)
SELECT hadm_id, analyte,
       count(*) AS n_results,
       first(valuenum ORDER BY charttime, valuenum DESC) AS first_value,
       last(valuenum ORDER BY charttime, valuenum) AS last_value,
       min(valuenum) AS min_value,
       max(valuenum) AS max_value,
       avg(valuenum) AS mean_value,
       if(analyte IN ('hemoglobin', 'sodium'), min_value, max_value) AS worst_value,
       if(count(DISTINCT charttime) > 1, last_value - first_value, NULL) AS value_change
FROM (SELECT DISTINCT * FROM labevents)
JOIN items USING (itemid)
JOIN eligible_stays USING (hadm_id)
WHERE isfinite(valuenum) AND charttime BETWEEN admittime AND dischtime
GROUP BY hadm_id, analyte
