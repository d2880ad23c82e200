-- uses: key_lab_items
WITH candidates AS (
    SELECT analyte, itemid FROM key_lab_items
    UNION
    SELECT analyte, itemid
    FROM d_labitems
    JOIN (VALUES ('hba1c', 'a1c'), ('glucose', 'glucose'), ('creatinine', 'creatinine')) AS words (analyte, word)
      ON contains(lower(label), word)
), results AS (
    SELECT DISTINCT labevent_id, itemid, valueuom, if(isfinite(valuenum), valuenum, NULL) AS number FROM labevents
)
SELECT analyte, itemid, valueuom, label, fluid,
       coalesce(listed, false) AS configured,
       count(labevent_id) AS n_results,
       count(number) AS n_numeric,
       min(number) AS min_value,
       median(number) AS median_value,
       max(number) AS max_value
FROM d_labitems
JOIN candidates USING (itemid)
LEFT JOIN (SELECT *, true AS listed FROM key_lab_items) USING (analyte, itemid)
LEFT JOIN results USING (itemid)
GROUP BY ALL
