-- uses: key_lab_items
WITH results AS (
    SELECT DISTINCT labevent_id, hadm_id, itemid, valuenum,
           nullif(lower(regexp_replace(valueuom, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS written_unit
    FROM labevents
), converted AS (
    SELECT labevent_id, hadm_id, itemid,
           analyte = 'glucose' AND written_unit = 'mmol/l' AS is_molar,
           if(is_molar, 'mg/dl', written_unit) AS unit,
           if(is_molar, valuenum * 18, valuenum) AS number
    FROM results
    LEFT JOIN key_lab_items USING (itemid)
), units AS (
    SELECT itemid, first(unit ORDER BY n DESC, unit) AS item_unit
    FROM (SELECT itemid, unit, count(*) AS n FROM converted WHERE unit IS NOT NULL GROUP BY ALL)
    GROUP BY itemid
), checked AS (
    SELECT *, CASE WHEN isfinite(number) IS NOT TRUE THEN 'no_number' WHEN unit <> item_unit THEN 'other_unit' END AS fault
    FROM converted
    LEFT JOIN units USING (itemid)
), medians AS (
    SELECT itemid, median(number) AS middle FROM checked WHERE fault IS NULL GROUP BY itemid
)
SELECT labevent_id, hadm_id, itemid, item_unit,
       coalesce(fault, if(middle > 0 AND (number > 100 * middle OR middle > 100 * number), 'implausible', 'ok')) AS status,
       if(status = 'ok', number, NULL) AS clean_value
FROM checked
LEFT JOIN medians USING (itemid)
