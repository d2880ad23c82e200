-- uses: eligible_stays, key_lab_items
SELECT hadm_id, analyte, charttime, valuenum, labevent_id, itemid, valueuom, storetime, dischtime
FROM labevents
JOIN key_lab_items USING (itemid)
JOIN eligible_stays USING (hadm_id)
WHERE valuenum IS NOT NULL AND charttime <= dischtime
