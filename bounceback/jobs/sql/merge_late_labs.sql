-- uses: results_by_discharge
SELECT hadm_id, analyte,
       known.valuenum AS value_at_discharge,
       final.valuenum AS value_final,
       final.charttime AS charttime,
       CASE WHEN known IS NULL THEN 'inserted' WHEN known = final THEN 'unchanged' ELSE 'updated' END AS change
FROM (
    SELECT hadm_id, analyte,
           max(struct_pack(charttime, valuenum)) FILTER ((storetime > dischtime) IS NOT TRUE) AS known,
           max(struct_pack(charttime, valuenum)) AS final
    FROM results_by_discharge
    GROUP BY hadm_id, analyte
)
