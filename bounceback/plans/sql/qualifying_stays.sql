SELECT subject_id, hadm_id
FROM diagnoses_icd
WHERE CASE icd_version
          WHEN 9 THEN starts_with(icd_code, '250')
          WHEN 10 THEN left(icd_code, 3) BETWEEN 'E08' AND 'E13'
      END
GROUP BY ALL
