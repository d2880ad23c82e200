-- uses: coded_diagnoses, eligible_stays
WITH ranges (name, low9, high9, low10, high10) AS (
    VALUES ('circulatory', '390', '459', 'I00', 'I99'),
           ('respiratory', '460', '519', 'J00', 'J99'),
           ('digestive', '520', '579', 'K00', 'K95'),
           ('diabetes', '250', '250', 'E08', 'E13'),
           ('injury', '800', '999', 'S00', 'T88'),
           ('musculoskeletal', '710', '739', 'M00', 'M99'),
           ('genitourinary', '580', '629', 'N00', 'N99'),
           ('neoplasms', '140', '239', 'C00', 'D49')
), grouped AS (
    SELECT hadm_id, seq_num, {'version': icd_version, 'code': normalised_code} AS code,
           coalesce(ranges.name, 'other') AS name
    FROM (SELECT *, left(normalised_code, 3) AS stem FROM coded_diagnoses WHERE icd_code IS NOT NULL)
    SEMI JOIN eligible_stays USING (hadm_id)
    LEFT JOIN ranges
      ON (icd_version = 9 AND stem SIMILAR TO '[0-9]{3}' AND stem BETWEEN low9 AND high9)
      OR (icd_version = 10 AND stem SIMILAR TO '[A-Z][0-9]{2}' AND stem BETWEEN low10 AND high10)
)
SELECT hadm_id,
       first(name ORDER BY seq_num, name) AS primary_group,
       count(DISTINCT code) FILTER (name = 'circulatory') AS n_circulatory,
       count(DISTINCT code) FILTER (name = 'respiratory') AS n_respiratory,
       count(DISTINCT code) FILTER (name = 'digestive') AS n_digestive,
       count(DISTINCT code) FILTER (name = 'diabetes') AS n_diabetes,
       count(DISTINCT code) FILTER (name = 'injury') AS n_injury,
       count(DISTINCT code) FILTER (name = 'musculoskeletal') AS n_musculoskeletal,
       count(DISTINCT code) FILTER (name = 'genitourinary') AS n_genitourinary,
       count(DISTINCT code) FILTER (name = 'neoplasms') AS n_neoplasms,
       count(DISTINCT code) FILTER (name = 'other') AS n_other
FROM grouped
GROUP BY hadm_id
