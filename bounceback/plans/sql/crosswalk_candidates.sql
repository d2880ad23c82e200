SELECT regexp_replace(icd9cm, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS icd9cm,
       regexp_replace(icd10cm, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS icd10cm,
       approximate
FROM gem
