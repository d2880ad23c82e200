-- The drug and lab rules as Spark SQL functions. This file needs no table, and can be run as often as you like.
--
--     SELECT key_analyte(itemid), avg(valuenum) FROM labevents GROUP BY 1

CREATE OR REPLACE TEMPORARY FUNCTION in_drug_class(drug_name STRING, drug_class STRING)
RETURNS BOOLEAN
COMMENT 'Whether a drug name is of the class insulin, metformin or sulfonylurea. Null for a null name'
RETURN CASE drug_class
    WHEN 'insulin' THEN contains(lower(drug_name), 'insulin') AND NOT contains(lower(drug_name), 'hyperkalemia')
    WHEN 'metformin' THEN contains(lower(drug_name), 'metformin')
    WHEN 'sulfonylurea' THEN lower(drug_name) LIKE ANY ('%glipizide%', '%glyburide%', '%glimepiride%')
    ELSE raise_error(concat('No drug class is called ', drug_class))
END;

CREATE OR REPLACE TEMPORARY FUNCTION key_analyte(item BIGINT)
RETURNS STRING
COMMENT 'hba1c, glucose or creatinine for the lab items that measure them, and else null'
RETURN CASE
    WHEN item = 50852 THEN 'hba1c'
    WHEN item IN (50931, 52569) THEN 'glucose'
    WHEN item IN (50912, 52546) THEN 'creatinine'
END;
