-- The cohort's rules as Spark SQL functions. Run this file, as often as you like, in a session that has the tables
-- or views `admissions` and `diagnoses_icd`. Then, for example:
--
--     SELECT insurance, avg(readmitted) FROM readmission_cohort(90) GROUP BY insurance

CREATE OR REPLACE TEMPORARY FUNCTION is_diabetes_code(code STRING, version INT)
RETURNS BOOLEAN
COMMENT 'Whether a code, exactly as billed, is ICD-9 250 or ICD-10 E08 to E13'
RETURN (version = 9 AND startswith(code, '250')) OR (version = 10 AND code >= 'E08' AND code < 'E14');

CREATE OR REPLACE TEMPORARY FUNCTION is_excluded_discharge(died_at TIMESTAMP_NTZ, expire_flag INT, destination STRING)
RETURNS BOOLEAN
COMMENT 'Whether a stay ended in death or hospice. An unknown flag excludes it, an unknown destination does not'
RETURN died_at IS NOT NULL
    OR expire_flag IS DISTINCT FROM 0
    OR upper(coalesce(destination, '')) LIKE ANY ('%HOSPICE%', '%DIED%');

CREATE OR REPLACE TEMPORARY FUNCTION readmission_label(gap_days BIGINT, horizon_days INT DEFAULT 30)
RETURNS INT
COMMENT '1 if the next stay began within the horizon, overlapping stays included, and else 0'
RETURN CASE WHEN gap_days <= horizon_days THEN 1 ELSE 0 END;

CREATE OR REPLACE TEMPORARY VIEW eligible_stays
COMMENT 'Stays with a diabetes code after which the patient could return'
AS
SELECT subject_id, hadm_id, admittime, dischtime, admission_type, race, insurance
FROM admissions
LEFT SEMI JOIN (
    SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE is_diabetes_code(icd_code, icd_version)
) USING (subject_id, hadm_id)
WHERE NOT is_excluded_discharge(deathtime, hospital_expire_flag, discharge_location);

-- One window per patient would send all stays of a very frequent patient to one task. So stays are first ordered
-- within their day, and only each day's first and last meet those of the patient's other days.
CREATE OR REPLACE TEMPORARY VIEW followed_stays
COMMENT 'Eligible stays with the next eligible admission of the patient, and the midnights until then'
AS
WITH within_days AS (
    SELECT *,
           lead(admittime) OVER same_day AS next_that_day,
           row_number() OVER same_day = 1 AS opens_day
    FROM eligible_stays
    WINDOW same_day AS (PARTITION BY subject_id, to_date(admittime) ORDER BY admittime, hadm_id)
),
across_days AS (
    SELECT * EXCEPT (next_that_day, opens_day),
           coalesce(next_that_day, lead(admittime) OVER day_ends) AS next_admittime
    FROM within_days
    WINDOW day_ends AS (
        PARTITION BY subject_id, if(opens_day, NULL, to_date(next_that_day)) ORDER BY admittime, hadm_id
    )
)
SELECT *, CAST(datediff(next_admittime, dischtime) AS BIGINT) AS days_to_next_admission
FROM across_days;

CREATE OR REPLACE TEMPORARY FUNCTION readmission_cohort(horizon_days INT DEFAULT 30)
RETURNS TABLE
COMMENT 'One row per eligible stay, labelled by whether the patient returned within the horizon'
RETURN SELECT *, readmission_label(days_to_next_admission, horizon_days) AS readmitted FROM followed_stays;
