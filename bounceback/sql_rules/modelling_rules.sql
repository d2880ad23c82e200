-- The feature blocks and the whole modelling table in Spark SQL. Run this file after the cohort and feature rules, as
-- often as you like, in a session that also has `patients`, `labevents`, `prescriptions`, `gem`, `code_map` and
-- `comorbidity_rules`. Then, for example:
--
--     SELECT on_insulin, avg(readmitted) FROM feature_table(90) GROUP BY on_insulin
--
-- Several blocks read `eligible_stays`. On large tables, `CACHE TABLE eligible_stays` selects them only once.

CREATE OR REPLACE TEMPORARY FUNCTION without_padding(padded STRING)
RETURNS STRING
COMMENT 'The text without surrounding white space of any kind'
RETURN regexp_replace(padded, r'\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z', '');

CREATE OR REPLACE TEMPORARY VIEW code_crosswalk
COMMENT 'One ICD-10 target per ICD-9 code. Exact matches win, and the smallest target settles ties'
AS
SELECT icd9cm, min(struct(approximate IS NULL, approximate, icd10cm IS NULL, icd10cm)).icd10cm AS icd10cm
FROM (SELECT without_padding(icd9cm) AS icd9cm, without_padding(icd10cm) AS icd10cm, approximate FROM gem)
GROUP BY icd9cm;

CREATE OR REPLACE TEMPORARY VIEW translated_diagnoses
COMMENT 'The diagnoses of all stays with their normalised ICD-10 code, which is null if the crosswalk has none'
AS
SELECT hadm_id, seq_num, icd_code, icd_version, if(icd_version <=> 10, code, icd10cm) AS icd10_code
FROM (SELECT *, replace(upper(without_padding(icd_code)), '.') AS code FROM diagnoses_icd)
LEFT JOIN code_crosswalk ON icd9cm = code;

-- Each code is first told which categories it shows and which it overrides, so one aggregation settles both.
CREATE OR REPLACE TEMPORARY VIEW stay_comorbidities
COMMENT 'Each stay that has a translated code, with its sorted categories but for those that a severer one overrides'
AS
SELECT hadm_id, sort_array(array_except(collect_set(category), collect_set(milder))) AS categories
FROM translated_diagnoses
LEFT JOIN (
    SELECT icd10_code, listed.category, overridden.category AS milder
    FROM code_map AS listed
    LEFT JOIN comorbidity_rules AS overridden ON overridden.suppressed_by = listed.category
) USING (icd10_code)
WHERE icd10_code IS NOT NULL
GROUP BY hadm_id;

-- A join by stay alone would send all results of a very long stay to one task. Only those of the day of discharge
-- need its time, so results are joined and reduced by day, and then one row a day meets the stay.
CREATE OR REPLACE TEMPORARY VIEW last_lab_values
COMMENT 'The last HbA1c, glucose and creatinine of each eligible stay by its discharge. The higher value wins a tie'
AS
WITH discharges AS (SELECT hadm_id, dischtime, to_date(dischtime) AS on_day FROM eligible_stays),
results AS (
    SELECT hadm_id, to_date(charttime) AS on_day, key_analyte(itemid) AS analyte, charttime, valuenum
    FROM labevents
    WHERE itemid IN (50852, 50931, 52569, 50912, 52546) AND valuenum IS NOT NULL AND charttime IS NOT NULL
),
daily AS (
    SELECT hadm_id, on_day, analyte, max(struct(charttime, valuenum)) AS reading
    FROM results
    LEFT JOIN discharges USING (hadm_id, on_day)
    WHERE dischtime IS NULL OR charttime <= dischtime
    GROUP BY hadm_id, on_day, analyte
)
SELECT hadm_id,
       max(if(analyte = 'hba1c', reading, NULL)).valuenum AS hba1c_last,
       max(if(analyte = 'glucose', reading, NULL)).valuenum AS glucose_last,
       max(if(analyte = 'creatinine', reading, NULL)).valuenum AS creatinine_last
FROM daily
JOIN discharges USING (hadm_id)
WHERE reading.charttime <= dischtime
GROUP BY hadm_id;

CREATE OR REPLACE TEMPORARY VIEW medication_features
COMMENT 'Each stay that has orders, with its number of distinct drug names and its diabetes drug classes'
AS
SELECT hadm_id,
       count(drug) AS n_distinct_medications,
       bool_or(is_insulin) AS on_insulin,
       bool_or(is_metformin) AS on_metformin,
       bool_or(is_sulfonylurea) AS on_sulfonylurea
FROM (
    SELECT *,
           in_drug_class(drug, 'insulin') AS is_insulin,
           in_drug_class(drug, 'metformin') AS is_metformin,
           in_drug_class(drug, 'sulfonylurea') AS is_sulfonylurea
    FROM (SELECT DISTINCT hadm_id, drug FROM prescriptions)
)
GROUP BY hadm_id;

-- Admissions and discharges lie on one timeline, so no pairs of stays are formed. Running totals are taken within each
-- day of a patient, and then across one row a day. A stay that is recorded as ending by its own admission meets its
-- own discharge; the second latest one is carried along so that it can be taken out again.
CREATE OR REPLACE TEMPORARY VIEW prior_utilization
COMMENT 'For each eligible stay, the other stays of any kind that ended by its admission, and the whole days since'
AS
WITH timeline AS (
    SELECT subject_id, dischtime AS moment, dischtime AS ended, NULL AS hadm_id, NULL AS own_end
    FROM admissions
    WHERE dischtime IS NOT NULL
    UNION ALL
    SELECT subject_id, admittime, NULL, hadm_id, dischtime FROM eligible_stays
),
within_days AS (
    SELECT *,
           to_date(moment) AS on_day,
           count(ended) OVER so_far AS n_today,
           max(ended) OVER so_far AS latest_today,
           max(previous_end) OVER so_far AS second_today
    FROM (
        SELECT *,
               nvl2(ended, max(ended) OVER (
                   PARTITION BY subject_id, to_date(moment) ORDER BY moment, hadm_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ), NULL) AS previous_end
        FROM timeline
    )
    WINDOW so_far AS (PARTITION BY subject_id, to_date(moment) ORDER BY moment, hadm_id ROWS UNBOUNDED PRECEDING)
),
whole_days AS (
    SELECT subject_id, on_day, max(n_today) AS n, max(latest_today) AS latest, max(second_today) AS runner_up
    FROM within_days
    GROUP BY subject_id, on_day
),
earlier_days AS (
    SELECT subject_id, on_day, latest_before,
           coalesce(sum(n) OVER earlier, 0) AS n_before,
           max(if(n = 1, latest_before, runner_up)) OVER earlier AS second_before
    FROM (
        SELECT *, lag(latest) IGNORE NULLS OVER (PARTITION BY subject_id ORDER BY on_day) AS latest_before
        FROM whole_days
    )
    WINDOW earlier AS (PARTITION BY subject_id ORDER BY on_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
seen AS (
    SELECT hadm_id, moment, own_end,
           n_before + n_today AS n_ended,
           coalesce(latest_today, latest_before) AS latest,
           CASE n_today WHEN 0 THEN second_before WHEN 1 THEN latest_before ELSE second_today END AS runner_up
    FROM within_days
    JOIN earlier_days USING (subject_id, on_day)
    WHERE hadm_id IS NOT NULL
)
SELECT hadm_id,
       n_ended - if(own_end <= moment, 1, 0) AS prior_admission_count,
       CAST(moment - if(latest = own_end, runner_up, latest) AS BIGINT) DIV 86400 AS days_since_last_discharge
FROM seen;

CREATE OR REPLACE TEMPORARY FUNCTION feature_table(horizon_days INT DEFAULT 30)
RETURNS TABLE
COMMENT 'The labelled cohort with every feature. A stay that a block knows nothing of gets nulls'
RETURN
SELECT stays.*,
       readmission_label(days_to_next_admission, horizon_days) AS readmitted,
       array_contains(categories, 'AIDS') AS elix_aids,
       array_contains(categories, 'CHF') AS elix_chf,
       array_contains(categories, 'CHRNLUNG') AS elix_chrnlung,
       array_contains(categories, 'DM') AS elix_dm,
       array_contains(categories, 'DMCX') AS elix_dmcx,
       array_contains(categories, 'HTN_C') AS elix_htn_c,
       array_contains(categories, 'METS') AS elix_mets,
       array_contains(categories, 'RENLFAIL') AS elix_renlfail,
       array_contains(categories, 'TUMOR') AS elix_tumor,
       hba1c_last, glucose_last, creatinine_last,
       n_distinct_medications, on_insulin, on_metformin, on_sulfonylurea,
       prior_admission_count, days_since_last_discharge,
       gender, anchor_age
FROM followed_stays AS stays
LEFT JOIN patients ON patients.subject_id = stays.subject_id
LEFT JOIN stay_comorbidities AS codes ON codes.hadm_id = stays.hadm_id
LEFT JOIN last_lab_values AS labs ON labs.hadm_id = stays.hadm_id
LEFT JOIN medication_features AS drugs ON drugs.hadm_id = stays.hadm_id
LEFT JOIN prior_utilization AS history ON history.hadm_id = stays.hadm_id;
