"""Cohort and feature tables, computed from a directory of Parquet tables with the default definitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bounceback.concepts import LABEL, LIVER_DISEASE
from bounceback.operators.stacking import union_by_name
from bounceback.plans import (
    cohort,
    comorbidities,
    diagnoses,
    features,
    history,
    labs,
    medications,
    timelines,
)
from bounceback.plans.combinations import build_code_combinations, find_combinations
from bounceback.plans.demographics import ages_at_admission
from bounceback.plans.prefix_rules import (
    categorize_by_prefix,
    build_rules_from_code_map,
)
from bounceback.plans.splits import (
    TRAIN,
    compute_class_weight,
    filter_by_split,
    label_counts,
    with_split,
)
from bounceback.plans.study_data import StudyData
from bounceback.sql_rules import load_rules
from bounceback.storage.scratch import materialize

_COHORT_AT_HORIZON_SQL = (
    "SELECT :days AS horizon_days, * FROM readmission_cohort(:days)"
)


def _get_cohort_diagnoses(data: StudyData) -> DataFrame:
    stay_diagnoses = diagnoses.get_stay_diagnoses(data.stays, data.diagnoses_icd)
    return diagnoses.with_icd10(stay_diagnoses, diagnoses.build_crosswalk(data.gem))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort size and readmission rate."""
    return cohort.summarize_cohort(StudyData.from_parquet(spark, data_dir).cohort)


def all_cause_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label cohort stays using the patient's next admission for any cause."""
    data = StudyData.from_parquet(spark, data_dir)
    return cohort.label_all_cause_readmissions(data.stays, data.admissions)


def sql_cohort_rules(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (30, 90)
) -> DataFrame:
    """Query the labelled cohort at each horizon using only SQL. The rules remain registered for later queries."""
    load_rules(spark, StudyData.from_parquet(spark, data_dir), "cohort")
    return union_by_name(
        spark.sql(_COHORT_AT_HORIZON_SQL, {"days": days}) for days in horizons
    )


def sql_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the full modelling table using only SQL. Each feature block remains registered for later queries."""
    load_rules(spark, StudyData.from_parquet(spark, data_dir))
    return spark.sql("SELECT * FROM feature_table()")


def code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ICD-9 code to a single ICD-10 code."""
    return diagnoses.build_crosswalk(StudyData.from_parquet(spark, data_dir).gem)


def translate_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the cohort's diagnoses to ICD-10, dropping unmapped rows and logging their count."""
    translated = _get_cohort_diagnoses(StudyData.from_parquet(spark, data_dir))
    translated = materialize(translated.drop("normalised_code"), "translated-diagnoses")
    diagnoses.report_unmapped(translated, diagnoses.count_unmapped())
    return diagnoses.drop_unmapped(translated)


def diagnosis_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort stay's diagnoses in nine groups that cover both ICD-9 and ICD-10."""
    data = StudyData.from_parquet(spark, data_dir)
    return diagnoses.aggregate_diagnosis_groups(
        diagnoses.get_stay_diagnoses(data.stays, data.diagnoses_icd)
    )


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flag per comorbidity category for each cohort stay."""
    data = StudyData.from_parquet(spark, data_dir)
    return features.comorbidity_features(data.stays, data)


def prefix_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign categories to cohort stays by longest prefix match, flagging those that exact matching would miss."""
    data = StudyData.from_parquet(spark, data_dir)
    rules = build_rules_from_code_map(data.code_map, LIVER_DISEASE)
    return categorize_by_prefix(
        _get_cohort_diagnoses(data), rules, data.code_map, data.comorbidity_rules
    )


def combination_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the multi-code ICD-10 diagnoses that each cohort stay matches fully or partially."""
    data = StudyData.from_parquet(spark, data_dir)
    return find_combinations(
        _get_cohort_diagnoses(data), build_code_combinations(data.gem)
    )


def comorbidity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort stay's comorbidity count and weighted readmission index."""
    data = StudyData.from_parquet(spark, data_dir)
    flags = features.comorbidity_features(data.stays, data)
    return comorbidities.score_comorbidities(flags, data.comorbidity_rules)


def preexisting_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of each cohort stay's comorbidities were recorded in earlier stays."""
    data = StudyData.from_parquet(spark, data_dir)
    translated = features.get_translated_diagnoses(data)
    return comorbidities.flag_prior_comorbidities(
        data.stays, data.admissions, translated, data.code_map
    )


def last_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort stay's last HbA1c, glucose and creatinine as of discharge."""
    data = StudyData.from_parquet(spark, data_dir)
    return labs.get_last_lab_values(data.stays, data.labevents)


def lab_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for seven analytes over each cohort stay."""
    data = StudyData.from_parquet(spark, data_dir)
    return labs.summarize_labs(
        data.stays, labs.filter_results_for_summary(data.labevents, data.d_labitems)
    )


def latest_patient_hba1c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's latest HbA1c as of each cohort discharge, including outpatient results."""
    data = StudyData.from_parquet(spark, data_dir)
    return labs.get_latest_patient_result(data.stays, data.labevents, "hba1c")


def link_labs_to_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely stay for each lab result without a stay ID."""
    data = StudyData.from_parquet(spark, data_dir)
    return labs.link_results_to_stays(data.labevents, data.admissions)


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort stay's drug count and diabetes drug class flags."""
    data = StudyData.from_parquet(spark, data_dir)
    return medications.summarize_medications(data.stays, data.prescriptions)


def medication_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drugs started, stopped and continued since the patient's previous cohort stay."""
    data = StudyData.from_parquet(spark, data_dir)
    return medications.count_medication_changes(data.stays, data.prescriptions)


def medication_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each diabetes drug class's exposure time per cohort stay, and whether it was active at discharge."""
    data = StudyData.from_parquet(spark, data_dir)
    return medications.summarize_treatment_courses(data.stays, data.prescriptions)


def insulin_dose_vs_creatinine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort stay's insulin dose change with its creatinine change."""
    data = StudyData.from_parquet(spark, data_dir)
    return medications.flag_steady_insulin_with_rising_creatinine(
        data.stays, data.prescriptions, data.labevents
    )


def prior_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of completed stays before each cohort stay and the days since the most recent one."""
    data = StudyData.from_parquet(spark, data_dir)
    return history.compute_utilization_features(data.stays, data.admissions)


def utilization_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays, emergency admissions and bed days in the month and year before each cohort stay."""
    data = StudyData.from_parquet(spark, data_dir)
    return history.compute_recent_utilization(data.stays, data.admissions)


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gender and age at admission for each cohort stay."""
    data = StudyData.from_parquet(spark, data_dir)
    return ages_at_admission(data.stays, data.patients)


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping stays for the same patient."""
    return timelines.find_overlaps(StudyData.from_parquet(spark, data_dir).admissions)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stay to an episode of overlapping or adjacent stays."""
    return timelines.assign_episodes(StudyData.from_parquet(spark, data_dir).admissions)


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of consecutive readmissions and their index stays."""
    return timelines.find_readmission_chains(
        StudyData.from_parquet(spark, data_dir).cohort
    )


def patient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cohort stay a split (train, calibration or test) and fold at the patient level."""
    return with_split(
        StudyData.from_parquet(spark, data_dir).cohort.select(
            "hadm_id", "subject_id", LABEL
        )
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the training stays."""
    train_stays = filter_by_split(patient_split(spark, data_dir), TRAIN)
    return train_stays.select(
        "hadm_id", LABEL, compute_class_weight(label_counts(train_stays))
    )
