"""Audit reports, computed from a directory of Parquet tables with the default definitions."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.audits import (
    codes,
    cohort,
    deliveries,
    drugs,
    features,
    integrity,
    labs,
    prefix_rules,
)
from bounceback.concepts import LIVER_DISEASE
from bounceback.plans.diagnoses import build_crosswalk, get_stay_diagnoses, with_icd10
from bounceback.plans.features import comorbidity_features, get_translated_diagnoses
from bounceback.plans.prefix_rules import build_rules_from_code_map
from bounceback.plans.study_data import StudyData


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key violations, duplicate rows and inconsistent timestamps in the source tables."""
    return integrity.integrity_report(StudyData.from_parquet(spark, data_dir))


def delivery_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivered file's columns and inferred types, flagging unnamed, duplicate, extra and missing ones."""
    return deliveries.delivery_layouts(
        StudyData.from_parquet(spark, data_dir).admission_lines
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attrition of stays and patients at each cohort rule."""
    data = StudyData.from_parquet(spark, data_dir)
    return cohort.attrition(data.admissions, data.diagnoses_icd)


def stay_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each admission is included in or excluded from the cohort."""
    data = StudyData.from_parquet(spark, data_dir)
    return cohort.evaluate_eligibility(data.admissions, data.diagnoses_icd)


def qualifying_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the billed codes that qualify stays for the cohort, and near matches with their missed stay counts."""
    return cohort.qualifying_codes(
        StudyData.from_parquet(spark, data_dir).diagnoses_icd
    )


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate four definitions of readmission to show where they disagree."""
    data = StudyData.from_parquet(spark, data_dir)
    return cohort.compare_label_rules(data.admissions, data.diagnoses_icd)


def readmission_rates_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort size and readmission rate for every combination of race, gender and age band."""
    data = StudyData.from_parquet(spark, data_dir)
    return cohort.rates_by_subgroup(data.cohort, data.patients)


def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate at every horizon up to a year."""
    data = StudyData.from_parquet(spark, data_dir)
    return cohort.readmission_curve(data.cohort, data.admissions)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's codes that the crosswalk cannot translate, and the stays that this affects."""
    data = StudyData.from_parquet(spark, data_dir)
    return codes.untranslated_codes(data.stays, get_translated_diagnoses(data))


def crosswalk_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the comorbidities lost by keeping only one mapping per code."""
    data = StudyData.from_parquet(spark, data_dir)
    return codes.crosswalk_losses(
        data.stays, data.diagnoses_icd, data.gem, data.code_map
    )


def prefix_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohort's codes and stays per prefix rule, flagging rules that widen a category or have no effect."""
    data = StudyData.from_parquet(spark, data_dir)
    translated = with_icd10(
        get_stay_diagnoses(data.stays, data.diagnoses_icd), build_crosswalk(data.gem)
    )
    return prefix_rules.rule_effects(
        translated,
        build_rules_from_code_map(data.code_map, LIVER_DISEASE),
        data.code_map,
    )


def coding_era_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare comorbidity prevalence between stays with mapped ICD-9 codes and native ICD-10 codes."""
    data = StudyData.from_parquet(spark, data_dir)
    return codes.prevalence_by_era(
        comorbidity_features(data.stays, data), data.diagnoses_icd
    )


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's 25 most frequent diagnoses for each ICD version."""
    data = StudyData.from_parquet(spark, data_dir)
    return codes.frequent_diagnoses(
        data.cohort, data.diagnoses_icd, data.d_icd_diagnoses
    )


def drug_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drug names that the class patterns match or exclude."""
    data = StudyData.from_parquet(spark, data_dir)
    return drugs.matched_drug_names(data.stays, data.prescriptions)


def lab_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the configured lab items and similarly named ones, with their units and value ranges."""
    data = StudyData.from_parquet(spark, data_dir)
    return labs.candidate_items(data.d_labitems, data.labevents)


def lab_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key lab results by exclusion reason or timing relative to the stay."""
    data = StudyData.from_parquet(spark, data_dir)
    return labs.classify_lab_results(data.stays, data.labevents)


def last_lab_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source result for each of the cohort's last lab values."""
    data = StudyData.from_parquet(spark, data_dir)
    return labs.last_value_lineage(data.stays, data.labevents)


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate value distribution of every lab test and unit."""
    return labs.value_distributions(StudyData.from_parquet(spark, data_dir).labevents)


def approx_lab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patients and stays for every lab test, per year and overall."""
    return labs.approx_coverage_by_year(
        StudyData.from_parquet(spark, data_dir).labevents
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of the modelling table and the ten columns with the most missing values."""
    return features.top_null_rates(
        StudyData.from_parquet(spark, data_dir).build_features()
    )


def feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every numeric feature and flag between readmitted and non-readmitted stays."""
    return features.compare_features_by_outcome(
        StudyData.from_parquet(spark, data_dir).build_features()
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features, the flags and the label."""
    return features.correlations(
        StudyData.from_parquet(spark, data_dir).build_features()
    )
