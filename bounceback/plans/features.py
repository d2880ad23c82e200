"""Feature table assembly: one row per stay, with all feature blocks joined."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, struct

from bounceback.concepts import COMORBIDITIES, DRUG_CLASSES, KEY_LAB_ITEMS
from bounceback.functions.logic import all_matches
from bounceback.operators.bloom import prefilter
from bounceback.operators.skew import HotKeys, find_hot_keys
from bounceback.plans.comorbidities import (
    flag_comorbidities,
    flag_name,
    flag_names,
    summarize_codes,
)
from bounceback.plans.demographics import demographic_features
from bounceback.plans.diagnoses import build_crosswalk, with_icd10
from bounceback.plans.history import compute_utilization_features
from bounceback.plans.labs import last_value_name, get_last_lab_values
from bounceback.plans.medications import class_flag_name, summarize_medications
from bounceback.session import run_concurrently
from bounceback.sources.records import SourceTables
from bounceback.sources.schemas import COHORT_SCHEMA
from bounceback.storage.tables import TableSchema

LAB_VALUE_FEATURES = tuple(map(last_value_name, KEY_LAB_ITEMS))
UTILIZATION_FEATURES = ("prior_admission_count", "days_since_last_discharge")

# Model inputs, along with the flags. The next admission's time and gap are excluded to prevent label leakage.
NUMERIC_FEATURES = (
    *LAB_VALUE_FEATURES,
    "n_distinct_medications",
    *UTILIZATION_FEATURES,
    "anchor_age",
)
CATEGORICAL_FEATURES = ("admission_type", "race", "insurance", "gender")


def build_feature_schema(categories: Sequence[str] = COMORBIDITIES) -> TableSchema:
    """Return the feature table's schema, in column order."""
    return {
        **COHORT_SCHEMA,
        **dict.fromkeys(flag_names(categories).values(), "boolean"),
        **dict.fromkeys(LAB_VALUE_FEATURES, "double"),
        "n_distinct_medications": "bigint",
        **dict.fromkeys(map(class_flag_name, DRUG_CLASSES), "boolean"),
        **dict.fromkeys(UTILIZATION_FEATURES, "bigint"),
        "gender": "string",
        "anchor_age": "int",
    }


def get_comorbidity_columns(features: DataFrame) -> list[str]:
    """Return the comorbidity flag column names for whichever categories the table was built with."""
    return [name for name in features.columns if name.startswith(flag_name(""))]


def get_drug_class_columns(features: DataFrame) -> list[str]:
    """Return the drug class flag column names."""
    return [name for name in features.columns if name.startswith(class_flag_name(""))]


def get_flag_columns(features: DataFrame) -> list[str]:
    """Return the comorbidity and drug class flag column names."""
    return get_comorbidity_columns(features) + get_drug_class_columns(features)


def get_translated_diagnoses(
    records: SourceTables, stays: DataFrame | None = None
) -> DataFrame:
    """Return diagnosis rows with their ICD-10 codes, including unmapped rows.

    If `stays` is given, the rows are prefiltered to those stays, though rows for other stays may remain.
    """
    diagnoses = (
        records.diagnoses_icd
        if stays is None
        else prefilter(records.diagnoses_icd, stays, ["hadm_id"])
    )
    return with_icd10(diagnoses, build_crosswalk(records.gem))


def comorbidity_features(
    stays: DataFrame, records: SourceTables, categories: Sequence[str] = COMORBIDITIES
) -> DataFrame:
    """Return comorbidity flags for stays with at least one mapped diagnosis.

    The semi-join to `stays` comes last so that it shuffles aggregated flags rather than codes. If `stays` can be
    broadcast, Spark pushes the join down. Otherwise a Bloom filter drops most other stays' codes at the scan.
    """
    translated_df = get_translated_diagnoses(records, stays)
    flags = flag_comorbidities(
        translated_df, records.code_map, records.comorbidity_rules, categories
    )
    return flags.join(stays, "hadm_id", "left_semi")


def join_feature_blocks(stays: DataFrame, blocks: Iterable[DataFrame]) -> DataFrame:
    """Left-join feature blocks to `stays`. Each block must have at most one row per stay; unmatched stays get nulls."""
    joined_df = reduce(
        lambda acc, block: acc.join(block, "hadm_id", "left"), blocks, stays
    )
    return joined_df.select(*stays.columns, *joined_df.columns[len(stays.columns) :])


def summarize_diagnosis_codes(
    stays: DataFrame, records: SourceTables, categories: Sequence[str] = COMORBIDITIES
) -> DataFrame:
    """Return comorbidity flags and the `n_unmapped` row count for each stay with diagnoses."""
    translated_df = get_translated_diagnoses(records, stays)
    summary_df = summarize_codes(
        translated_df, records.code_map, records.comorbidity_rules, categories
    )
    return summary_df.join(stays, "hadm_id", "left_semi").drop("has_codes")


def build_non_diagnosis_blocks(
    stays: DataFrame, records: SourceTables, hot_patients: HotKeys | None = None
) -> list[DataFrame]:
    """Build the last lab value, medication, utilization and demographic feature blocks.

    `hot_patients` is an optional precomputed `find_hot_keys` result for the admissions table.
    """
    if hot_patients is None:
        hot_patients = find_hot_keys(records.admissions, ["subject_id"])
    block_builders = [
        lambda: get_last_lab_values(stays, records.labevents),
        lambda: summarize_medications(stays, records.prescriptions),
        lambda: compute_utilization_features(stays, records.admissions, hot_patients),
        lambda: demographic_features(stays, records.patients, hot_patients),
    ]
    return run_concurrently(stays.sparkSession, block_builders)


def with_features(
    stays: DataFrame,
    records: SourceTables,
    categories: Sequence[str] = COMORBIDITIES,
    hot_patients: HotKeys | None = None,
) -> DataFrame:
    """Add the comorbidity flags and the features from `build_non_diagnosis_blocks` to `stays`.

    `stays` is scanned once per block, so materialize it first. Labels are not required, so this also works for new
    discharges.
    """
    flags, non_diagnosis_blocks = run_concurrently(
        stays.sparkSession,
        [
            lambda: comorbidity_features(stays, records, categories),
            lambda: build_non_diagnosis_blocks(stays, records, hot_patients),
        ],
    )
    return join_feature_blocks(stays, [flags, *non_diagnosis_blocks])


def compare_features(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare `columns` for stays in both tables, returning `old` and `new` rows and comma-separated `changed_columns`.

    The comparison is null-safe, and NaN equals NaN.
    """
    old_rows, new_rows = (
        df.select("hadm_id", struct("*").alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    )
    changed_cols = all_matches(
        {name: ~col("old")[name].eqNullSafe(col("new")[name]) for name in columns}
    )
    return old_rows.join(new_rows, "hadm_id").withColumn(
        "changed_columns", array_join(changed_cols, ",")
    )
