"""Harmonization of ICD-9 and ICD-10 diagnosis codes."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    row_number,
    struct,
    when,
)

from bounceback.concepts import DIAGNOSIS_GROUPS, OTHER_DIAGNOSES
from bounceback.functions.clinical import diagnosis_group, normalised_code
from bounceback.functions.logic import alias_columns
from bounceback.functions.text import strip
from bounceback.operators.bloom import join_selective
from bounceback.operators.skew import join_code_list

log = logging.getLogger(__name__)


def get_crosswalk_candidates(gem: DataFrame) -> DataFrame:
    """Return all candidate ICD-9 to ICD-10 mappings, with padding trimmed."""
    return gem.select(
        *alias_columns(icd9cm=strip("icd9cm"), icd10cm=strip("icd10cm")), "approximate"
    )


def build_crosswalk(gem: DataFrame) -> DataFrame:
    """Select one ICD-10 target per ICD-9 code, preferring exact matches and breaking ties by lowest target code."""
    rank_window = Window.partitionBy("icd9cm").orderBy(
        asc_nulls_last("approximate"), asc_nulls_last("icd10cm")
    )
    ranked_df = get_crosswalk_candidates(gem).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked_df.where(col("rank") == 1).drop("rank")


def get_stay_diagnoses(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return the diagnosis rows for `stays`, matching on `hadm_id` and ignoring `subject_id`."""
    return join_selective(
        diagnoses.drop("subject_id"), stays.select("hadm_id"), ["hadm_id"], "left_semi"
    )


def is_icd10() -> Column:
    """Check whether a diagnosis is coded in ICD-10. Any other version, including null, is treated as ICD-9."""
    return col("icd_version").eqNullSafe(10)


def with_icd10(diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add `normalised_code` and its ICD-10 equivalent `icd10_code`, which is null if the code is unmapped."""
    code = col("normalised_code")
    keyed_df = diagnoses.withColumn(
        "normalised_code", normalised_code("icd_code")
    ).withColumn("icd9cm", when(~is_icd10(), code))
    return join_code_list(
        keyed_df, crosswalk.select("icd9cm", "icd10cm"), ["icd9cm"], "left"
    ).select(
        *diagnoses.columns,
        code,
        when(is_icd10(), code).otherwise(col("icd10cm")).alias("icd10_code"),
    )


def drop_unmapped(translated_df: DataFrame) -> DataFrame:
    """Drop rows without an ICD-10 code from the output of `with_icd10`."""
    return translated_df.where(col("icd10_code").isNotNull())


def count_unmapped() -> Column:
    """Return an aggregate expression that counts the rows `drop_unmapped` would remove."""
    return count_if(col("icd10_code").isNull())


def report_unmapped(materialized_df: DataFrame, count_expr: Column) -> int:
    """Return the unmapped row count given by the aggregate `count_expr`, logging a warning if it is nonzero."""
    if n_unmapped := materialized_df.agg(count_expr).first()[0] or 0:
        log.warning(
            "Dropped %d diagnosis rows that the crosswalk cannot translate", n_unmapped
        )
    return n_unmapped


def aggregate_diagnosis_groups(diagnoses: DataFrame) -> DataFrame:
    """Return each stay's primary diagnosis group and its distinct code count per group."""
    distinct_codes = (
        diagnoses.where(col("icd_code").isNotNull())
        .groupBy("hadm_id", "icd_version", normalised_code("icd_code").alias("code"))
        .agg(F.min("seq_num").alias("seq_num"))
        .withColumn("group", diagnosis_group(col("icd_version"), col("code")))
    )
    groups = [*DIAGNOSIS_GROUPS, OTHER_DIAGNOSES]
    return distinct_codes.groupBy("hadm_id").agg(
        F.min(struct("seq_num", "group"))["group"].alias("primary_group"),
        *[count_if(col("group") == group).alias(f"n_{group}") for group in groups],
    )
