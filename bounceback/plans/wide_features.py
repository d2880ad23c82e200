"""The wide modelling table: base features plus lab trends, diagnosis groups, recent stays and medication changes."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bounceback.concepts import (
    BLOOD_LAB_LABELS,
    DIAGNOSIS_GROUPS,
    KEY_LAB_ITEMS,
    OTHER_DIAGNOSES,
)
from bounceback.plans.cohort import STAY_COLUMNS
from bounceback.plans.diagnoses import get_stay_diagnoses, aggregate_diagnosis_groups
from bounceback.plans.features import join_feature_blocks
from bounceback.plans.history import compute_recent_utilization
from bounceback.plans.labs import summarize_labs, filter_results_for_summary
from bounceback.plans.medications import (
    count_medication_changes,
    summarize_insulin_doses,
    is_dose_steady_with_rising_creatinine,
)
from bounceback.session import run_concurrently
from bounceback.sources.records import SourceTables

_TREND_STATS = ("last_value", "min_value", "max_value", "mean_value", "value_change")
_LAB_TREND_FEATURES = {
    f"{analyte}_{stat}": (analyte, stat)
    for analyte, stat in product([*KEY_LAB_ITEMS, *BLOOD_LAB_LABELS], _TREND_STATS)
}

ADDED_NUMERIC_FEATURES = (
    *_LAB_TREND_FEATURES,
    *[f"n_{group}" for group in (*DIAGNOSIS_GROUPS, OTHER_DIAGNOSES)],
    *("n_stays_30d", "n_stays_365d", "n_emergency_365d", "bed_days_365d"),
    *("n_started", "n_stopped", "n_continued"),
)
ADDED_CATEGORICAL_FEATURES = ("primary_group", "dose_change")
ADDED_FLAG_FEATURES = ("flagged",)
ADDED_FEATURES = (
    *ADDED_NUMERIC_FEATURES,
    *ADDED_CATEGORICAL_FEATURES,
    *ADDED_FLAG_FEATURES,
)


def compute_lab_trends(stays: DataFrame, tables: SourceTables) -> DataFrame:
    """Pivot the lab summaries to one row per stay, with columns such as `bun_min_value`."""
    summaries = summarize_labs(
        stays, filter_results_for_summary(tables.labevents, tables.d_labitems)
    )
    agg_exprs = [
        F.max(when(col("analyte") == analyte, col(stat))).alias(name)
        for name, (analyte, stat) in _LAB_TREND_FEATURES.items()
    ]
    return summaries.groupBy("hadm_id").agg(*agg_exprs)


def with_wide_features(features: DataFrame, tables: SourceTables) -> DataFrame:
    """Add the `ADDED_FEATURES` to a materialized modelling table. Stays missing from a feature block get nulls.

    The insulin flag reuses the creatinine change from the lab trends to avoid a second scan of the lab results.
    """
    stays = features.select(*STAY_COLUMNS)
    block_builders = [
        lambda: compute_lab_trends(stays, tables),
        lambda: aggregate_diagnosis_groups(
            get_stay_diagnoses(stays, tables.diagnoses_icd)
        ),
        lambda: compute_recent_utilization(stays, tables.admissions),
        lambda: count_medication_changes(stays, tables.prescriptions),
        lambda: summarize_insulin_doses(stays, tables.prescriptions),
    ]
    wide_features = join_feature_blocks(
        features, run_concurrently(features.sparkSession, block_builders)
    )
    insulin_flag = when(
        col("dose_change").isNotNull(),
        is_dose_steady_with_rising_creatinine("creatinine_value_change"),
    )
    return wide_features.withColumn("flagged", insulin_flag).select(
        *features.columns, *ADDED_FEATURES
    )
