"""Utilization features derived from a patient's prior stays.

A prior stay is another stay for the same patient that was discharged at or before the current admission time.
`history` must also include the stays being queried, as `admissions` does.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, upper, when

from bounceback.functions.logic import explode_rows, alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.functions.times import (
    calendar_days,
    elapsed_days,
    next_timestamp,
    plus_days,
)
from bounceback.operators.asof import aggregate_as_of
from bounceback.operators.ordered import WindowFrame, max_of, min_of, sum_of
from bounceback.operators.skew import HotKeys


def with_prior_stays(
    stays: DataFrame,
    history: DataFrame,
    keys: Sequence[str] = ("subject_id",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `n_prior_stays` and the `first_discharge` and `last_discharge` times of those prior stays.

    If a stay's recorded discharge is at or before its admission, the as-of aggregation includes the stay itself. The
    second-earliest and second-latest discharges are tracked so that this self-match can be excluded.
    """
    discharge_time = col("ended")
    is_discharge = discharge_time.isNotNull()
    as_of_df = aggregate_as_of(
        stays,
        history.select(*keys, col("dischtime").alias("ended")),
        keys,
        "admittime",
        "ended",
        {
            "n_ended": sum_of(is_discharge.cast("long")),
            "earliest": min_of(discharge_time),
            "latest": max_of(discharge_time, WindowFrame.BEFORE),
        },
        {
            "second_earliest": min_of(when(col("n_ended") > 1, discharge_time)),
            "second_latest": max_of(when(is_discharge, col("latest"))),
        },
        hot=hot,
    )
    n_prior = col("n_ended") - when(col("dischtime") <= col("admittime"), 1).otherwise(
        0
    )
    first, last = (
        when(col(bound) == col("dischtime"), col(f"second_{bound}")).otherwise(
            col(bound)
        )
        for bound in ("earliest", "latest")
    )
    return as_of_df.select(
        *stays.columns,
        *alias_columns(
            n_prior_stays=n_prior, first_discharge=first, last_discharge=last
        ),
    )


def compute_utilization_features(
    stays: DataFrame, history: DataFrame, hot_patients: HotKeys | None = None
) -> DataFrame:
    """Return each stay's prior admission count and the whole days since the most recent prior discharge."""
    target_stays = stays.select("hadm_id", "subject_id", "admittime", "dischtime")
    return with_prior_stays(target_stays, history, hot=hot_patients).select(
        "hadm_id",
        col("n_prior_stays").alias("prior_admission_count"),
        elapsed_days("last_discharge", "admittime").alias("days_since_last_discharge"),
    )


def compute_recent_utilization(stays: DataFrame, history: DataFrame) -> DataFrame:
    """Return each stay's 30-day and 365-day prior stay counts, and its 365-day emergency stay count and bed days.

    Each stay emits a positive delta at discharge and a negative delta when it leaves a lookback window, so the
    metrics are the patient's running totals as of the admission time.
    """
    emergency_flag = when(upper("admission_type").contains("EMER"), 1).otherwise(0)
    bed_days = greatest(calendar_days("admittime", "dischtime"), lit(0))
    metrics = {
        "n_stays_30d": (30, lit(1)),
        "n_stays_365d": (365, lit(1)),
        "n_emergency_365d": (365, emergency_flag),
        "bed_days_365d": (365, bed_days),
    }
    discharge_event = {"at": col("dischtime")} | {
        f"{name}_step": delta for name, (_, delta) in metrics.items()
    }
    expiry_events = [
        {"at": next_timestamp(plus_days("dischtime", lookback))}
        | {
            f"{name}_step": -delta if days == lookback else lit(0)
            for name, (days, delta) in metrics.items()
        }
        for lookback in sorted({days for days, _ in metrics.values()})
    ]
    running_totals = aggregate_as_of(
        stays.select(
            "hadm_id", "subject_id", "admittime", "dischtime", "admission_type"
        ),
        history.select("subject_id", explode_rows([discharge_event, *expiry_events])),
        ["subject_id"],
        "admittime",
        "at",
        {name: sum_of(f"{name}_step") for name in metrics},
    )

    def exclude_current_stay(name: str) -> Column:
        days, delta = metrics[name]
        is_self_match = col("admittime").between(
            col("dischtime"), plus_days("dischtime", days)
        )
        return (zero_if_null(name) - when(is_self_match, delta).otherwise(0)).alias(
            name
        )

    return running_totals.select("hadm_id", *map(exclude_current_stay, metrics))
