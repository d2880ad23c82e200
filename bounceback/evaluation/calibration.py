"""Probability calibration methods for risk scores, fitted per `model_name` on the calibration split."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from bounceback.concepts import LABEL
from bounceback.evaluation.metrics import risk_counts, squared_error
from bounceback.evaluation.platt import fit_platt_coefficients
from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import log_odds, sigmoid
from bounceback.operators.skew import join_code_list, join_skewed
from bounceback.operators.stacking import union_by_name
from bounceback.plans.splits import CALIBRATION, filter_by_split
from bounceback.session import run_concurrently, register_pickle_by_value
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import save_table

register_pickle_by_value(__name__)

_PLATT_SCHEMA = "model_name string, slope double, intercept double"
_BLOCK_SCHEMA = "model_name string, risk_low double, risk_high double, positives bigint, stays bigint"
_LOOKUP_CELLS = 4096


class Calibration(Protocol):
    """Interface for a calibrator fitted to any number of models."""

    method: ClassVar[str]

    @classmethod
    def fit(cls, counts: DataFrame) -> Self:
        """Fit the calibrator on the output of `calibration_counts`."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a calibrator written by `save`."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters as a table."""

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add `calibrated_risk`, which is null for a model that had no calibration stays."""


def calibration_counts(scores: DataFrame) -> DataFrame:
    """Count outcomes per model and risk in the calibration split. This is the only input needed for fitting."""
    return materialize(
        risk_counts(filter_by_split(scores, CALIBRATION), ["model_name"]).dropna(),
        "risk-counts",
    )


@dataclass(frozen=True)
class Uncalibrated:
    """Identity calibrator that leaves risks unchanged."""

    method: ClassVar[str] = "none"

    @classmethod
    def fit(cls, counts: DataFrame) -> Self:
        return cls()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls()

    def save(self, spark: SparkSession, path: str) -> None:
        """Do nothing, as there are no parameters to save."""

    def apply(self, scores: DataFrame) -> DataFrame:
        return scores.withColumn("calibrated_risk", col("risk"))


@dataclass(frozen=True)
class Platt:
    """Platt scaling: a linear fit in log-odds. Smoothed targets keep the slope finite on separable data."""

    method: ClassVar[str] = "platt"
    lines: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame) -> Self:
        return cls(fit_platt_coefficients(counts))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(_PLATT_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        save_table(self.lines, path)

    def apply(self, scores: DataFrame) -> DataFrame:
        coefficients = self.lines.withColumnsRenamed(
            {"slope": "_slope", "intercept": "_intercept"}
        )
        calibrated = sigmoid(
            col("_slope") * log_odds("risk") + col("_intercept")
        ).alias("calibrated_risk")
        return join_code_list(scores, coefficients, ["model_name"], "left").select(
            *scores.columns, calibrated
        )


def _pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge each model's adjacent blocks until the readmission rate strictly increases with risk (PAVA)."""
    blocks = blocks.sort_values(["model_name", "risk_low"])
    model, low, high, positives, stays = (
        blocks[name].to_numpy() for name in blocks.columns
    )
    while True:
        rate = positives / stays
        starts = np.flatnonzero(
            np.r_[True, (rate[1:] > rate[:-1]) | (model[1:] != model[:-1])]
        )
        if starts.size == rate.size:
            return pd.DataFrame(
                dict(
                    zip(
                        blocks.columns,
                        (model, low, high, positives, stays),
                        strict=True,
                    )
                )
            )
        model = model[starts]
        low = low[starts]
        high = np.maximum.reduceat(high, starts)
        positives = np.add.reduceat(positives, starts)
        stays = np.add.reduceat(stays, starts)


def _pool_sorted_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pooled = []
    for batch in filter(len, batches):
        pooled = [_pool_violators(pd.concat([*pooled, batch]))]
    yield from pooled


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression: a non-decreasing fit, constant within risk blocks and linearly interpolated between them."""

    method: ClassVar[str] = "isotonic"
    blocks: DataFrame

    @classmethod
    def fit(cls, counts: DataFrame) -> Self:
        """Pool adjacent violators within each range partition in parallel, then across partitions.

        The pooling order does not affect the result. Few blocks remain after the first pass, because their
        rates must be distinct fractions.
        """
        risk = col("risk")
        stays = col("positives") + col("negatives")
        blocks = (
            counts.select(
                "model_name",
                *alias_columns(risk_low=risk, risk_high=risk),
                "positives",
                stays.alias("stays")
            )
            .orderBy("model_name", "risk_low")
            .mapInPandas(_pool_sorted_partition, _BLOCK_SCHEMA)
            .groupBy("model_name")
            .applyInPandas(_pool_violators, _BLOCK_SCHEMA)
        )
        return cls(materialize(blocks, "isotonic-curve"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(_BLOCK_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        save_table(self.blocks, path)

    def _segments(self) -> DataFrame:
        """Build interpolation segments for a binned range join, with one row per block and overlapping bin."""
        window = Window.partitionBy("model_name").orderBy("risk_low")
        rate = col("positives") / col("stays")
        segment_columns = alias_columns(
            start=when(row_number().over(window) > 1, col("risk_low")).otherwise(0.0),
            flat_until=col("risk_high"),
            end=lead("risk_low").over(window),
            rate=rate,
            next_rate=lead(rate).over(window),
        )
        first_bin, last_bin = (
            floor(coalesce(bound, lit(1.0)) * _LOOKUP_CELLS)
            for bound in ("start", "end")
        )
        return self.blocks.select("model_name", *segment_columns).select(
            "model_name",
            explode(sequence(first_bin, last_bin)).alias("_cell"),
            struct("start", "flat_until", "end", "rate", "next_rate").alias("_segment"),
        )

    def apply(self, scores: DataFrame) -> DataFrame:
        risk, segment = col("risk"), col("_segment")
        is_outside_segment = (risk < segment["start"]) | (risk >= segment["end"])
        fraction = (risk - segment["flat_until"]) / (
            segment["end"] - segment["flat_until"]
        )
        rate_delta = when(
            risk > segment["flat_until"],
            fraction * (segment["next_rate"] - segment["rate"]),
        )
        binned_scores = scores.withColumn("_cell", floor(risk * _LOOKUP_CELLS))
        return (
            join_skewed(
                binned_scores, self._segments(), ["model_name", "_cell"], "left"
            )
            .where(~is_outside_segment.eqNullSafe(True))
            .select(
                *scores.columns,
                (segment["rate"] + coalesce(rate_delta, lit(0.0))).alias(
                    "calibrated_risk"
                )
            )
        )


# Listed in order of preference for breaking ties.
CALIBRATIONS: dict[str, type[Calibration]] = {
    cls.method: cls for cls in (Uncalibrated, Platt, Isotonic)
}


def fit_calibrations(scores: DataFrame) -> list[Calibration]:
    """Fit every method on the calibration split of the scores."""
    counts = calibration_counts(scores)
    return run_concurrently(
        scores.sparkSession, [partial(cls.fit, counts) for cls in CALIBRATIONS.values()]
    )


def apply_calibrations(
    scores: DataFrame, calibrations: Sequence[Calibration]
) -> DataFrame:
    """Apply each calibration and union the results, adding `method` and replacing `risk` with the calibrated risk."""
    return union_by_name(
        calibration.apply(scores)
        .withColumns(
            {"method": lit(calibration.method), "risk": col("calibrated_risk")}
        )
        .drop("calibrated_risk")
        for calibration in calibrations
    )


def compare_methods(calibrated_scores: DataFrame) -> DataFrame:
    """Compute Brier scores per model and method from `apply_calibrations` output, and flag each model's best method."""
    preference = array_position(lit(list(CALIBRATIONS)), col("method"))
    rank_window = Window.partitionBy("model_name").orderBy(
        asc_nulls_last("brier"), preference
    )
    metrics = alias_columns(
        n_stays=count("*"),
        observed_rate=avg(LABEL),
        mean_risk=avg("risk"),
        brier=avg(squared_error()),
    )
    return (
        calibrated_scores.groupBy("model_name", "method")
        .agg(*metrics)
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )
