"""Patient-level bootstrap confidence intervals for the Brier score and AUC.

Each resample assigns every patient a Poisson(1) weight derived from a hash of their ID, so tasks can weight
stays without coordination. The scores are sorted once for all resamples. Each sorted batch is then aggregated
to at most three rows per model and resample, and only those rows are shuffled again.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    percentile,
    try_divide,
    when,
    xxhash64,
)

from bounceback.concepts import LABEL
from bounceback.evaluation.metrics import with_concordant_pairs
from bounceback.functions.logic import alias_columns
from bounceback.operators.skew import get_target_parallelism
from bounceback.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Resample 0 gives every patient a weight of 1, which yields the point estimate.
_ORIGINAL = 0
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])
_SEGMENT_SCHEMA = (
    "model_name string, resample bigint, risk double, positives double, negatives double,"
    " untied_surplus double, errors double"
)


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(factor)
    return state ^ (state >> np.uint64(31))


def patient_weights(seeds: np.ndarray, n_resamples: int) -> np.ndarray:
    """Return bootstrap weights with one row per seed and one column per resample. Column 0 is the original sample."""
    offsets = np.arange(n_resamples + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    uniform = _splitmix64(seeds.astype(np.uint64)[:, None] + offsets) / 2.0**64
    weights = np.searchsorted(_POISSON_CDF, uniform).astype(float)
    weights[:, _ORIGINAL] = 1.0
    return weights


def _aggregate_segments(
    model_name: str, stays: pd.DataFrame, n_resamples: int
) -> Iterator[pd.DataFrame]:
    """Aggregate one model's consecutive, sorted stays into segments that can each be ranked as a single risk.

    The minimum and maximum risk may also occur in other batches, so each gets its own segment. All other risks
    form one segment, whose `untied_surplus` corrects for treating the pairs within it as ties.
    """
    risk = stays["risk"].to_numpy()
    label = stays["label"].to_numpy()
    weights = patient_weights(stays["seed"].to_numpy(), n_resamples)
    starts = np.flatnonzero(np.r_[True, risk[1:] != risk[:-1]])
    positives = np.add.reduceat(weights * label[:, None], starts)
    negatives = np.add.reduceat(weights, starts) - positives
    for start, end in pairwise(sorted({0, 1, starts.size - 1, starts.size})):
        risks = risk[starts[start:end]]
        pos_weights = positives[start:end]
        neg_weights = negatives[start:end]
        concordant = (pos_weights * (neg_weights.cumsum(axis=0) - neg_weights / 2)).sum(
            axis=0
        )
        yield pd.DataFrame(
            {
                "model_name": model_name,
                "resample": np.arange(n_resamples + 1),
                "risk": risks[0],
                "positives": pos_weights.sum(axis=0),
                "negatives": neg_weights.sum(axis=0),
                "untied_surplus": concordant
                - pos_weights.sum(axis=0) * neg_weights.sum(axis=0) / 2,
                "errors": (1 - risks) ** 2 @ pos_weights + risks**2 @ neg_weights,
            }
        )


def _aggregate_partition(
    n_resamples: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for model_name, stays in batch.groupby("model_name", sort=False):
            yield from _aggregate_segments(model_name, stays, n_resamples)


def resampled_metrics(scores: DataFrame, n_resamples: int, seed: int = 0) -> DataFrame:
    """Compute each model's exact `brier` and `auc` on the original data (resample 0) and on each resample."""
    keys = ["model_name", "resample"]
    sum_columns = ["positives", "negatives", "untied_surplus", "errors"]
    patient_seed = xxhash64("subject_id", lit(seed))
    segments = (
        scores.repartitionByRange(
            get_target_parallelism(scores), "model_name", "risk", "hadm_id"
        )
        .sortWithinPartitions("model_name", "risk")
        .select(
            "model_name", "risk", *alias_columns(label=col(LABEL), seed=patient_seed)
        )
        .mapInPandas(partial(_aggregate_partition, n_resamples), _SEGMENT_SCHEMA)
        .groupBy(*keys, "risk")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    metrics = alias_columns(
        brier=try_divide(F.sum("errors"), positives + negatives),
        auc=try_divide(
            F.sum("concordant") + F.sum("untied_surplus"), positives * negatives
        ),
    )
    return with_concordant_pairs(segments, keys).groupBy(*keys).agg(*metrics)


def confidence_intervals(
    scores: DataFrame, n_resamples: int = 250, seed: int = 0
) -> DataFrame:
    """Compute each model's Brier score and AUC with 95% percentile intervals. Reads `scores` several times."""
    is_original = col("resample") == _ORIGINAL
    value = col("value")
    bounds = percentile(when(~is_original, value), [0.025, 0.975])
    patient_counts = scores.groupBy("model_name").agg(
        count_distinct("subject_id").alias("n_patients")
    )
    return (
        resampled_metrics(scores, n_resamples, seed)
        .unpivot(["model_name", "resample"], ["brier", "auc"], "metric", "value")
        .groupBy("model_name", "metric")
        .agg(
            *alias_columns(
                estimate=F.max(when(is_original, value)),
                ci_low=bounds[0],
                ci_high=bounds[1],
            )
        )
        .join(patient_counts, "model_name")
        .select("model_name", "metric", "n_patients", "estimate", "ci_low", "ci_high")
    )
