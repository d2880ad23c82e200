"""Discrimination and calibration metrics for DataFrames with `risk`, label and grouping columns.

Scores are pre-aggregated to counts per distinct risk. This keeps the metrics exact, handles ties up front, and
reduces sorting for tools that produce few distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
)

from bounceback.concepts import FLAG_THRESHOLD, LABEL
from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import MIN_PROBABILITY, clip
from bounceback.operators.ordered import WindowFrame, ordered_groups, sum_of
from bounceback.storage.scratch import materialize_if_large

N_BINS = 10


def risk_bin() -> Column:
    """Return the zero-based index of the equal-width bin for `risk`. A risk of 1 falls in the last bin."""
    return least(floor(col("risk") * N_BINS), lit(N_BINS - 1)).cast("int")


def squared_error(risk_column: str = "risk") -> Column:
    """Return the per-row squared error used in the Brier score."""
    return (col(risk_column) - col(LABEL)) ** 2


def risk_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count stays with (`positives`) and without (`negatives`) a readmission per group and distinct risk."""
    return scores.groupBy(*keys, "risk").agg(
        *alias_columns(
            positives=count_if(col(LABEL) == 1), negatives=count_if(col(LABEL) == 0)
        )
    )


def with_concordant_pairs(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `concordant` to `risk_counts`: pairs where a row's positive ranks above a negative, with ties as 0.5."""
    by_risk = ordered_groups(
        materialize_if_large(counts, "risk-counts"), keys, ["risk"]
    )
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    return (
        by_risk.fold(negatives_so_far=sum_of("negatives"))
        .rows()
        .select(
            *counts.columns, (col("positives") * negatives_below).alias("concordant")
        )
    )


def compute_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Compute each group's size, Brier score, log loss, calibration error, exact AUC and error rates at `threshold`.

    Metrics are null for a group whose risks are all null, such as those of an untrained model.
    """
    risk = col("risk")
    positives = col("positives")
    negatives = col("negatives")
    n_stays = positives + negatives

    def mean_per_stay(total: Column) -> Column:
        return F.sum(total) / F.sum(n_stays)

    def negative_log(probability: Column) -> Column:
        return -log(clip(probability, MIN_PROBABILITY, 1.0))

    def weighted_rate(weight: Column, condition: Column) -> Column:
        return try_divide(F.sum(weight * condition.cast("int")), F.sum(weight))

    residual = n_stays * risk - positives
    bin_index = risk_bin()
    bin_errors = [
        F.abs(mean_per_stay(residual * (bin_index == i).cast("int")))
        for i in range(N_BINS)
    ]
    metrics = alias_columns(
        n_stays=F.sum(n_stays),
        n_readmitted=F.sum(positives),
        mean_risk=mean_per_stay(n_stays * risk),
        brier=mean_per_stay(positives * (1 - risk) ** 2 + negatives * risk**2),
        log_loss=mean_per_stay(
            positives * negative_log(risk) + negatives * negative_log(1 - risk)
        ),
        calibration_error=sum(bin_errors),
        auc=try_divide(
            F.sum(when(risk.isNotNull(), col("concordant"))),
            F.sum(positives).cast("double") * F.sum(negatives),
        ),
        false_negative_rate=weighted_rate(positives, risk < threshold),
        false_positive_rate=weighted_rate(negatives, risk >= threshold),
    )
    return (
        with_concordant_pairs(risk_counts(scores, keys), keys)
        .groupBy(*keys)
        .agg(*metrics)
    )


def metrics_by_split(scores: DataFrame) -> DataFrame:
    """Compute each model's summary metrics per split and overall (reported as split `all`)."""
    keys = ["model_name", "split"]
    exploded_scores = scores.withColumn("split", explode(array("split", lit("all"))))
    return compute_metrics(exploded_scores, keys).drop(
        "false_negative_rate", "false_positive_rate"
    )


def reliability(scores: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """Compute the mean predicted risk and observed rate per bin for a reliability diagram."""
    return scores.groupBy(*keys, risk_bin().alias("bin")).agg(
        *alias_columns(
            n_stays=count("*"),
            n_readmitted=F.sum(LABEL),
            mean_risk=avg("risk"),
            observed_rate=avg(LABEL),
        )
    )


def operating_points(
    scores: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct risk as an inclusive threshold."""
    counts = materialize_if_large(risk_counts(scores, keys), "risk-counts")
    cumulative = ordered_groups(counts, keys, [-col("risk")]).fold(
        true_positives=sum_of("positives"),
        false_positives=sum_of("negatives"),
        all_positives=sum_of("positives", WindowFrame.ALL),
        all_negatives=sum_of("negatives", WindowFrame.ALL),
    )
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return cumulative.rows().select(
        *keys,
        col("risk").alias("threshold"),
        true_positives,
        false_positives,
        *alias_columns(
            sensitivity=try_divide(true_positives, "all_positives"),
            false_positive_rate=try_divide(false_positives, "all_negatives"),
            precision=true_positives / (true_positives + false_positives),
        ),
    )
