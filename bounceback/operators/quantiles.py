"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from bounceback.operators.ordered import WindowFrame, ordered_groups, sum_of
from bounceback.storage.scratch import materialize_if_large


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with `n_rows`, `n_values` (the non-null count) and one column per quantile.

    Quantile q is linearly interpolated at zero-based position q(n - 1), so 0 and 1 give the minimum and maximum.
    Spark's `percentile` holds all of a group's distinct values in one task's memory. This function instead counts
    each distinct value and uses the cumulative counts to locate the required positions.
    """
    value = col(column)
    value_counts = df.groupBy(*keys, column).agg(
        count("*").alias("n_rows"), count(column).alias("n_values")
    )
    cumulative_counts = (
        ordered_groups(
            materialize_if_large(value_counts, "value-counts"), keys, [column]
        )
        .fold(reached=sum_of("n_values"), total=sum_of("n_values", WindowFrame.ALL))
        .rows()
    )

    def interpolate_quantile(q: float) -> Column:
        position = (col("total") - 1) * float(q)
        lower = F.min(when(col("reached") > floor(position), value))
        upper = F.min(when(col("reached") > ceil(position), value))
        weight = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()],
    )
