"""Column expressions for numbers and probabilities."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    lit,
    log,
    sqrt,
    transform,
    when,
)

from bounceback.functions.logic import to_column

# Probabilities are clipped to at least this distance from 0 and 1 before taking a logarithm.
MIN_PROBABILITY = 1e-6


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(to_column(value).cast("double")) < float("inf")


def finite(value: Column | str) -> Column:
    """Cast to double, replacing non-finite values with null."""
    number = to_column(value).cast("double")
    return when(is_finite(number), number)


def finite_values(column_names: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, replacing non-finite values with null."""
    return transform(
        array(*[col(name).cast("double") for name in column_names]), finite
    )


def zero_if_null(count: Column | str) -> Column:
    """Return a count as a long, replacing null with 0."""
    return coalesce(count, lit(0)).cast("long")


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sigmoid(value: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-value))


def log_odds(probability: Column | str) -> Column:
    """Convert a probability to natural log-odds, clipping it so the result is finite at 0 and 1."""
    clipped = clip(to_column(probability), MIN_PROBABILITY, 1.0 - MIN_PROBABILITY)
    return log(clipped / (1.0 - clipped))


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Compute a proportion's Wilson score interval, pinned to 0 or 1 at the extremes to avoid rounding error."""
    proportion = successes / trials
    centre = proportion + z * z / (2 * trials)
    margin = z * sqrt((proportion * (1 - proportion) + z * z / (4 * trials)) / trials)
    denominator = 1 + z * z / trials
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    upper = when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper
