"""Column expressions for timestamps without a time zone. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    extract,
    lit,
    make_dt_interval,
    struct,
    trunc,
)

from bounceback.functions.logic import to_column


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from start to end: 23:00 to 01:00 the next day is 1."""
    return datediff(end, start).cast("long")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods from start to end: 23:00 to 01:00 the next day is 0."""
    return extract(lit("DAY"), to_column(end) - to_column(start)).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from start to end as an exact decimal, so that sums don't depend on row order."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def plus_days(timestamp: Column | str, days: int) -> Column:
    """Add `days` 24-hour periods to a timestamp."""
    return to_column(timestamp) + make_dt_interval(lit(days))


def next_timestamp(timestamp: Column | str) -> Column:
    """Return the next representable timestamp, to convert an inclusive upper bound into an exclusive one."""
    return to_column(timestamp) + expr("INTERVAL 1 MICROSECOND")


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first date of its `week` (a Monday), `month`, `quarter` or `year`."""
    return trunc(to_column(timestamp).cast("date"), period)


def earliest_value(time_col: str, value_col: str) -> Column:
    """Aggregate to the numeric value at the earliest timestamp, breaking ties by the largest value."""
    return -F.min(struct(time_col, (-col(value_col)).alias(value_col)))[value_col]


def latest_value(time_col: str, value_col: str) -> Column:
    """Aggregate to the numeric value at the latest timestamp, breaking ties by the largest value."""
    return F.max(struct(time_col, value_col))[value_col]
