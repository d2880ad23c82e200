"""Overlaps, unions and point lookups on each key's time intervals, without comparing all pairs.

An interval table has the key columns, a unique `id`, and non-null `start` and `end`. Intervals are ordered by
start, then id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    when,
)

from bounceback.functions.logic import explode_rows, alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.operators.asof import aggregate_as_of
from bounceback.operators.ordered import (
    WindowFrame,
    count_over,
    max_of,
    min_of,
    ordered_groups,
    sum_of,
)
from bounceback.operators.skew import join_skewed, spread
from bounceback.storage.scratch import materialize_if_large

# Overlap candidates are joined within blocks of 2**7 consecutive endpoints.
_BLOCK_BITS = 7


def _explode_endpoints(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode half-open intervals into endpoints, with `position` in time order and `depth` (intervals left open)."""
    endpoints = intervals.where(col("start") < col("end")).select(
        *keys,
        "id",
        explode_rows(
            [
                {"at": col("start"), "opens": lit(True)},
                {"at": col("end"), "opens": lit(False)},
            ]
        ),
    )
    timeline = ordered_groups(endpoints, keys, ["at", "opens", "id"])
    return timeline.fold(
        position=count_over(), depth=sum_of(when(col("opens"), 1).otherwise(-1))
    ).rows()


def _pair_endpoints(endpoints: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per interval with the positions of its two endpoints and the depth at its start."""
    return endpoints.groupBy(*keys, "id").agg(
        *alias_columns(
            start=F.min("at"),
            end=F.max("at"),
            opened=F.min("position"),
            closed=F.max("position"),
            depth=F.max(when(col("opens"), col("depth"))),
        )
    )


def find_overlapping_pairs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every pair of overlapping half-open intervals, as structs `first` and `second` of id, start and end.

    Each interval is paired with exactly those that start between its endpoints. It joins only to the blocks of
    endpoints that it spans, so the cost scales with the number of pairs found, not the size of the group.
    """
    contains_endpoint = col("closed") - col("opened") > 1
    starts_inside_other = col("depth") > 1
    spans = materialize_if_large(
        _pair_endpoints(_explode_endpoints(intervals, keys), keys).where(
            contains_endpoint | starts_inside_other
        ),
        "spans",
    )
    interval = struct("id", "start", "end")
    first_block, last_block = (
        shiftright(column, _BLOCK_BITS) for column in ("opened", "closed")
    )
    left = spans.where(contains_endpoint).select(
        *keys,
        "opened",
        "closed",
        *alias_columns(
            first=interval, block=explode(sequence(first_block, last_block))
        ),
    )
    right = spans.where(starts_inside_other).select(
        *keys,
        *alias_columns(second=interval, position=col("opened"), block=first_block),
    )
    return (
        spread(left, *keys, "block")
        .join(right, [*keys, "block"])
        .where((col("opened") < col("position")) & (col("position") < col("closed")))
        .select(*keys, "first", "second")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group closed intervals that overlap or touch, directly or transitively, into runs (gaps and islands).

    Adds `run_id` (the id of the run's first interval), `run_start`, `run_end` and `run_size`.
    """
    is_run_start = col("reach_before").isNull() | (col("start") > col("reach_before"))
    max_end = greatest("reach_before", "end")
    is_run_end = col("next_start").isNull() | (col("next_start") > max_end)
    with_run_bounds = (
        ordered_groups(intervals, keys, ["start", "id"])
        .fold(
            position=count_over(),
            reach_before=max_of("end", WindowFrame.BEFORE),
            next_start=min_of("start", WindowFrame.AFTER),
        )
        .fold(
            head=max_of(when(is_run_start, struct("position", "id", "start"))),
            tail=min_of(
                when(is_run_end, struct("position", max_end.alias("end"))),
                WindowFrame.FROM_HERE,
            ),
        )
    )
    return with_run_bounds.rows().select(
        *intervals.columns,
        *alias_columns(
            run_id=col("head.id"),
            run_start=col("head.start"),
            run_end=col("tail.end"),
            run_size=col("tail.position") - col("head.position") + 1,
        ),
    )


def _levels(length: Column) -> Column:
    """Explode into one row per level k at which a cell of 2**k positions may fit in `length`."""
    return explode(sequence(lit(0), ceil(log2(length)).cast("int")))


def _cell_index(position: Column) -> Column:
    return call_function("shiftright", position, col("level"))


def _find_resumed_intervals(endpoints: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each closing endpoint that leaves intervals open, find the `id` of the most recently opened one.

    As in a segment tree, an interval's positions are covered by aligned cells whose widths are powers of two, at
    most two of each width. Each cell stores its latest interval and each endpoint queries the cells that contain
    it, which takes O(n log n) rows even if all n intervals overlap.
    """
    opened, closed = col("opened"), col("closed")
    first_cell = _cell_index(opened - 1) + 1
    last_cell = _cell_index(closed) - 1
    cells = (
        _pair_endpoints(endpoints, keys)
        .where(closed - opened > 1)
        .withColumn("level", _levels(closed - opened))
        .where(first_cell <= last_cell)
        .withColumn("cell", explode(array(first_cell, last_cell)))
        .groupBy(*keys, "level", "cell")
        .agg(F.max(struct("opened", "id")).alias("latest"))
    )
    probes = (
        endpoints.where(~col("opens") & (col("depth") > 0))
        .select(
            *keys, "at", "position", "depth", _levels(col("position")).alias("level")
        )
        .withColumn("cell", _cell_index(col("position")))
    )
    return (
        join_skewed(probes, cells, [*keys, "level", "cell"])
        .groupBy(*keys, "at", "position", "depth")
        .agg(F.max("latest")["id"].alias("id"))
    )


def find_latest_covering_interval(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the count (`n_covering`) and the latest (`covering_id`) of the half-open intervals containing each point.

    The result changes only at endpoints, so it is precomputed there from the intervals alone. The points, which
    may be far more numerous, then need a single as-of join. `covering_id` is null where the count is 0.
    """
    endpoints = materialize_if_large(_explode_endpoints(intervals, keys), "endpoints")
    resolved = endpoints.where(col("opens") | (col("depth") == 0)).select(
        *keys, "at", "position", "depth", when(col("opens"), col("id")).alias("id")
    )
    state_changes = resolved.unionByName(
        _find_resumed_intervals(endpoints, keys)
    ).select(*keys, "at", struct("position", "depth", "id").alias("step"))
    state_changes = materialize_if_large(state_changes, "steps")
    return aggregate_as_of(
        points, state_changes, keys, time_col, "at", {"state": max_of("step")}
    ).select(
        *points.columns,
        *alias_columns(
            covering_id=col("state.id"), n_covering=zero_if_null("state.depth")
        ),
    )
