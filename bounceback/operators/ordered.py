"""Skew-tolerant running sums, minima and maxima over ordered groups.

A window function processes each group in a single task, which is fine for non-skewed keys, so they use a plain
window. Hot keys are instead range-partitioned into consecutive slices. Each slice is aggregated independently and
then combined with the partial aggregates of the preceding or following slices, which matches the window's result.

Row numbers are running sums of 1, `lead` is a minimum over `WindowFrame.AFTER` and `lag` is a maximum over
`WindowFrame.BEFORE`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from bounceback.functions.logic import to_column
from bounceback.operators.skew import HotKeys, find_hot_keys, salt_hash
from bounceback.storage.scratch import materialize

_SLICE, _TIE, _CARRY = "_slice", "_tie", "_carry"


class WindowFrame(Enum):
    """A window frame relative to the current row, encoded as (descending, frame end)."""

    BEFORE = (False, -1)
    SO_FAR = (False, Window.currentRow)
    ALL = (False, Window.unboundedFollowing)
    FROM_HERE = (True, Window.currentRow)
    AFTER = (True, -1)

    def window(self, keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
        """Build the window spec as an expanding frame, since Spark evaluates shrinking frames in quadratic time."""
        descending, frame_end = self.value
        sort_cols = [key.desc() if descending else key.asc() for key in order_by]
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


@dataclass(frozen=True, eq=False)
class WindowAggregate:
    """An aggregate over a window frame, with a function that merges two partial results."""

    value: Column
    rows: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def sum_of(
    value: Column | str, rows: WindowFrame = WindowFrame.SO_FAR
) -> WindowAggregate:
    """Sum the non-null values in the frame. The result is null if there are none."""
    return WindowAggregate(to_column(value), rows, F.sum, _add)


def count_over(rows: WindowFrame = WindowFrame.SO_FAR) -> WindowAggregate:
    """Count the rows in the frame. The default frame gives the 1-based row number."""
    return sum_of(lit(1), rows)


def min_of(
    value: Column | str, rows: WindowFrame = WindowFrame.SO_FAR
) -> WindowAggregate:
    """Take the minimum non-null value in the frame. Structs compare field by field, so they can carry a payload."""
    return WindowAggregate(to_column(value), rows, F.min, least)


def max_of(
    value: Column | str, rows: WindowFrame = WindowFrame.SO_FAR
) -> WindowAggregate:
    """Take the maximum non-null value in the frame. Structs compare field by field, so they can carry a payload."""
    return WindowAggregate(to_column(value), rows, F.max, greatest)


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """A grouped, ordered DataFrame that supports chained window aggregates. Create one with `ordered_groups`."""

    keys: Sequence[str]
    order: Sequence[Column]
    ordinary: DataFrame
    sliced: DataFrame | None

    def fold(self, **aggregates: WindowAggregate) -> Self:
        """Add one column per aggregate. Later calls can reference these columns without another shuffle."""
        non_skewed_df = self.ordinary.withColumns(
            {name: self._over(agg, self.keys) for name, agg in aggregates.items()}
        )
        return replace(
            self, ordinary=non_skewed_df, sliced=self._fold_slices(aggregates)
        )

    def rows(self) -> DataFrame:
        """Return all rows with their aggregate columns."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def _over(self, agg: WindowAggregate, keys: Sequence[str]) -> Column:
        return agg.aggregate(agg.value).over(agg.rows.window(keys, self.order))

    def _fold_slices(self, aggregates: dict[str, WindowAggregate]) -> DataFrame | None:
        if self.sliced is None:
            return None
        partials_df = self.sliced.groupBy(_SLICE).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        carry_cols, result_cols = [], {}
        for name, agg in aggregates.items():
            carry_frame = {
                WindowFrame.SO_FAR: WindowFrame.BEFORE,
                WindowFrame.FROM_HERE: WindowFrame.AFTER,
            }.get(agg.rows, agg.rows)
            carry_window = carry_frame.window(
                [f"{_SLICE}.key"], [col(f"{_SLICE}.number")]
            )
            carry_cols.append(agg.aggregate(col(name)).over(carry_window).alias(name))
            carry = col(_CARRY)[name]
            result_cols[name] = (
                carry
                if agg.rows is WindowFrame.ALL
                else agg.combine(self._over(agg, [_SLICE]), carry)
            )
        # Safe to broadcast: one row per slice, a small multiple of the shuffle partition count at any data size.
        carry_df = broadcast(
            partials_df.select(_SLICE, struct(*carry_cols).alias(_CARRY))
        )
        return self.sliced.join(carry_df, _SLICE).withColumns(result_cols).drop(_CARRY)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    hot: HotKeys | None = None,
) -> OrderedGroups:
    """Group `df` by `keys` and sort each group ascending, nulls first. The order of ties is nondeterministic.

    Pass a precomputed `find_hot_keys` result as `hot` to avoid a scan.
    """
    sort_cols = [to_column(key) for key in order_by]
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return OrderedGroups(keys, sort_cols, df, None)
    is_hot = xxhash64(*keys).isin(list(hot))
    slice_id = struct(struct(*keys).alias("key"), spark_partition_id().alias("number"))
    sliced_df = (
        df.where(is_hot)
        .withColumn(_TIE, salt_hash(df))
        .repartitionByRange(sum(hot.values()), *keys, *sort_cols, _TIE)
        .select(*df.columns, slice_id.alias(_SLICE))
    )
    # Range boundaries are sampled. Materialize so that the partial aggregates and the rows use the same boundaries.
    return OrderedGroups(
        keys, sort_cols, df.where(~is_hot), materialize(sliced_df, "slices")
    )
