"""As-of joins: point-in-time aggregates over each key's events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bounceback.operators.ordered import WindowAggregate, ordered_groups
from bounceback.operators.skew import HotKeys

_TIME, _IS_PROBE = "_time", "_is_probe"


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    *passes: Mapping[str, WindowAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key and a time at or before the probe's.

    Probes and events are unioned into one timeline and aggregated over a window. This costs a sort, whereas a join
    on `<=` would pair every probe with all earlier events. The two sides may share only the key columns; event
    columns are null on probe rows. Each pass may use columns added by earlier passes. Null times never match.
    """
    if shared_cols := set(probes.columns) & set(events.columns) - set(keys):
        raise ValueError(
            f"Probes and events both have the columns {sorted(shared_cols)}"
        )
    timeline = probes.withColumns(
        {_TIME: col(probe_time_col), _IS_PROBE: lit(True)}
    ).unionByName(
        events.where(col(event_time_col).isNotNull()).withColumns(
            {_TIME: col(event_time_col), _IS_PROBE: lit(False)}
        ),
        allowMissingColumns=True,
    )
    groups = ordered_groups(timeline, keys, [_TIME, _IS_PROBE], hot)
    for aggregates in passes:
        groups = groups.fold(**aggregates)
    aggregate_cols = [name for aggregates in passes for name in aggregates]
    return groups.rows().where(_IS_PROBE).select(*probes.columns, *aggregate_cols)
