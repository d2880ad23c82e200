"""Size checks that run no job. Their limit is `spark.sql.autoBroadcastJoinThreshold`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

_MAX_IN_LIST_KEYS = 500


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if automatic broadcasts are disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per input partition. A non-splittable file may exceed it."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files. An input of unknown size is treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold."""
    return input_bytes(df) <= get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input size or the optimizer's output size estimate is within the broadcast threshold."""
    if is_small(df):
        return True
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= get_broadcast_threshold(df)


def prefilter_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large DataFrame for a join with a materialized batch, returning a superset of the matching rows.

    If the batch's keys can be broadcast, unmatched rows are dropped at the scan and never shuffled. The first key
    is also pushed down as an IN list or range predicate, which skips most of a table that is sorted by that key.
    """
    batch_keys_df = batch_df.select(*join_keys)
    if is_small(df) or not fits_broadcast(batch_keys_df):
        return df
    first_key = col(join_keys[0])
    key_values = batch_keys_df.select(first_key).dropna().distinct().toArrow()[0].sort()
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        key_filter = first_key.isin(key_values.to_pylist())
    else:
        key_filter = first_key.between(key_values[0].as_py(), key_values[-1].as_py())
    return df.where(key_filter).join(
        broadcast(batch_keys_df), list(join_keys), "left_semi"
    )
