"""Hot key detection and skew-tolerant joins."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from bounceback.storage.sizes import fits_broadcast, input_bytes, is_small

# Config key for the row count below which a key is never worth splitting.
HOT_KEY_ROWS = "spark.bounceback.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

MAX_CODE_LIST_BYTES = 8 * 2**20

# Maps the `xxhash64` of each hot key to its number of splits.
HotKeys = Mapping[int, int]

_SAMPLED_ROWS_PER_HOT_KEY = 100
# Splits are hash-partitioned, so they must be much smaller than an average partition to balance the load.
_SPLITS_PER_TASK = 4
_SALT_COLUMN = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(df: DataFrame) -> int:
    """Return the partition count for expensive per-row work. Spark sizes partitions by bytes and would use too few."""
    spark = df.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if is_small(df)
        else get_shuffle_partitions(spark)
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys`, using the partition count from `get_target_parallelism`."""
    return df.repartition(get_target_parallelism(df), *keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> HotKeys:
    """Detect the hot keys of `df`, including null keys. The result can be reused for any subset of its rows.

    A key is hot if its row count exceeds the average partition size, so there are fewer hot keys than
    `num_partitions`, which defaults to the shuffle partition count. Counts are estimated from a sample. They affect
    only partitioning, never results.
    """
    if is_small(df):
        return {}
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    min_rows = int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_counts = dict(
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .agg((F.count("*") / fraction).alias("rows"))
        .where(col("rows") > min_rows)
        .orderBy(desc("rows"))
        .limit(num_partitions + 1)
        .collect()
    )
    threshold = max(min_rows, top_counts.pop(None, 0) / num_partitions)
    return {
        key: math.ceil(_SPLITS_PER_TASK * count / threshold)
        for key, count in top_counts.items()
        if count > threshold
    }


def salt_hash(df: DataFrame) -> Column:
    """Return a row hash for salting. It includes the partition ID to distribute duplicates from different partitions.

    Unlike `rand`, it does not depend on row order, so a retried task sends each row to the same partition.
    """
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(
        spark_partition_id(),
        *("`" + name.replace("`", "``") + "`" for name in hashable_cols),
    )


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join a potentially skewed fact table to a lookup table with few rows per key.

    A small `lookup` is broadcast. Otherwise both sides are shuffled: fact rows with a hot key are salted across
    partitions, and only the lookup rows for those keys are replicated. `how` must be `inner`, `left`, `left_semi` or
    `left_anti`. Prune unused columns from `facts` first, since salting reads them all. Pass a precomputed
    `find_hot_keys` result as `hot` to avoid a scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    hot = find_hot_keys(facts, keys) if hot is None else hot
    if not hot:
        return facts.join(lookup, keys, how)
    splits_by_key = map_from_arrays(
        lit(list(hot)).cast("array<bigint>"), lit(list(hot.values()))
    )
    key_hash = xxhash64(*keys)
    num_splits = when(key_hash.isin(list(hot)), splits_by_key[key_hash]).otherwise(1)
    salt_col = _SALT_COLUMN.ljust(
        max(map(len, facts.columns + lookup.columns)) + 1, "_"
    )
    salted_facts = facts.withColumn(
        salt_col, pmod(salt_hash(facts), num_splits).cast("int")
    )
    # Align the join key types, since equal values of different types hash differently.
    lookup = lookup.withColumns(
        {key: col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_splits - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def join_code_list(
    facts: DataFrame, codes: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a code list, broadcasting it regardless of session settings because it does not grow with the data.

    Lists larger than `MAX_CODE_LIST_BYTES` fall back to `join_skewed`.
    """
    if input_bytes(codes) <= MAX_CODE_LIST_BYTES:
        return facts.join(broadcast(codes), list(keys), how)
    return join_skewed(facts, codes, keys, how)
