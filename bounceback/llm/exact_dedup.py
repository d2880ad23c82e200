"""Exact deduplication with separate handling of heavy hitters, using only DataFrame operations.

Misra-Gries summaries identify candidate frequent digests. An exact count verifies them and selects the id to keep
for each. These ids are broadcast, so duplicates of frequent texts are resolved map-side. All other digests are
shuffled, and none of them accounts for more than a small fraction of a task's rows.

Texts are compared byte for byte, with null treated as empty. The row with the largest `doc_id` is kept, with null ids
ranked last. Exactly one row is kept among ties, including identical rows. Empty input produces an empty result.
Texts are hashed in full, regardless of length.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from bounceback.llm.corpus import (
    checkpoint_table,
    drop_duplicates_by_key,
    unique_column_name,
    text_or_empty,
)
from bounceback.operators.skew import get_shuffle_partitions

# The number of counters bounds the broadcast size, at 48 bytes per counter.
MIN_COUNTERS = 1_024
MAX_COUNTERS = 2**18
_COUNTERS_PER_TASK = 12
_MERGE_FAN_IN = 16
# When Spark's sketch is full, it subtracts the median from all counters. We oversize it by _SKETCH_SIZE_FACTOR,
# and its error is then at most _SKETCH_ERROR * rows / sketch size.
_SKETCH_SIZE_FACTOR = 3
_SKETCH_ERROR = 2.625


def _build_sketches(
    df: DataFrame, column: str, counters: int, n_summaries: int
) -> DataFrame:
    """Build `n_summaries` summaries of lower-bound counts for frequent values. Each task shuffles only its sketch."""
    size = lit(_SKETCH_SIZE_FACTOR * max(counters, MIN_COUNTERS))
    sketches = df.select(
        (spark_partition_id() % n_summaries).alias("summary"), column
    ).groupBy("summary")
    sketches = sketches.agg(
        call_function("approx_top_k", col(column), size, size).alias("top"),
        floor(_SKETCH_ERROR * count("*") / size).alias("error"),
    )
    estimates = sketches.select("summary", "error", inline("top"))
    weights = estimates.select(
        "summary", col("item").alias(column), expr("count - error").alias("weight")
    )
    return weights.where(col("weight") > 0)


def misra_gries(
    df: DataFrame, column: str, counters: int, fan_in: int = _MERGE_FAN_IN
) -> DataFrame:
    """Return at most `counters` frequent values of a numeric or string column.

    The result includes every value that occurs in more than 3 / counters of the rows. `weight` underestimates a
    value's count by at most that fraction of all rows, or by 1 / (counters + 1) if no sketch fills up. Each task
    summarises its rows with Spark's Misra-Gries sketch, and the summaries are merged in a tree as in
    Agarwal et al., "Mergeable Summaries" (2012).
    """
    n_summaries = math.ceil(get_shuffle_partitions(df.sparkSession) / fan_in)
    summaries = _merge_summaries(
        _build_sketches(df, column, counters, n_summaries), column, counters
    )
    while n_summaries > 1:
        n_summaries = math.ceil(n_summaries / fan_in)
        summaries = _merge_summaries(
            summaries.withColumn("summary", col("summary") % n_summaries),
            column,
            counters,
        )
    return summaries.select(column, "weight")


def _merge_summaries(summaries: DataFrame, column: str, counters: int) -> DataFrame:
    """Sum the weights per summary and value, subtract the (counters + 1)-th largest, and keep the positive ones."""
    by_weight = Window.partitionBy("summary").orderBy(desc("weight"))
    decrement = F.max(when(col("rank") > counters, col("weight")).otherwise(0))
    return (
        summaries.groupBy("summary", column)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("rank", row_number().over(by_weight))
        .where(col("rank") <= counters + 1)
        .select(
            "summary",
            column,
            (col("weight") - decrement.over(Window.partitionBy("summary"))).alias(
                "weight"
            ),
        )
        .where(col("weight") > 0)
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the exact `group_size` and `keep_id` of each duplicated digest reported by Misra-Gries."""
    scaled_counters = _COUNTERS_PER_TASK * get_shuffle_partitions(digests.sparkSession)
    counters = min(counters or max(MIN_COUNTERS, scaled_counters), MAX_COUNTERS)
    hashed = digests.withColumn("hash", xxhash64("digest"))
    exact_counts = (
        hashed.join(
            broadcast(misra_gries(hashed, "hash", counters)), "hash", "left_semi"
        )
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return checkpoint_table(
        exact_counts.where(col("group_size") > 1), "frequent-digests"
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _build_digest_table(docs: DataFrame) -> DataFrame:
    return checkpoint_table(
        docs.select("doc_id", _text_digest().alias("digest")), "digests"
    )


def _resolve_duplicates(
    digests: DataFrame, heavy_hitters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows for `group_exact_duplicates` as two DataFrames.

    The first has the heavy-hitter rows whose `doc_id` differs from `keep_id`, and the second has all remaining rows.
    """
    joined = digests.join(broadcast(heavy_hitters), "digest", "left")
    frequent = joined.where(col("group_size").isNotNull())
    matches_keep_id = col("doc_id").eqNullSafe(col("keep_id"))
    by_digest = Window.partitionBy("digest")
    infrequent = joined.where(col("group_size").isNull()).select(
        "doc_id",
        F.max("doc_id").over(by_digest).alias("keep_id"),
        count("*").over(by_digest).alias("group_size"),
        (row_number().over(by_digest.orderBy(desc_nulls_last("doc_id"))) == 1).alias(
            "kept"
        ),
        "digest",
    )
    frequent_duplicates = frequent.where(~matches_keep_id).withColumn(
        "kept", lit(False)
    )
    return frequent_duplicates, infrequent.unionByName(
        _deduplicate_heavy_hitters(frequent.where(matches_keep_id))
    )


def group_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the id retained for its group), `group_size`, `kept` and SHA-256 `digest`.

    Other columns are ignored. `counters` affects only how the work is distributed, and defaults to a few per task.
    """
    digests = _build_digest_table(docs)
    frequent_duplicates, remaining = _resolve_duplicates(
        digests, find_heavy_hitters(digests, counters)
    )
    return remaining.unionByName(frequent_duplicates)


def _deduplicate_heavy_hitters(
    keep_id_rows: DataFrame, block_size: int = 100_000
) -> DataFrame:
    """Mark one row per heavy hitter as `kept`.

    A row may repeat any number of times, so identical rows are shuffled as a count and expanded afterwards.
    """
    counts = keep_id_rows.groupBy("doc_id", "keep_id", "group_size", "digest").count()
    blocks = counts.withColumn(
        "first", explode(sequence(lit(1), "count", lit(block_size)))
    )
    copy_number = explode(
        sequence("first", least(col("first") + (block_size - 1), col("count")))
    )
    copies = blocks.repartition(
        get_shuffle_partitions(keep_id_rows.sparkSession), "digest", "first"
    ).withColumn("copy", copy_number)
    return copies.select(
        "doc_id", "keep_id", "group_size", (col("copy") == 1).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep the row with the largest `doc_id` for each distinct text, leaving all columns unchanged.

    Duplicates are identified from ids and digests alone. Those of frequent texts are dropped map-side and the rest by
    `drop_duplicates_by_key`, so unique texts do not need to be shuffled.
    """
    digests = _build_digest_table(docs)
    key = unique_column_name(docs, "key")
    heavy_hitters = find_heavy_hitters(digests, counters)
    _, remaining = _resolve_duplicates(digests, heavy_hitters)
    duplicates = remaining.where(~col("kept")).select(
        struct("doc_id", "digest").alias(key),
        col("doc_id").eqNullSafe(col("keep_id")).alias("tied"),
    )
    keyed_docs = docs.withColumn(
        key, struct("doc_id", _text_digest()).cast(digests.schema)
    )
    is_duplicate = (keyed_docs[key]["digest"] == heavy_hitters["digest"]) & ~keyed_docs[
        "doc_id"
    ].eqNullSafe(heavy_hitters["keep_id"])
    return drop_duplicates_by_key(
        keyed_docs.join(broadcast(heavy_hitters), is_duplicate, "left_anti"),
        duplicates,
        [key],
    ).drop(key)
