"""Near-duplicate detection using SimHash fingerprints and a distributed vantage-point tree.

The top levels of the tree are built from a sample and partition the distinct fingerprints into shards. Each
fingerprint is routed to its home shard and replicated as a probe to every shard its search radius may overlap.
A task builds the subtree for one shard, streams the probes through it and emits connected components rather
than pairs. The sample only affects partitioning: every pair within the Hamming distance threshold is found.

A null text or one without words has fingerprint zero and is clustered like any other. Rows are grouped by
text only, so ids may be duplicated or null. Empty input produces an empty result.
Each text is fingerprinted by a single Python worker, regardless of its length.
"""

import math
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from bounceback.llm.components import LABELS_SCHEMA, UnionFind, merge_components
from bounceback.llm.corpus import (
    CompressedBroadcast,
    checkpoint_table,
    drop_duplicates_by_key,
    document_join_keys,
    text_or_empty,
)
from bounceback.llm.vantage_tree import (
    LEAF_SIZE,
    EMPTY_POINTS,
    EMPTY_PROBES,
    LeafNode,
    Node,
    Visitors,
    bits_per_node,
    build_tree,
    find_close_pairs,
    route_to_leaves,
)
from bounceback.operators.skew import join_skewed, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# The default shard size is the number of fingerprints per task, clamped to these limits.
MIN_SHARD_SIZE = 2**14
MAX_SHARD_SIZE = 2**22
# Capping the sample limits the size of the broadcast partition tree (8 bytes per point).
MAX_SAMPLE_SIZE = 2**21
_SAMPLES_PER_SHARD = 128
_POINTS_PER_BATCH = 2**18
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash of a text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42), counting duplicates.
    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle_words` words form one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def _build_fingerprint_table(
    docs: DataFrame, shingle_words: int, *passthrough_cols: str
) -> DataFrame:
    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        values = np.fromiter(
            (compute_fingerprint(text.as_py(), shingle_words) for text in texts),
            np.uint64,
            len(texts),
        )
        return pa.array(values.view(np.int64))

    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    df = docs.select(
        "doc_id",
        *passthrough_cols,
        simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
    )
    return checkpoint_table(df, "fingerprints")


def _build_partition_tree(
    points: DataFrame, n_points: int, shard_size: int, node_bits: int
) -> Node | LeafNode:
    sample_size = min(
        n_points,
        MAX_SAMPLE_SIZE // 2,
        math.ceil(_SAMPLES_PER_SHARD * n_points / shard_size),
    )
    sample_df = points.where(
        pmod(xxhash64("fingerprint"), lit(max(n_points, 1))) < sample_size
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)[
        :MAX_SAMPLE_SIZE
    ]
    return build_tree(
        sample, max(1, len(sample) * shard_size // max(n_points, 1)), node_bits
    )


def _rebatch_arrays(
    batches: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small batches of parallel arrays to amortize the cost of a tree traversal."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= _POINTS_PER_BATCH:
            yield [np.concatenate(chunks) for chunks in zip(*buffer, strict=True)]
            buffer, n_buffered = [], 0
    if buffer:
        yield [np.concatenate(chunks) for chunks in zip(*buffer, strict=True)]


def _route_to_shards(
    points: DataFrame, partition_tree: Node | LeafNode, max_distance: int
) -> DataFrame:
    """Shuffle blocks of packed fingerprints by shard, sorting each shard's local points before its probes."""
    broadcast_tree = CompressedBroadcast(points.sparkSession, partition_tree)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (chunk,) in _rebatch_arrays(
            (batch[0].to_numpy().view(np.uint64),) for batch in batches
        ):
            for leaf, local_points, probes in route_to_leaves(
                broadcast_tree.value, chunk, EMPTY_PROBES, max_distance
            ):
                yield pa.record_batch(
                    {
                        "shard": [leaf.number] * 2,
                        "unused": np.full(2, leaf.unused, np.uint64).view(np.int64),
                        "visiting": [False, True],
                        "points": [local_points.tobytes(), probes.points.tobytes()],
                        "bounds": [b"", probes.bounds.tobytes()],
                    }
                )

    blocks = points.mapInArrow(
        route_partition,
        "shard long, unused long, visiting boolean, points binary, bounds binary",
    )
    shuffled = blocks.where(length("points") > 0).repartition(
        get_shuffle_partitions(points.sparkSession), "shard"
    )
    return shuffled.sortWithinPartitions("shard", "visiting")


def _search_shards(blocks: DataFrame, max_distance: int, node_bits: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, unused_bits), shard_rows in groupby(
            rows, lambda row: (row["shard"], row["unused"])
        ):
            union_find = UnionFind()
            tree = build_tree(EMPTY_POINTS, LEAF_SIZE, node_bits)
            for is_probe, group in groupby(shard_rows, lambda row: row["visiting"]):
                unpacked = (
                    (
                        np.frombuffer(row["points"], np.uint64),
                        np.frombuffer(row["bounds"], np.int8),
                    )
                    for row in group
                )
                if is_probe:
                    queries = (
                        (EMPTY_POINTS, Visitors(*chunk))
                        for chunk in _rebatch_arrays(unpacked)
                    )
                else:
                    local_points = np.sort(
                        np.concatenate([points for points, _ in unpacked])
                    )
                    tree = build_tree(
                        local_points, LEAF_SIZE, node_bits, unused_bits % 2**64
                    )
                    queries = [(local_points, EMPTY_PROBES)]
                for local_queries, probes in queries:
                    for left, right in find_close_pairs(
                        tree, local_queries, probes, max_distance
                    ):
                        union_find.add(left, right)
            yield union_find.labels()

    return blocks.mapInArrow(search_partition, LABELS_SCHEMA)


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int | None = None
) -> DataFrame:
    """Add a connected-component `label`, linking rows whose `fingerprint`s differ by at most `max_distance` bits."""
    if not 0 <= max_distance <= 64:
        raise ValueError("The distance must be from 0 to 64 bits")
    points = checkpoint_table(
        df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    n_points = points.count()
    points_per_partition = n_points // get_shuffle_partitions(df.sparkSession)
    shard_size = shard_size or min(
        max(points_per_partition, MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    node_bits = bits_per_node(n_points)
    blocks = _route_to_shards(
        points,
        _build_partition_tree(points, n_points, shard_size, node_bits),
        max_distance,
    )
    labels = merge_components(
        _search_shards(blocks, max_distance, node_bits)
    ).withColumnRenamed("node", "fingerprint")
    return join_skewed(df, labels, ["fingerprint"], "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits as a long) and `component_id` for each row. Other columns are ignored.

    `component_id` is the smallest `doc_id` in the component, and is null only if all of its ids are null.
    """
    labelled = cluster_fingerprints(
        _build_fingerprint_table(docs, shingle_words), max_distance, shard_size
    )
    labelled = checkpoint_table(labelled, "labelled-fingerprints")
    min_ids = checkpoint_table(
        labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")),
        "component-ids",
    )
    return join_skewed(labelled, min_ids, ["label"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, with all columns unchanged.

    Rows are selected using ids and fingerprints, and `drop_duplicates_by_key` avoids shuffling texts that have
    no near duplicate.
    """
    join_keys = document_join_keys(docs)
    keyed = docs.withColumns(join_keys)
    labelled = cluster_fingerprints(
        _build_fingerprint_table(keyed, shingle_words, *join_keys),
        max_distance,
        shard_size,
    )
    sort_key = struct(col("doc_id").isNull().alias("last"), *join_keys)
    ranked = checkpoint_table(
        labelled.select("label", sort_key.alias("place")), "ranked-fingerprints"
    )
    groups = ranked.groupBy("label").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    groups = checkpoint_table(
        groups.where(col("size") > 1).drop("size"), "near-winners"
    )
    members = (
        join_skewed(ranked, groups, ["label"])
        .groupBy("place", expr("place = first").alias("tied"))
        .count()
    )
    duplicate_keys = members.where(~col("tied") | (col("count") > 1)).select(
        "place.*", "tied"
    )
    return drop_duplicates_by_key(keyed, duplicate_keys, list(join_keys)).drop(
        *join_keys
    )
