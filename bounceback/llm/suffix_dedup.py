"""Exact substring deduplication using a distributed, depth-limited radix sort of all suffixes.

A *window* is the first `min_length` bytes of a suffix. The first radix digit is the window's anchor (minimizer),
which is the same for equal windows and usually for adjacent ones. Each text can therefore be shuffled as
overlapping *segments*, about three times its size before compression, instead of one record per suffix. A task
then sorts one bucket by the raw bytes, and the groups that remain tied are exactly the repeated windows.

Two measures prevent a very common substring from skewing one bucket. First, each task sorts its windows with
frequent anchors locally and emits one representative per group of duplicates. Second, it repartitions those
representatives by a longer anchor, and ultimately by their full content.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    desc,
    explode,
    length,
    lit,
    sequence,
    substring,
)

from bounceback.llm.arrays import struct_array
from bounceback.llm.corpus import (
    CompressedBroadcast,
    checkpoint_table,
    document_join_keys,
    text_or_empty,
)
from bounceback.llm.segments import (
    Routing,
    encode_shuffle_blocks,
    decode_shuffle_blocks,
    route_segments,
    get_segment_sizes,
    sort_buckets,
)
from bounceback.operators.skew import get_shuffle_partitions

MIN_LENGTH = 200
# Limits the broadcast size (8 bytes per anchor). Anchors past the limit are rarer and get no skew handling.
MAX_FREQUENT_ANCHORS = 2**20

# Buckets are sorted in memory. Each gets its own task, up to a few per shuffle partition; beyond that, a task
# processes multiple buckets.
_BUCKET_TEXT_BYTES = 2**23
_BUCKETS_PER_PARTITION = 4
_SAMPLED_BLOCK_BYTES = 2_048
_SAMPLES_PER_FREQUENT_ANCHOR = 16

_SHUFFLE_BLOCK_SCHEMA = "bucket int, settled boolean, payload binary"
_SPAN_SCHEMA = "id long, checksum long, start long, length long"


def _find_frequent_anchors(
    sample: DataFrame, routing: Routing, min_count: int
) -> np.ndarray:
    """Return the sorted anchors whose weighted segment count in the sample is at least `min_count` after routing."""
    broadcast_routing = CompressedBroadcast(sample.sparkSession, routing)

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, is_resolved in route_segments(batches, broadcast_routing.value):
            if not is_resolved:
                # Periodic text produces long segments, so weight each segment by its size.
                weights = get_segment_sizes(segments) // broadcast_routing.value.depth
                yield pa.record_batch(
                    {"anchor": segments["anchor"].to_numpy(), "weight": weights}
                )

    counts = (
        sample.mapInArrow(extract_anchors, "anchor long, weight long")
        .groupBy("anchor")
        .agg(F.sum("weight").alias("n"))
    )
    frequent = (
        counts.where(col("n") >= min_count)
        .orderBy(desc("n"))
        .limit(MAX_FREQUENT_ANCHORS)
    )
    return np.sort(frequent.toArrow()["anchor"].to_numpy())


def _plan_routing(
    texts: DataFrame, depth: int, frequent_from: int | None
) -> tuple[Routing, int]:
    """Choose the routing and bucket count. Both affect only partitioning, not the result."""
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(total_bytes / _BUCKET_TEXT_BYTES),
    )
    # There are about two segments per `depth` bytes of text, so this is a quarter of a bucket's expected segments.
    frequent_from = frequent_from or max(256, total_bytes // n_buckets // (2 * depth))
    downsample_factor = max(1, frequent_from // _SAMPLES_PER_FREQUENT_ANCHOR)
    # Sample blocks instead of whole texts to also detect skew from a single long, repetitive text.
    block_offset = explode(
        sequence(lit(0), length("data") - depth, lit(_SAMPLED_BLOCK_BYTES))
    )
    block = substring(
        "data", col("skipped") + 1, _SAMPLED_BLOCK_BYTES + depth - 1
    ).alias("data")
    blocks = (
        texts.withColumn("skipped", block_offset)
        .sample(1 / downsample_factor, seed=0)
        .select("id", "checksum", block)
    )
    sample = checkpoint_table(blocks, "text-sample")
    routing = Routing(depth)
    for _ in routing.anchor_lengths[:-1]:
        if not len(
            frequent := _find_frequent_anchors(
                sample, routing, frequent_from // downsample_factor
            )
        ):
            break
        routing = Routing(depth, (*routing.frequent, frequent))
    return routing, n_buckets


def _find_repeated_spans(
    texts: DataFrame, depth: int, frequent_from: int | None
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows of each text."""
    routing, n_buckets = _plan_routing(texts, depth, frequent_from)
    broadcast_routing = CompressedBroadcast(texts.sparkSession, routing)
    n_partitions = min(
        n_buckets, _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession)
    )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_shuffle_blocks(
            route_segments(batches, broadcast_routing.value), n_partitions
        )

    def split_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            (table, is_resolved)
            for _, is_resolved, table in decode_shuffle_blocks(batches)
        )
        return encode_shuffle_blocks(
            tables, n_partitions * math.ceil(n_buckets / n_partitions)
        )

    # Each group's representative window depends on input order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("id", "checksum")
    blocks = sorted_texts.mapInArrow(
        route_partition, _SHUFFLE_BLOCK_SCHEMA
    ).repartitionById(n_partitions, "bucket")
    if n_partitions < n_buckets:
        blocks = blocks.mapInArrow(split_buckets, _SHUFFLE_BLOCK_SCHEMA)
    return blocks.sortWithinPartitions("bucket", "settled").mapInArrow(
        partial(sort_buckets, depth=depth), _SPAN_SCHEMA
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed_spans, cleaned_texts = [], []
    for text, text_spans in zip(texts, spans, strict=True):
        data, merged = text.as_py(), []
        for start, end in sorted(text_spans.as_py() or ()):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        offsets = [0, *(offset for span in merged for offset in span), len(data)]
        removed_spans.append(merged)
        cleaned_texts.append(
            b"".join(
                data[start:end]
                for start, end in zip(offsets[::2], offsets[1::2], strict=True)
            )
        )
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return struct_array(
        removed=pa.array(removed_spans, span_type),
        kept=pa.array(cleaned_texts, pa.binary()),
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, frequent_from: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Substrings never cross
    text boundaries and are matched against the original input. For each row, returns `doc_id`, `n_bytes`, the
    maximal `removed` byte ranges and the `kept` bytes, which are binary because a range may end mid-character.
    Other columns are ignored.

    Null texts are treated as empty, and texts shorter than `min_length` are kept. Ids may be null or duplicated;
    each row counts as an occurrence, so duplicate rows have all their text removed. Empty input produces an empty
    result. `frequent_from` is the segment count at which an anchor is repartitioned and does not affect the result.
    Texts are searched in full, regardless of their length.
    """
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long")
    join_keys = [
        column.alias(name)
        for name, column in zip(
            ("id", "checksum"), document_join_keys(docs).values(), strict=True
        )
    ]
    texts = docs.select(
        "doc_id", *join_keys, text_or_empty().cast("binary").alias("data")
    )
    spans = _find_repeated_spans(
        texts.drop("doc_id").where(length("data") >= min_length),
        min_length,
        frequent_from,
    )
    span = array("start", col("start") + col("length"))
    doc_spans = spans.groupBy("id", "checksum").agg(collect_set(span).alias("spans"))
    joined = texts.join(
        checkpoint_table(doc_spans, "repeated-spans"), ["id", "checksum"], "left"
    )
    remove_udf = arrow_udf(
        _remove_spans, "removed array<struct<start: long, end: long>>, kept binary"
    )
    n_bytes = length("data").cast("long").alias("n_bytes")
    return joined.select(
        "doc_id", n_bytes, remove_udf("data", "spans").alias("cut")
    ).select("doc_id", "n_bytes", "cut.*")
