"""Text segments, used to shuffle sliding windows from the tasks that read them to the tasks that sort them.

A segment is a row holding its source text's `id` and `checksum`, its `start` offset and its bytes. A span has a
`length` instead of the bytes. Both are sent as compressed shuffle blocks (`parcels`), one per bucket.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bounceback.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from bounceback.llm.suffix_sort import (
    find_anchor_runs,
    group_equal_suffixes,
    non_singleton_mask,
)

_BUFFER_BYTES = 2**24
_MAX_SEGMENT_BYTES = 2**16
_SORT_BATCH_BYTES = 2**17

_SEGMENT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "checksum": pa.int64(),
        "start": pa.int64(),
        "anchor": pa.int64(),
        "recurs": pa.bool_(),
        "data": pa.large_binary(),
    }
)


@dataclass(frozen=True)
class Routing:
    """Configuration for routing windows to buckets, with the frequent anchors for each anchor length but the last."""

    depth: int
    frequent: tuple[np.ndarray, ...] = ()

    @property
    def anchor_lengths(self) -> tuple[int, int, int]:
        return min(32, self.depth // 4 + 1), self.depth - self.depth // 8, self.depth

    def is_frequent(self, level: int, anchors: np.ndarray) -> np.ndarray:
        if level >= len(self.frequent):
            return np.zeros(len(anchors), bool)
        return (
            self.frequent[level].take(
                np.searchsorted(self.frequent[level], anchors), mode="clip"
            )
            == anchors
        )


def _concat_segments(segments: pa.Table) -> tuple[bytes, np.ndarray]:
    return b"".join(segments["data"].to_pylist()), lengths_to_offsets(
        get_segment_sizes(segments)
    )


def get_segment_sizes(segments: pa.Table) -> np.ndarray:
    return pc.binary_length(segments["data"]).to_numpy()


def _split_into_segments(batch: pa.RecordBatch, depth: int) -> Iterator[pa.Table]:
    """Split a batch of texts into bounded-length segments that together contain every window exactly once."""
    for row_slice in slice_by_size(
        pc.binary_length(batch["data"]).to_numpy() + 1, 16 * _MAX_SEGMENT_BYTES
    ):
        segments = [
            {
                **row,
                "start": start,
                "data": row["data"][start : start + _MAX_SEGMENT_BYTES + depth - 1],
            }
            for row in batch[row_slice].to_pylist()
            for start in range(0, len(row["data"]) - depth + 1, _MAX_SEGMENT_BYTES)
        ]
        yield pa.Table.from_pylist(segments, _SEGMENT_SCHEMA)


def _split_by_anchor(
    segments: pa.Table, depth: int, anchor_length: int
) -> Iterator[pa.Table]:
    """Split segments so that each contains one run of consecutive windows with the same anchor."""
    for row_slice in slice_by_size(get_segment_sizes(segments), _MAX_SEGMENT_BYTES):
        chunk = segments[row_slice]
        data, offsets = _concat_segments(chunk)
        runs = find_anchor_runs(data, offsets, depth, anchor_length)
        rows = np.searchsorted(offsets, runs.firsts, "right") - 1
        ends = runs.firsts + runs.counts + depth - 1
        run_data = [
            data[start:end]
            for start, end in zip(runs.firsts.tolist(), ends.tolist(), strict=True)
        ]
        columns = _build_location_columns(
            chunk,
            rows,
            runs.firsts - offsets[rows],
            anchor=runs.anchors,
            recurs=runs.recurs,
            data=run_data,
        )
        yield pa.table(columns, schema=_SEGMENT_SCHEMA)


def _build_location_columns(
    segments: pa.Table, rows: np.ndarray, starts: np.ndarray, **extra_columns: Iterable
) -> dict[str, Iterable]:
    """Build `id`, `checksum`, `start` and any extra columns, converting segment-relative starts to text offsets."""
    ids, checksums, segment_starts = (
        segments[name].to_numpy()[rows] for name in ("id", "checksum", "start")
    )
    return {
        "id": ids,
        "checksum": checksums,
        "start": segment_starts + starts,
        **extra_columns,
    }


def _cluster_positions(
    positions: np.ndarray, offsets: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster ascending positions that are at most `max_gap` apart within the same segment.

    Returns each cluster's segment index and its first and last positions relative to that segment.
    """
    rows = np.searchsorted(offsets, positions, "right") - 1
    first_idx = np.flatnonzero(
        changes(rows) | (np.diff(positions, prepend=0) > max_gap)
    )
    last_idx = np.append(first_idx, len(positions))[1:] - 1
    return (
        rows[first_idx],
        positions[first_idx] - offsets[rows[first_idx]],
        positions[last_idx] - offsets[rows[first_idx]],
    )


class _SortedWindows:
    """The radix-sorted windows of a segment table. Input segments must be ordered by anchor."""

    def __init__(self, segments: pa.Table, depth: int):
        self._segments, self._depth = segments, depth
        self._data, self._offsets = _concat_segments(segments)
        counts = np.diff(self._offsets) - depth + 1
        self._windows = concat_ranges(self._offsets[:-1], counts)
        buckets = np.repeat(segments["anchor"].to_numpy(), counts)
        self._repeated, self._starts_group = group_equal_suffixes(
            self._data, self._windows.copy(), buckets, depth
        )

    def spans(self) -> pa.Table:
        """Return the byte spans covered by duplicate windows."""
        rows, first_pos, last_pos = _cluster_positions(
            np.sort(self._repeated), self._offsets, self._depth
        )
        return pa.table(
            _build_location_columns(
                self._segments,
                rows,
                first_pos,
                length=last_pos - first_pos + self._depth,
            )
        )

    def distinct(self) -> pa.Table:
        """Return deduplicated segments containing one copy of each distinct window."""
        windows = np.setdiff1d(
            self._windows, self._repeated[~self._starts_group], assume_unique=True
        )
        rows, first_pos, last_pos = _cluster_positions(windows, self._offsets, 1)
        bounds = zip(
            first_pos + self._offsets[rows],
            last_pos + self._offsets[rows] + self._depth,
            strict=True,
        )
        return pa.table(
            _build_location_columns(
                self._segments,
                rows,
                first_pos,
                data=[self._data[start:end] for start, end in bounds],
            )
        )


def _sort_windows(segments: pa.Table, depth: int) -> Iterator[_SortedWindows]:
    """Sort the segments' windows in batches, keeping each anchor within a single batch."""
    segments = segments.sort_by("anchor")
    group_offsets = np.append(
        np.flatnonzero(changes(segments["anchor"].to_numpy())), len(segments)
    )
    for group_slice in slice_by_size(
        np.diff(lengths_to_offsets(get_segment_sizes(segments))[group_offsets]),
        _SORT_BATCH_BYTES,
    ):
        yield _SortedWindows(
            segments[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ],
            depth,
        )


def _merge_spans(spans: pa.Table) -> pa.Table:
    """Merge adjacent or overlapping spans within each text."""
    spans = spans.sort_by([(name, "ascending") for name in ("id", "checksum", "start")])
    ids, checksums, starts, lengths = (column.to_numpy() for column in spans.columns)
    # Offset each text into a disjoint range so that a single running maximum works across all texts.
    starts = starts + np.cumsum(changes(ids) | changes(checksums)) * 2**32
    max_ends = np.maximum.accumulate(starts + lengths)
    first_idx = np.flatnonzero(starts > np.append(0, max_ends)[:-1])
    return pa.table(
        _build_location_columns(
            spans,
            first_idx,
            0,
            length=max_ends[np.append(first_idx, len(spans))[1:] - 1]
            - starts[first_idx],
        )
    )


def route_segments(
    batches: Iterator[pa.RecordBatch], routing: Routing
) -> Iterator[tuple[pa.Table, bool]]:
    """Assign final anchors to a task's segments, deduplicating windows with frequent anchors on the map side.

    Yields (table, is_resolved) pairs: False for segments that still need sorting, and True for duplicate spans
    already found within the task.
    """

    def assign_anchors(
        segments: pa.Table, level: int
    ) -> Iterator[tuple[pa.Table, bool]]:
        for anchored in _split_by_anchor(
            segments, routing.depth, routing.anchor_lengths[level]
        ):
            is_frequent = routing.is_frequent(level, anchored["anchor"].to_numpy())
            yield anchored.filter(~is_frequent), False
            if is_frequent.any():
                yield from assign_anchors(anchored.filter(is_frequent), level + 1)

    def deduplicate_locally(
        frequent_segments: list[pa.Table],
    ) -> Iterator[tuple[pa.Table, bool]]:
        results = [
            (windows.spans(), windows.distinct())
            for windows in _sort_windows(
                pa.concat_tables(frequent_segments), routing.depth
            )
        ]
        if results:
            spans, distinct = map(pa.concat_tables, zip(*results, strict=True))
            yield _merge_spans(spans), True
            yield from assign_anchors(distinct, 1)

    buffer = [_SEGMENT_SCHEMA.empty_table()]
    buffered_bytes = 0
    for segments in (
        table
        for batch in batches
        for table in _split_into_segments(batch, routing.depth)
    ):
        for anchored in _split_by_anchor(
            segments, routing.depth, routing.anchor_lengths[0]
        ):
            is_frequent = routing.is_frequent(0, anchored["anchor"].to_numpy())
            if is_frequent.any():
                buffer.append(anchored.filter(is_frequent))
                anchored, buffered_bytes = (
                    anchored.filter(~is_frequent),
                    buffered_bytes + buffer[-1].nbytes,
                )
            yield anchored, False
            if buffered_bytes >= _BUFFER_BYTES:
                yield from deduplicate_locally(buffer)
                buffer, buffered_bytes = buffer[:1], 0
    yield from deduplicate_locally(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd")
    ).read_all()


def _build_shuffle_blocks(
    table: pa.Table, is_resolved: bool, num_buckets: int
) -> pa.RecordBatch:
    """Build one compressed block per bucket, hash-partitioning segments by anchor or resolved spans by text."""
    keys = (
        table["id"].to_numpy() + table["checksum"].to_numpy()
        if is_resolved
        else table["anchor"].to_numpy()
    )
    bucket_ids = (mix64(keys.view(np.uint64)) % np.uint64(num_buckets)).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    table, starts = table.take(order), np.flatnonzero(changes(bucket_ids[order]))
    payloads = [
        _serialize_table(table[start:end])
        for start, end in zip(starts, [*starts[1:], len(table)], strict=False)
    ]
    columns = [
        bucket_ids[order[starts]],
        np.full(len(starts), is_resolved),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, names=["bucket", "settled", "payload"])


def _find_bucket_repeats(parcels: list[pa.Table], depth: int) -> Iterator[pa.Table]:
    """Find the spans covered by a bucket's duplicate windows, skipping segments whose anchor occurs only once."""
    anchors = np.concatenate([block["anchor"].to_numpy() for block in parcels])
    order = np.argsort(anchors)
    is_shared = np.empty(len(anchors), bool)
    is_shared[order] = non_singleton_mask(changes(anchors[order]))
    segments = pa.concat_tables(parcels)
    return (
        windows.spans()
        for windows in _sort_windows(
            segments.filter(is_shared | segments["recurs"].to_numpy()), depth
        )
    )


def encode_shuffle_blocks(
    tables: Iterable[tuple[pa.Table, bool]], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Buffer segments and resolved spans separately, and flush each buffer as compressed shuffle blocks."""
    buffers = {False: [], True: []}
    buffered_bytes = Counter()
    for table, is_resolved in tables:
        buffers[is_resolved].append(table)
        buffered_bytes[is_resolved] += table.nbytes
        if buffered_bytes[is_resolved] >= _BUFFER_BYTES:
            yield _build_shuffle_blocks(
                pa.concat_tables(buffers[is_resolved]), is_resolved, num_buckets
            )
            buffers[is_resolved], buffered_bytes[is_resolved] = [], 0
    yield from (
        _build_shuffle_blocks(pa.concat_tables(buffer), is_resolved, num_buckets)
        for is_resolved, buffer in buffers.items()
        if buffer
    )


def decode_shuffle_blocks(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.Table]]:
    for batch in parcels:
        for bucket, is_resolved, payload in zip(*batch.columns, strict=True):
            yield bucket.as_py(), is_resolved.as_py(), _deserialize_table(
                payload.as_buffer()
            )


def sort_buckets(
    parcels: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for (_, is_resolved), group in groupby(
        decode_shuffle_blocks(parcels), lambda block: block[:2]
    ):
        tables = (table for _, _, table in group)
        for spans in (
            tables if is_resolved else _find_bucket_repeats(list(tables), depth)
        ):
            yield from spans.to_batches()
