"""Test substring deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm import suffix_dedup
from bounceback.llm.arrays import runs
from bounceback.llm.queries import repeated_passages
from bounceback.llm.segments import route_segments
from bounceback.llm.suffix_dedup import remove_repeats
from bounceback.llm.suffix_sort import group_equal_suffixes
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import collect_by_key


def reference_removal(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + min_length])
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if window_counts[hash(text[i : i + min_length])] > 1:
                duplicate_mask[i : i + min_length] = True
        spans = tuple(
            zip(
                *(boundaries.tolist() for boundaries in runs(duplicate_mask)),
                strict=True,
            )
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def collect_removals(df):
    return Counter(
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abababab"]), min_size=30).map(
        b"".join
    ),
    st.integers(1, 30),
)
def test_radix_sort_returns_repeated_windows_in_order(data, depth):
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    positions, is_group_start = group_equal_suffixes(
        data, np.arange(len(windows)), np.zeros(len(windows)), depth
    )
    repeated = sorted(
        (window, i) for i, window in enumerate(windows) if windows.count(window) > 1
    )
    assert positions.tolist() == [i for _, i in repeated]
    assert is_group_start.tolist() == [
        windows.index(window) == i for window, i in repeated
    ]


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_removal(
            list(sample_texts.items()), 200
        )
    }
    result_df = repeated_passages(spark, data_dir)
    assert (
        collect_by_key(
            result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_length_threshold_counts_bytes_within_one_document(spark):
    passage = prose(1)[:200]
    other_passage = prose(2)[:200]
    rows = [
        (1, f"<{passage}>"),
        (2, passage),
        (3, other_passage),
        (4, other_passage[:199]),
        (5, other_passage[199:]),
    ]
    rows += [(6, "a" * 200), (7, "b" * 201), (8, "é" * 101)]
    removed_spans = collect_by_key(
        remove_repeats(make_documents_df(spark, rows)), "doc_id", "removed"
    )
    assert removed_spans == {
        1: [(1, 201)],
        2: [(0, 200)],
        3: [],
        4: [],
        5: [],
        6: [],
        7: [(0, 201)],
        8: [(0, 202)],
    }


@pytest.mark.parametrize(
    ("length", "frequent_from"), [(1, 2), (7, None), (21, 2), (200, 2), (200, None)]
)
def test_deduplicates_shared_passages_and_periodic_texts_regardless_of_routing(
    spark, length, frequent_from
):
    rng = random.Random(length)
    passage = prose(0, 120)
    rows = [
        (n, prose(n, n % 40) + passage[rng.randrange(300) :] + prose(-n - 1, 9))
        for n in range(1, 150)
    ]
    rows += [(n, passage) for n in range(200, 260)] + [
        (300, "ab" * 400 + "語"),
        (301, "x" + "ab" * 101),
        (302, "誤"),
    ]
    result_df = remove_repeats(make_documents_df(spark, rows), length, frequent_from)
    assert collect_removals(result_df) == Counter(reference_removal(rows, length))


def test_detects_repeats_across_chunk_boundaries(spark):
    rows = [(1, LONG_TEXT + "-" * 200_000), (2, LONG_TEXT[2**16 - 100 : 2**16 + 100])]
    rows.append((3, LONG_TEXT[2**17 - 1 :][:200]))
    assert collect_removals(remove_repeats(make_documents_df(spark, rows))) == Counter(
        reference_removal(rows, 200)
    )


def test_handles_multiple_buckets_per_task(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_BUCKET_TEXT_BYTES", 300)
    rows = [(n, prose(n, 30) + prose(1_000 + n % 40, 50)) for n in range(60)]
    assert collect_removals(
        remove_repeats(make_documents_df(spark, rows), frequent_from=3)
    ) == Counter(reference_removal(rows, 200))


def test_passage_shared_by_all_documents_does_not_cause_anchor_skew(spark):
    passage = prose(0, 60)
    texts = [
        (prose(n, 40) + passage + prose(n + 10_000, 40)).encode()
        for n in range(1, 3_001)
    ]
    table = pa.table(
        {"id": range(len(texts)), "checksum": range(len(texts)), "data": texts}
    )
    routing, _ = suffix_dedup._plan_routing(
        spark.createDataFrame(table), 200, frequent_from=100
    )
    routed_segments = [
        segments
        for segments, is_resolved in route_segments(table.to_batches(), routing)
        if not is_resolved
    ]
    assert (
        max(Counter(pa.concat_tables(routed_segments)["anchor"].to_pylist()).values())
        < 300
    )


def test_edge_case_rows(odd):
    assert collect_removals(remove_repeats(odd)) == Counter(
        reference_removal(EDGE_CASE_ROWS, 200)
    )


def test_empty_table(empty):
    assert remove_repeats(empty).isEmpty()
