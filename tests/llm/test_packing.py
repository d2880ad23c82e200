"""Test tokenized pieces against the reference tokenizer, and check sequence packing invariants and density."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bounceback.llm import packing
from bounceback.llm.packing import assemble_sequences, best_fit, pack_pieces
from bounceback.llm.queries import packed_sequences
from bounceback.llm.tokens import DEFAULT_TOKENIZER, tokenize_pieces
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, to_row_counter, make_documents_df, prose


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, max_length=2_048, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def validate_and_get_fills(packed_df, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence lengths."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.fillna(0).select("sequence_id", "offset", "length").collect()
    ):
        assert offset == fills[sequence_id] and offset + length <= capacity
        fills[sequence_id] += length
    return list(fills.values())


def make_lengths_df(spark, lengths):
    return create_literal_df(spark, [(length,) for length in lengths], "length long")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_assigns_each_item_to_fullest_bin_with_capacity(sizes):
    fills = {}
    for item_index, (size, bin_id, offset) in enumerate(
        zip(sizes, *best_fit(sizes, 20), strict=True)
    ):
        assert (
            offset
            == fills.get(bin_id, 0)
            == max((fill for fill in fills.values() if fill + size <= 20), default=0)
        )
        assert (bin_id == item_index) == (offset == 0)
        fills[bin_id] = offset + size


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, data_dir, sample_texts
):
    packed_df = packed_sequences(spark, data_dir)
    expected = Counter(
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(sample_texts.items())
    )
    assert (
        to_row_counter(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    fills = validate_and_get_fills(packed_df, 2_048)
    assert len(fills) <= math.ceil(sum(fills) / 2_048) + 1


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_case_texts(spark, name):
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u2000\u2003\0'sAΣİß1.語😀",
        "  ",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    fragments += "\u0301\u0323\u0344\u0958\u0f73\u1100\u1161\u212b"
    rows = [(n, "".join(rng.choices(fragments, k=n % 30))) for n in range(1_500)]
    pieces = tokenize_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(name), max_length=8
    )
    assert to_row_counter(pieces) == Counter(reference_pieces(rows, 8, name))


def test_merging_residual_bins_reduces_sequence_count(spark):
    rng = random.Random(0)
    pieces = make_lengths_df(spark, [rng.randint(1, 30) for _ in range(1_600)])
    merged_fills, unmerged_fills = (
        validate_and_get_fills(
            pack_pieces(pieces, 500, group_size=40, fan_in=4, nearly_full=threshold),
            500,
        )
        for threshold in (0.99, 0)
    )
    assert sum(merged_fills) == sum(unmerged_fills)
    assert (
        len(merged_fills) <= 1.1 * sum(merged_fills) / 500 < 0.8 * len(unmerged_fills)
    )


@pytest.mark.parametrize("fan_in", [2, 5])
def test_finalising_bins_early_does_not_change_sequence_count(
    spark, monkeypatch, fan_in
):
    # A bin with two long pieces can only fit one of the rare short pieces, so nearly every bin is underfilled.
    rng = random.Random(fan_in)
    pieces = make_lengths_df(
        spark,
        [rng.randint(*rng.choice([(170, 215)] * 9 + [(130, 170)])) for _ in range(900)],
    )
    assert packing.bins_worth_merging(15, fan_in) < 15
    fills = validate_and_get_fills(
        pack_pieces(pieces, 500, group_size=60, fan_in=fan_in), 500
    )
    assert sum(fill < 495 for fill in fills) > 15 * 20
    monkeypatch.setattr(packing, "bins_worth_merging", lambda *_: 10**9)
    assert len(fills) == len(
        validate_and_get_fills(
            pack_pieces(pieces, 500, group_size=60, fan_in=fan_in), 500
        )
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark, either_size):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 30)) for n in range(1_200)] + [(None, 7)] * 100
    forward_df, reversed_df = (
        create_literal_df(spark, data, "doc_id long, length long")
        for data in (rows, rows[::-1])
    )
    packed_df, packed_reversed_df = (
        pack_pieces(df, 100, group_size=500)
        for df in (forward_df.coalesce(1), reversed_df.repartition(5))
    )
    assert to_row_counter(packed_df) == to_row_counter(packed_reversed_df)
    assert sum(validate_and_get_fills(packed_df, 100)) == sum(
        length for _, length in rows
    )


def test_preserves_unmergeable_bins(spark):
    assert (
        validate_and_get_fills(
            pack_pieces(make_lengths_df(spark, [6] * 200), 10, group_size=20, fan_in=5),
            10,
        )
        == [6] * 200
    )


def test_assembled_sequences_contain_documents_in_offset_order(spark):
    rows = [(n, prose(n, n)) for n in range(20)]
    packed_df = pack_pieces(
        tokenize_pieces(make_documents_df(spark, rows), max_length=100), capacity=100
    )
    recovered = {}
    for _, ids, doc_ids, offsets in assemble_sequences(packed_df).collect():
        parts = np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        recovered |= {
            doc_id: part.tobytes() for doc_id, part in zip(doc_ids, parts, strict=True)
        }
    assert recovered == {piece[0]: piece[-1] for piece in reference_pieces(rows, 100)}


def test_handles_null_lengths_and_column_collisions_and_rejects_oversized_pieces(spark):
    pieces = make_lengths_df(spark, [None, 4, 6]).selectExpr(
        "*", "'a' AS _key", "'b' AS _place", "'c' AS offset"
    )
    packed_df = pack_pieces(pieces, 10)
    assert validate_and_get_fills(packed_df, 10) == [10]
    assert to_row_counter(packed_df, "_key", "_place") == {("a", "b"): 3}
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 5)


def test_edge_case_rows(odd):
    packed_df = pack_pieces(tokenize_pieces(odd))
    assert to_row_counter(packed_df.drop("sequence_id", "offset")) == Counter(
        reference_pieces(EDGE_CASE_ROWS)
    )
    assert validate_and_get_fills(packed_df, 2_048)


def test_empty_table(empty):
    assert pack_pieces(tokenize_pieces(empty)).isEmpty()
