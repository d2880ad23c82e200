"""Test lookup table balance and stability, shard assignment and the written shards."""

from collections import Counter

import pytest
import xxhash

from bounceback.llm.queries import SHARDS, read_table, shard_placement
from bounceback.llm.sharding import (
    DEFAULT_TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    to_row_counter,
    make_documents_df,
)
from tests.support import collect_by_key, get_physical_plan


def test_slots_are_assigned_round_robin_in_preference_order():
    size, shard_by_slot = 101, {}
    hashes = [
        [xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (1, 2)]
        for shard in range(7)
    ]
    preferences = [
        [(offset_hash + n * (skip_hash % (size - 1) + 1)) % size for n in range(size)]
        for offset_hash, skip_hash in hashes
    ]
    for i in range(size):
        shard_by_slot[
            next(slot for slot in preferences[i % 7] if slot not in shard_by_slot)
        ] = (i % 7)
    assert build_lookup_table([3, 1, 0, 6, 5, 4, 2], size) == [
        shard_by_slot[slot] for slot in range(size)
    ]


def test_slots_are_balanced_and_shard_removal_remaps_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in range(64) if shard != 17])
    assert set(Counter(before).values()) == {1_024, 1_025}
    assert sum(
        old not in (17, new) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), ([1, 1], 7), ([1, 2], 9), (range(8), 7), ([1], 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_query_maps_documents_to_expected_slots_and_shards(
    spark, data_dir, sample_texts
):
    lookup_table = build_lookup_table(range(SHARDS))
    expected = {}
    for doc_id, text in sample_texts.items():
        slot = (
            int.from_bytes(
                xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42), signed=True
            )
            % DEFAULT_TABLE_SIZE
        )
        expected[doc_id] = slot, lookup_table[slot], len(text.encode())
    assert (
        collect_by_key(
            shard_placement(spark, data_dir), "doc_id", "slot", "shard", "n_bytes"
        )
        == expected
    )


def test_assignment_avoids_shuffle_and_distributes_duplicate_texts_evenly(
    spark, data_dir
):
    assert "hashpartitioning" not in get_physical_plan(
        assign_shards(read_table(spark, data_dir, "documents"), 4)
    )
    shard_sizes = to_row_counter(
        assign_shards(make_documents_df(spark, [(n, "same") for n in range(4_000)]), 4),
        "shard",
    )
    assert len(shard_sizes) == 4 and all(
        900 < size < 1_100 for size in shard_sizes.values()
    )


def test_edge_case_rows_round_trip(odd, tmp_path):
    saved_df = write_shards(odd, f"{tmp_path}/shards", [10, 20], table_size=13)
    assert to_row_counter(saved_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert len(to_row_counter(saved_df.where("doc_id = 5"), "shard")) == 1
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=10",
        "shard=20",
    }
    assert_columns_untouched(saved_df, "slot", "shard")


def test_empty_table(empty, tmp_path):
    assert write_shards(empty, f"{tmp_path}/shards", 4).isEmpty()
