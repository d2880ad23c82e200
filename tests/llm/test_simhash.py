"""Test SimHash fingerprints, vantage-point tree search and connected components against brute force."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from bounceback.llm.components import merge_components
from bounceback.llm.queries import near_duplicates
from bounceback.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    group_near_duplicates,
    cluster_fingerprints,
)
from bounceback.llm.vantage_tree import (
    LEAF_SIZE,
    EMPTY_PROBES,
    bits_per_node,
    build_tree,
    find_close_pairs,
    route_to_leaves,
)
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    to_row_counter,
    make_documents_df,
    prose,
)
from tests.support import collect_by_key, count_shuffled_rows


def reference_fingerprint(text):
    normalized = "".join(
        " " if c in "\t\n\v\f\r" else c.lower() if "A" <= c <= "Z" else c for c in text
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = (np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if votes > len(hashes) / 2
    )


def brute_force_edges(points, max_distance):
    return np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )


def reference_components(points, max_distance):
    """Label each point with the lowest index in its connected component."""
    edges = brute_force_edges(points, max_distance)
    labels = np.arange(len(points))
    while (labels[edges[:, 0]] != labels[edges[:, 1]]).any():
        np.minimum.at(labels, edges, labels[edges[:, ::-1]])
    return labels


def generate_clustered_points(seed):
    """Generate random points with neighbours, a long chain, a dense cluster and a block varying in only eight bits."""
    rng = np.random.default_rng(seed)

    def generate_bit_masks(n_points, n_bits):
        return np.bitwise_or.reduce(
            np.uint64(1) << rng.integers(64, size=(n_points, n_bits), dtype=np.uint64),
            1,
        )

    base_points = rng.integers(2**64, size=600, dtype=np.uint64)
    chain = np.bitwise_xor.accumulate(generate_bit_masks(500, 4)) ^ base_points[0]
    groups = (
        base_points,
        base_points ^ generate_bit_masks(600, 5),
        chain,
        base_points[1] ^ generate_bit_masks(500, 4),
        np.arange(256, dtype=np.uint64),
    )
    return np.unique(np.concatenate(groups))


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a B\x0bc", "a b c d e", "É é x\x1cy z w v", "go " * 70_000],
    ids=range(7),
)
def test_fingerprints_match_reference(text):
    assert compute_fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("reach", "leaf_size", "node_bits"),
    [(0, 8, 3), (4, 1, 2), (4, 8, 7), (4, 8, 64), (9, 30, 5)],
)
def test_tree_search_matches_brute_force(reach, leaf_size, node_bits):
    points = generate_clustered_points(reach)
    blocks = find_close_pairs(
        build_tree(points, leaf_size, node_bits), points, EMPTY_PROBES, reach, block=50
    )
    actual = {
        frozenset(pair)
        for left, right in blocks
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    }
    assert actual == set(
        map(frozenset, points[brute_force_edges(points, reach)].tolist())
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    leaf_visits = route_to_leaves(
        build_tree(points, LEAF_SIZE, bits_per_node(len(points))),
        points,
        EMPTY_PROBES,
        4,
    )
    comparisons = sum(
        len(leaf.points) * (len(local_points) + len(probes.points))
        for leaf, local_points, probes in leaf_visits
    )
    assert comparisons < 0.12 * len(points) ** 2 / 2


def test_cross_shard_edges_are_preserved(spark, as_if_large):
    points = generate_clustered_points(1)
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = create_literal_df(
        spark, [(point,) for point in signed_points], "fingerprint bigint"
    ).repartition(3)
    labels = collect_by_key(
        cluster_fingerprints(fingerprints_df, shard_size=60), "fingerprint", "label"
    )
    first_index_by_label = {}
    actual = [
        first_index_by_label.setdefault(labels[point], n)
        for n, point in enumerate(signed_points)
    ]
    assert actual == reference_components(points, 4).tolist()


def test_chain_and_star_components_each_merge_across_tasks(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1_000, n) for n in range(1_001, 1_200)]
    labels_df = create_literal_df(
        spark,
        [(node, edge[1]) for edge in edges for node in edge],
        "node long, label long",
    )
    merged = collect_by_key(
        merge_components(labels_df, links_per_task=100), "node", "label"
    )
    assert sorted(Counter(merged.values()).values()) == [200, 201]
    assert merged[0] == merged[200] != merged[1_000]


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    points = np.array(
        [reference_fingerprint(sample_texts[doc_id]) for doc_id in doc_ids], np.uint64
    )
    rows = zip(doc_ids, points.tolist(), reference_components(points, 4), strict=True)
    expected = {
        doc_id: (f"{point:016x}", doc_ids[root_index])
        for doc_id, point, root_index in rows
    }
    assert (
        collect_by_key(
            near_duplicates(spark, data_dir), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )


def test_keeps_one_document_from_large_near_duplicate_cluster(spark, as_if_large):
    original = prose(1, 3_000)
    rows = [(n, f"{original} {n}" if n % 2 else prose(n + 2)) for n in range(60)]
    assert set(
        collect_by_key(drop_near_duplicates(make_documents_df(spark, rows)), "doc_id")
    ) == {1, *range(0, 60, 2)}


def test_text_is_not_shuffled_when_duplicates_fit_in_broadcast(spark):
    docs_df = create_literal_df(
        spark, [(n, prose(n % 40)) for n in range(50)], "doc_id bigint, text string"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert set(collect_by_key(deduplicated_df, "doc_id")) == set(range(40))
    assert not any(count_shuffled_rows(deduplicated_df))


def test_edge_case_rows(odd, either_size):
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
        (None, 0),
        (None, None),
        (None, 1),
        (0, 0),
    ]
    expected += [(doc_id, doc_id) for doc_id, _ in EDGE_CASE_ROWS[-2:]]
    assert to_row_counter(
        group_near_duplicates(odd), "doc_id", "component_id"
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(odd)
    assert Counter(EDGE_CASE_ROWS) - to_row_counter(
        deduplicated_df, "doc_id", "text"
    ) == Counter([(2, ""), (3, " \t\n"), (None, None), (4, prose(4)), (None, prose(6))])
    assert_columns_untouched(deduplicated_df)


def test_empty_table(empty):
    assert (
        group_near_duplicates(empty).isEmpty() and drop_near_duplicates(empty).isEmpty()
    )
