"""Test spelling variant detection against a brute-force search over all single-character edits."""

import itertools
import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping

import numpy as np
import pytest

from bounceback.llm.letter_tree import LetterTree, letter_counts
from bounceback.llm.spelling import (
    correct_spelling,
    group_spelling_variants,
    group_variants,
    find_near_pairs,
)
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_row_counter,
    make_documents_df,
    with_clashing_columns,
)


def reference_counts(
    texts: Iterable[str | None], min_length: int = 6, min_count: int = 5
) -> dict[str, int]:
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    return {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }


def reference_neighbours(words: Iterable[str]) -> dict[str, set[str]]:
    neighbours = {word: set() for word in words}
    replacements = {"", *itertools.chain.from_iterable(neighbours)}
    for word in neighbours:
        edits = {
            word[:pos] + replacement + word[pos + 1 :]
            for pos in range(len(word))
            for replacement in replacements
        }
        for other in (edits - {word}) & neighbours.keys():
            neighbours[word].add(other)
            neighbours[other].add(word)
    return neighbours


def reference_variants(counts: Mapping[str, int]) -> Counter:
    neighbours = reference_neighbours(counts)
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    corrections = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return Counter(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def make_word_counts_df(spark, counts: Mapping[str, int]):
    return create_literal_df(
        spark, counts.items(), "word string, n bigint"
    ).repartition(3)


def to_code_points(words: Iterable[str]) -> np.ndarray:
    return np.array([[*map(ord, word)] for word in words])


def test_groups_known_spelling_variants(spark):
    # The misspellings are synthetic test data.
    counts = {
        "Receive": 125,
        "receve": 25,
        "receved": 5,
        "erceive": 5,
        "deceive": 26,
        "rarely": 4,
        "short": 9,
    }
    counts |= {"batter": 30, "better": 30, "bitter": 6, "Éclair": 5, "éclair": 25}
    docs_df = make_documents_df(
        spark, [(1, f"{word}, 7" * n) for word, n in counts.items()]
    )
    assert to_row_counter(group_spelling_variants(docs_df)) == Counter(
        [
            ("receive", None, "receive", 125, 2, None),
            ("receve", "receive", "receive", 25, 2, 125),
            ("receved", "receve", "receive", 5, 1, 25),
            ("erceive", None, "erceive", 5, 0, None),
            ("deceive", None, "deceive", 26, 1, None),
            ("batter", None, "batter", 30, 2, None),
            ("better", None, "better", 30, 2, None),
            ("bitter", "batter", "batter", 6, 2, 30),
            ("Éclair", "éclair", "éclair", 5, 1, 25),
            ("éclair", None, "éclair", 25, 1, None),
        ]
    )


def test_sample_document_variants_match_brute_force(spark, data_dir, sample_texts):
    expected = reference_variants(reference_counts(sample_texts.values()))
    assert sum(form is not None for _, form, *_ in expected) > 100
    assert (
        to_row_counter(
            group_spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"))
        )
        == expected
    )


@pytest.mark.parametrize("letters_per_shard", [150, 3_000, 10**6])
def test_each_pair_is_found_once_regardless_of_shard_size(spark, letters_per_shard):
    rng = random.Random(0)
    # The first two letters map to the same dimension of the tree.
    words = {"".join(rng.choices("aábcd語", k=rng.randint(1, 7))) for _ in range(6_000)}
    pairs = find_near_pairs(
        make_word_counts_df(spark, dict.fromkeys(words, 1)), letters_per_shard
    ).collect()
    expected = [
        (word, other)
        for word, neighbours in reference_neighbours(words).items()
        for other in neighbours
        if word < other
    ]
    assert Counter(tuple(sorted([pair.word, pair.near])) for pair in pairs) == Counter(
        expected
    )


def test_long_correction_chains_resolve_to_root(spark, either_size):
    counts = {"b" * step + "a" * (19 - step): 5**step for step in range(20)}
    expected = reference_variants(counts)
    assert {root for _, _, root, *_ in expected} == {"b" * 19}
    assert (
        to_row_counter(group_variants(make_word_counts_df(spark, counts))) == expected
    )


def test_bounding_boxes_prune_nearly_all_comparisons():
    rng = random.Random(1)
    points = letter_counts(
        to_code_points(rng.choices("abcdefghiklmnoprstu", k=8) for _ in range(30_000)),
        8,
    )
    tree = LetterTree.build(points, 8)
    _, leaves = tree.leaves(points[:500], 1, 1)
    assert tree.size[leaves].sum() < 0.015 * 500 * len(points)


def test_large_anagram_set_is_partitioned_and_searched_exactly(spark):
    anagrams = ["".join(letters) for letters in itertools.permutations("abcdefgh")]
    points = letter_counts(to_code_points(anagrams), 8)
    tree = LetterTree.build(points, 8)
    _, leaves = tree.leaves(points[::100], 1, 1)
    assert tree.size[tree.child == 0].max() <= 16
    assert tree.size[leaves].sum() < 0.25 * len(points[::100]) * len(points)

    counts = dict.fromkeys(anagrams[::11], 50) | {
        word[:3] + word[4:]: 5 for word in anagrams[::97]
    }
    counts |= {word.replace("c", "d"): 7 for word in anagrams[::89]}
    assert to_row_counter(
        group_variants(make_word_counts_df(spark, counts), letters_per_shard=2_000)
    ) == reference_variants(counts)


def test_very_long_words(spark):
    word = "".join(random.Random(2).choices("acgt", k=100_000))
    deletion = word[:70_000] + word[70_001:]
    substitution = f"x{word[1:]}"
    variants_df = group_spelling_variants(
        make_documents_df(
            spark, [(1, f"{word} " * 25), (2, f"{deletion} {substitution} " * 5)]
        )
    )
    assert to_row_counter(variants_df, "word", "root", "n_near") == Counter(
        [(word, word, 2), (deletion, word, 1), (substitution, word, 1)]
    )


def test_edge_case_rows_and_empty_table(odd, empty):
    conflicting_df = odd.withColumns(
        {name: odd.doc_id for name in ("word", "run", "n", "form", "root")}
    )
    expected = reference_variants(
        reference_counts(
            [text for _, text in EDGE_CASE_ROWS], min_length=5, min_count=2
        )
    )
    assert (
        to_row_counter(
            group_spelling_variants(conflicting_df, min_length=5, min_count=2)
        )
        == expected
    )
    empty_result_df = group_spelling_variants(empty)
    assert (
        empty_result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and empty_result_df.isEmpty()
    )


def test_dominance_must_exceed_one(empty):
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(empty, dominance=1)


def test_replaces_misspellings_with_roots_and_preserves_other_data(
    spark, either_size, empty
):
    # The misspellings are synthetic test data.
    corrections = {
        "hospitl,\n\tHospitl, HOSPITL: hospil2 hospitls.": "hospital,\n\tHospital, HOSPITAL: hospital2 hospitls.",
        "Réunon \U0001f600 hospital": "Réunion \U0001f600 hospital",
        f"{LONG_TEXT} hospitl": f"{LONG_TEXT} hospital",
    }
    counts = [
        ("hospital", 500),
        ("hospitl", 50),
        ("hospil", 5),
        ("réunion", 90),
        ("réunon", 6),
    ]
    variants_df = group_variants(
        create_literal_df(spark, counts, "word string, n long")
    )
    rows = [*EDGE_CASE_ROWS, *itertools.product([4, 7, 7, None], corrections)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    corrected_df = correct_spelling(docs_df, variants_df)
    expected_df = with_clashing_columns(
        make_documents_df(
            spark, [(doc_id, corrections.get(text, text)) for doc_id, text in rows]
        )
    )
    assert corrected_df.columns == docs_df.columns and to_row_counter(
        corrected_df
    ) == to_row_counter(expected_df)
    assert correct_spelling(empty, variants_df).isEmpty()
