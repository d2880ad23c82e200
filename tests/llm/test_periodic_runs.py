"""Test periodic run detection against a brute-force search over every period and word position."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm.periodic_runs import collapse_runs, find_periodic_runs, find_runs
from bounceback.llm.substring_index import NOWHERE, SubstringIndex, WaveletTree
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    to_row_counter,
    make_documents_df,
    prose,
)
from tests.support import get_physical_plan


def reference_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        for run in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(starts[run]), int(lengths[run])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_findings(text: str | None) -> tuple[int, tuple, str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = reference_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        tuple(runs),
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )


def collect_findings(docs, **options) -> Counter:
    rows = (
        find_periodic_runs(docs, **options)
        .select("doc_id", "n_words", "runs", "collapsed")
        .collect()
    )
    return Counter(
        (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed)
        for row in rows
    )


def assert_all_runs_found(symbols: list[int], min_repeats: int) -> None:
    actual = find_runs(np.array([*symbols, -1]), min_repeats, 1)
    assert list(map(tuple, actual.T.tolist())) == reference_runs(
        symbols, min_repeats, 1
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 12)[
        rng.randrange(len(unit)) : rng.randint(
            len(unit), len(unit) * (12 if depth < 2 else 5)
        )
    ]


@settings(deadline=None)
@given(st.integers(1, 200), st.randoms(use_true_random=True))
def test_range_successor_matches_linear_scan(size, rng):
    values = rng.sample(range(size), size)
    spans = [sorted(rng.choices(range(size + 1), k=2)) for _ in range(50)]
    bounds = [sorted(rng.choices(range(2 * size + 2), k=2)) for _ in spans]
    expected = [
        min(
            (value for value in values[start:end] if lower <= value < upper),
            default=NOWHERE,
        )
        for (start, end), (lower, upper) in zip(spans, bounds, strict=True)
    ]
    assert (
        WaveletTree(np.array(values))
        .successor(np.array(spans).T, *np.array(bounds).T)
        .tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=70))
def test_block_span_covers_suffixes_with_matching_prefix(symbols):
    symbols = [*symbols, -1]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    for blocks in SubstringIndex(np.array(symbols)).blocks:
        for start, span in zip(blocks.starts, blocks.spans.T, strict=True):
            block = symbols[start : start + blocks.size]
            assert [
                rank
                for rank, suffix in enumerate(suffixes)
                if suffix[: blocks.size] == block
            ] == [*range(*span)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(3, 5))
def test_binary_alphabet_runs_match_brute_force(symbols, min_repeats):
    assert_all_runs_found(symbols, min_repeats)


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_nested_runs_match_brute_force(min_repeats):
    for seed in range(400):
        assert_all_runs_found(
            generate_nested_repeats(random.Random(seed), 3), min_repeats
        )


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_detects_period_in_middle_of_progression_at_every_alignment(min_repeats):
    for period in (11, 13, 14, 21, 27):
        for offset in range(16):
            for marker_pos in range(0, period, 3):
                unit = [int(pos == marker_pos) for pos in range(period)]
                assert_all_runs_found([2] * offset + unit * min_repeats, min_repeats)


def test_worked_examples(spark):
    rows = [
        (1, "so no no no no no"),
        (2, "no no no\tno\n\nno no!  no"),
        (3, " a b a b a b a b a a a a a a c "),
    ]
    assert collect_findings(make_documents_df(spark, rows)) == Counter(
        [
            (1, 6, (), "so no no no no no"),
            (2, 7, (), "no no no no no no! no"),
            (3, 15, ((0, 9, 2), (8, 6, 1)), "a b c"),
        ]
    )
    assert collect_findings(
        make_documents_df(spark, rows[:1]), min_repeats=3, min_words=3
    ) == Counter([(1, 6, ((1, 5, 1),), "so no")])


def test_runs_never_cross_documents_and_words_split_only_on_ascii_whitespace(spark):
    rows = [(doc_id, "la la la") for doc_id in range(30)] + [
        (30, "la\xa0" * 9),
        (31, "la\x1c" * 9),
    ]
    assert not any(
        runs for _, _, runs, _ in collect_findings(make_documents_df(spark, rows))
    )


def test_sample_documents_with_repeated_suffixes_match_brute_force(spark, sample_texts):
    # The repeated suffixes are synthetic.
    rows = [
        (doc_id, f"{text} {f'{prose(doc_id, 1 + doc_id % 40)} ' * (doc_id % 7)}")
        for doc_id, text in sample_texts.items()
    ]
    expected = Counter((doc_id, *reference_findings(text)) for doc_id, text in rows)
    assert sum(bool(runs) for _, _, runs, _ in expected) > len(rows) / 3
    assert collect_findings(make_documents_df(spark, rows)) == expected


def test_very_long_runs(spark):
    rows = [(1, "ha " * 500_000), (2, f"{LONG_TEXT} end " * 4)]
    assert collect_findings(make_documents_df(spark, rows)) == Counter(
        [
            (1, 500_000, ((0, 500_000, 1),), "ha"),
            (2, 240_004, ((0, 240_004, 60_001),), f"{LONG_TEXT} end"),
        ]
    )


def test_edge_case_rows_and_empty_tables(odd, empty):
    assert collect_findings(odd) == Counter(
        (doc_id, *reference_findings(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert_columns_untouched(find_periodic_runs(odd), "n_words", "runs", "collapsed")
    assert collect_findings(
        find_periodic_runs(odd, min_repeats=3, min_words=1)
    ) == collect_findings(odd)
    assert not collect_findings(empty)


def test_texts_are_indexed_once_without_shuffle(spark, data_dir):
    plan = get_physical_plan(
        find_periodic_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and plan.count("findings(") == 1


def test_rejects_min_repeats_below_three(empty):
    with pytest.raises(ValueError, match="at least 3"):
        find_periodic_runs(empty, min_repeats=2)


def test_collapse_runs_removes_only_repeated_words_and_preceding_whitespace(spark):
    def collapse_brute_force(text: str) -> str:
        runs = reference_runs(text.split())
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        return "".join(
            token
            for pos, token in enumerate(re.findall(r"\s*\S+|\s+", text))
            if pos not in dropped
        )

    rng = random.Random(0)
    texts = ["def f():\n    x = 1\n" + "    go on\n" * 5 + "    return x\n"]
    for _ in range(300):
        phrases = [
            rng.choices("aé語", k=rng.randint(1, 3)) * rng.randint(1, 7)
            for _ in range(3)
        ]
        words = sum(phrases, []) * rng.choice([1, 1, 4])
        texts.append(
            "".join(rng.choice([" ", "\n", "\r\n\t"]) + word for word in words)
            + rng.choice(["", "\n"])
        )
    assert (
        collapse_brute_force(texts[0])
        == "def f():\n    x = 1\n    go on\n    return x\n"
    )
    assert to_row_counter(
        collapse_runs(make_documents_df(spark, enumerate(texts)))
    ) == Counter(enumerate(map(collapse_brute_force, texts)))


def test_collapse_runs_preserves_edge_case_rows(spark, odd, empty):
    assert to_row_counter(collapse_runs(odd)) == to_row_counter(odd)
    assert collapse_runs(empty).isEmpty()
    assert (
        collapse_runs(make_documents_df(spark, [(1, "\n".join([LONG_TEXT] * 4))]))
        .first()
        .text
        == LONG_TEXT
    )
