"""Test benchmark decontamination against injected leaks and a brute-force pairwise search."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm import decontamination
from bounceback.llm.decontamination import IndexSettings, drop_contaminated, find_leaks
from bounceback.llm.latent_space import (
    PASSAGE_WORDS,
    TERMS,
    LatentSpace,
    Passages,
    compute_idf,
    randomised_svd,
    character_classes,
)
from bounceback.llm.leak_checks import BenchmarkItem, LeakRules, lcs_length
from bounceback.llm.queries import benchmark_leaks, read_table
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    to_row_counter,
    make_documents_df,
    prose,
)
from tests.support import collect_by_key


def words_of(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def compute_lcs_length(item, words):
    masks = {
        word: sum(1 << pos for pos, other in enumerate(item) if other == word)
        for word in item
    }
    return lcs_length(masks, len(item), words)


def make_items_df(spark, rows):
    return create_literal_df(spark, rows, "item_id bigint, text string")


def collect_leaked_items(df):
    return collect_by_key(df, "doc_id", "leaks.item_id")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, words):
    dp = np.zeros((len(item) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(item), len(words)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (item[i] == words[j]), dp[i, j + 1], dp[i + 1, j]
        )
    assert compute_lcs_length(item, words) == dp[-1, -1]


def test_idf_counts_passages_across_all_documents(spark):
    idf, n_passages = compute_idf(
        make_documents_df(
            spark, [(1, "Rare, rare common"), (2, "common " * 37), (3, "...")]
        )
    )
    assert n_passages == 4
    assert np.unique(idf) == pytest.approx(np.log([1, 6 / 5, 6 / 2, 6]))


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = np.random.default_rng(0)
    terms = (
        1
        + 20 * rng.integers(8, size=(500, 1))
        + rng.integers(30, size=(500, PASSAGE_WORDS))
    )
    idf = rng.uniform(1, 3, TERMS).astype(np.float32)
    weights = rng.uniform(0.5, 2, 500)
    passages = create_literal_df(
        spark,
        zip(terms.tolist(), weights, strict=True),
        "terms array<int>, weight double",
    )
    space = randomised_svd(passages.repartition(3), idf, np.arange(1, 171), rank=8)

    dense = np.stack([np.bincount(row, minlength=171) for row in terms]) * idf[:171]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    np.testing.assert_allclose(space.project(terms), dense @ space.basis, atol=1e-5)
    weighted = dense * np.sqrt(weights)[:, None]
    singular_values = np.linalg.norm(weighted @ space.basis, axis=0)
    np.testing.assert_allclose(
        singular_values, np.linalg.svdvals(weighted)[:8], rtol=0.01
    )


def test_query_flags_exactly_the_documents_that_quote_an_item(
    spark, data_dir, sample_texts
):
    items = sorted(map(tuple, read_table(spark, data_dir, "benchmark").collect()))
    quoted = {
        doc_id: [str(n) for n, item in items if item in text]
        for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: (bool(item_ids), ",".join(item_ids))
        for doc_id, item_ids in quoted.items()
    }
    assert (
        collect_by_key(
            benchmark_leaks(spark, data_dir), "doc_id", "contaminated", "items"
        )
        == expected
    )


def test_paraphrase_retrieval_has_high_recall_against_brute_force(
    spark, larger_data_dir, sample_texts
):
    rng, items = (
        random.Random(0),
        pq.read_table(f"{larger_data_dir}/benchmark.parquet").to_pydict(),
    )
    items = dict(zip(items["item_id"], map(words_of, items["text"]), strict=True))
    base_docs = [
        words for words in map(words_of, sample_texts.values()) if len(words) > 60
    ]
    texts = {}
    for item_id, item in items.items():
        # Synthetic paraphrases: replace 25% of the words and insert a new word before 10% of them.
        paraphrase = [
            rng.choice(base_docs[item_id]) if rng.random() < 0.25 else word
            for word in item
        ]
        padded = [
            f"{rng.choice(base_docs[item_id])} {word}" if rng.random() < 0.1 else word
            for word in paraphrase
        ]
        texts[-1 - item_id] = " ".join(
            [*base_docs[item_id][: item_id % 30], *padded, *base_docs[item_id][30:50]]
        )

    expected = {
        (doc_id, item_id)
        for doc_id, words in ((doc_id, text.split()) for doc_id, text in texts.items())
        for item_id, item in items.items()
        if len(set(item) & set(words)) > len(set(item)) / 3
        and compute_lcs_length(item, words) >= 0.7 * len(item)
    }
    docs = make_documents_df(spark, (sample_texts | texts).items())
    leaks = collect_leaked_items(
        find_leaks(docs, read_table(spark, larger_data_dir, "benchmark"))
    )
    actual = {(doc_id, item_id) for doc_id in texts for item_id in leaks[doc_id]}
    assert len(expected) > 120 and len(actual & expected) >= 0.97 * len(expected)
    assert all(doc_id == -1 - item_id for doc_id, item_id in actual)


def brute_force_best_matches(texts, items, idf, n_passages, rules):
    doc_passages, item_passages = (
        Passages(pa.array(strings), character_classes()) for strings in (texts, items)
    )
    best_matches = {}
    for item_id, words in enumerate(
        np.split(item_passages.words, item_passages.offsets[1:-1])
    ):
        item = BenchmarkItem(item_id, words, words[:0], idf, n_passages)
        for doc_id, passage_start in zip(
            doc_passages.owners.tolist(), doc_passages.firsts.tolist(), strict=True
        ):
            start = max(passage_start - len(words), doc_passages.offsets[doc_id])
            end = min(
                passage_start + PASSAGE_WORDS + len(words),
                doc_passages.offsets[doc_id + 1],
            )
            if scores := item.check(doc_passages.words[start:end].tolist(), rules):
                best_matches[doc_id, item_id] = max(
                    best_matches.get((doc_id, item_id), ()), scores
                )
    return best_matches


@pytest.mark.parametrize(
    ("rules", "index"),
    [
        (LeakRules(), IndexSettings()),
        (
            LeakRules(paraphrased_share=0.2, answer_share=0),
            IndexSettings(min_cosine=-1),
        ),
    ],
)
def test_heavy_paraphrase_detection_matches_brute_force(
    spark, data_dir, sample_texts, rules, index
):
    rng = random.Random(0)
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    base_docs = [
        words for words in map(words_of, sample_texts.values()) if len(words) > 60
    ]
    counts = Counter(word for doc in base_docs for word in doc)
    texts = [" ".join(doc[:60]) for doc in base_docs]
    for item in map(words_of, items):
        # Synthetic paraphrases: replace either the rarest words or a random 30-60% of all words.
        positions = sorted(
            range(len(item)), key=[counts[word] for word in item].__getitem__
        )
        rarest = [positions[: int(ratio * len(item))] for ratio in (0.25, 0.3)]
        for replaced in rarest + [
            rng.sample(positions, int(ratio * len(item)))
            for ratio in (0.3, 0.45, 0.55, 0.6)
        ]:
            doc = rng.choice(base_docs)
            paraphrase = [
                prose(rng.random(), 1) if pos in replaced else word
                for pos, word in enumerate(item)
            ]
            texts.append(
                " ".join(
                    [*doc[: rng.randrange(60)], *paraphrase, *doc[: rng.randrange(60)]]
                )
            )

    docs = make_documents_df(spark, enumerate(texts))
    expected = brute_force_best_matches(texts, items, *compute_idf(docs), rules)
    leaks_df = find_leaks(
        docs, make_items_df(spark, enumerate(items)), rules, index
    ).selectExpr("doc_id", "inline(leaks)")
    assert len(expected) > 150
    assert {
        (row.doc_id, row.item_id): (row.lcs_share, row.answer_share)
        for row in leaks_df.collect()
    } == expected


def test_candidate_retrieval_uses_latent_space(spark, monkeypatch):
    docs = make_documents_df(spark, [(1, f"{prose(1)} {prose(2, 30)}")])
    benchmark = make_items_df(spark, [(7, prose(2, 30))])
    (leak,) = find_leaks(docs, benchmark).first().leaks
    assert leak.item_id == 7 and leak.cosine >= IndexSettings().min_cosine
    monkeypatch.setattr(
        LatentSpace,
        "with_unit_terms",
        lambda space: replace(space, basis=0 * space.basis),
    )
    assert find_leaks(docs, benchmark).first().leaks == []


def test_detects_quotes_at_every_offset_for_any_item_length(spark):
    items = {length: prose(length, 4_000)[:length] for length in (3_999, 4_000, 20_000)}
    quotes = [
        (
            100_000 * length + start,
            " ".join(
                [prose(start, start % 30), *words[start : start + 24], prose(start, 9)]
            ),
        )
        for length, words in ((length, text.split()) for length, text in items.items())
        for start in range(len(words) - 23)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, quotes), make_items_df(spark, items.items())
    )
    assert collect_leaked_items(leaks_df) == {
        doc_id: [doc_id // 100_000] for doc_id, _ in quotes
    }


def test_short_item_matches_as_exact_phrase_unless_likely_by_chance(spark):
    short_item = "name the largest known moon"
    rows = [(n, f"{prose(n)} of the {prose(-n)}") for n in range(10, 60)]
    rows += [
        (1, short_item.title()),
        (2, f"{prose(2)} {short_item}? {prose(3)}"),
        (3, "name the largest um known moon"),
    ]
    rows += [(4, "name the largest known"), (5, "Of the.")]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_items_df(spark, [(7, short_item), (8, "of the")]),
    )
    assert collect_leaked_items(leaks_df.where("size(leaks) > 0")) == {
        1: [7],
        2: [7],
        5: [8],
    }


def test_detects_short_item_regardless_of_corpus_duplication(spark):
    texts = [
        f"{prose(0)} largest known moon {prose(1)}",
        *(f"{prose(n)} moon known largest" for n in range(2, 10)),
    ]
    benchmark = make_items_df(spark, [(7, "largest known moon")])
    texts += [prose(n) for n in range(10, 50)]
    for n_copies in (1, 300):
        leaks_df = find_leaks(
            make_documents_df(spark, enumerate(texts * n_copies)), benchmark
        ).where("size(leaks) > 0")
        assert collect_leaked_items(leaks_df) == {
            i * len(texts): [7] for i in range(n_copies)
        }


def test_results_are_independent_of_block_size(spark, monkeypatch):
    items = [(n, prose(1_000 + n, PASSAGE_WORDS)) for n in range(4)]
    thresholds = set()
    search = decontamination._search
    monkeypatch.setattr(
        decontamination,
        "_search",
        lambda *args: thresholds.add(args[1].min_cosine) or search(*args),
    )
    # Synthetic paraphrases: insert a new word after each word of the item.
    rows = [
        (n, " ".join(f"{word} {prose(k, 1)}" for k, word in enumerate(text.split())))
        for n, text in items
    ]
    docs = make_documents_df(spark, [*rows, (9, items[0][1])])
    benchmark = make_items_df(spark, items)
    single_block, multi_block = (
        collect_leaked_items(
            find_leaks(
                docs,
                benchmark,
                settings=IndexSettings(min_cosine=0.95, block_characters=size),
            )
        )
        for size in (10_000, 150)
    )
    assert single_block[9] == [0] and multi_block == single_block
    assert thresholds == {0.95}


def test_question_stem_alone_is_not_flagged(spark):
    stem = "which of the following is not"
    preamble = "read the text below and then pick the one answer that fits best"
    items = [
        (7, f"{stem} a prime number"),
        (8, f"{stem} a mammal"),
        (9, f"{preamble} why do comets grow tails"),
    ]
    rows = [
        (n, f"{prose(n, 20)} {stem} {prose(-n, 20)} {preamble}") for n in range(10, 60)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, [*rows, (1, f"{prose(1)} {items[2][1]}")]),
        make_items_df(spark, items),
    )
    assert collect_leaked_items(leaks_df.where("size(leaks) > 0")) == {1: [9]}


def test_one_megabyte_benchmark_searches_corpus_once(spark, monkeypatch):
    items = [(n, prose(n, 60)) for n in range(2_900)]
    calls = []
    search = decontamination._search
    monkeypatch.setattr(
        decontamination, "_search", lambda *args: calls.append(1) or search(*args)
    )
    docs = make_documents_df(
        spark, [(n, f"{prose(10_000 + n)} {text}") for n, text in items[::100]]
    )
    assert collect_leaked_items(find_leaks(docs, make_items_df(spark, items))) == {
        n: [n] for n, _ in items[::100]
    }
    assert sum(len(text) for _, text in items) > 10**6 and calls == [1]


def test_common_words_match_only_when_as_closely_spaced_as_in_item(spark):
    common = "it is one of the few that was".split()
    rare = prose(1, 8).split()
    rows = [(n, " ".join([*reversed(common), prose(n, 10)])) for n in range(10, 60)]
    rows += [
        (1, " ".join(f"{word} {prose(100 + n, 3)}" for n, word in enumerate(common)))
    ]
    rows += [
        (2, " ".join([prose(2, 8), *common])),
        (3, " um ".join([*rare[:3], *common])),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_items_df(spark, [(7, " ".join([*rare, *common]))]),
    )
    assert collect_leaked_items(leaks_df.where("size(leaks) > 0")) == {2: [7], 3: [7]}


def test_half_of_item_is_flagged_only_with_its_answer(spark):
    question = prose(1, 40).split()
    answer = "forty two parsecs"
    first_half = " ".join(question[:20])
    rows = [
        (1, f"{first_half} {prose(2, 20)}"),
        (2, f"{first_half} {prose(2, 5)} {answer}"),
        (3, answer),
    ]
    rows += [(4, " ".join(reversed(question))), (5, ",\n".join(question).upper())]
    benchmark = create_literal_df(
        spark,
        [(7, " ".join(question), answer)],
        "item_id int, text string, answer string",
    )
    assert collect_leaked_items(
        find_leaks(make_documents_df(spark, rows), benchmark)
    ) == {1: [], 2: [7], 3: [], 4: [], 5: [7]}


def test_flags_long_quote_or_full_question_regardless_of_overlap_ratio(spark):
    long = prose(1, 550).split()
    short = prose(2, 18).split()
    quotes = [
        long[100:300],
        long[301:325],
        long[301:324],
        [*long[:20], "um", *long[20:40]],
        short[:12],
        short[:11],
    ]
    docs = make_documents_df(
        spark,
        [
            (n, " ".join([prose(10 + n), *quote, prose(20 + n)]))
            for n, quote in enumerate(quotes)
        ],
    )
    leaks_df = find_leaks(
        docs, make_items_df(spark, [(7, " ".join(long)), (8, " ".join(short))])
    )
    assert collect_leaked_items(leaks_df) == {
        0: [7],
        1: [7],
        2: [],
        3: [],
        4: [8],
        5: [],
    }


def test_searches_all_benchmark_blocks(spark):
    items = [(n, prose(1_000 + n, 6 + 3 * n)) for n in range(12)]
    rows = [(n, f"{prose(n)} {text} {prose(n + 50)}") for n, text in items] + [
        (99, " ".join(dict(items).values()))
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_items_df(spark, items),
        settings=IndexSettings(block_characters=900),
    )
    assert collect_leaked_items(leaks_df) == {n: [n] for n in range(12)} | {
        99: list(range(12))
    }


def test_long_item_matches_on_any_chunk_and_is_reported_once(spark):
    item = prose(1, 3_000)
    docs = make_documents_df(
        spark, [(1, item), (2, item[-4_000:]), (3, prose(2, 3_000))]
    )
    assert collect_leaked_items(
        find_leaks(docs, make_items_df(spark, [(7, item)]))
    ) == {1: [7], 2: [7], 3: []}


def test_edge_case_rows_and_items(spark, odd):
    items = [
        (1, prose(55, 30)),
        (1, prose(55, 30)),
        (None, prose(66, 30)),
        (2, LONG_TEXT[-200:]),
    ]
    benchmark = make_items_df(spark, [*items, (3, None), (4, ""), (5, "ba")])
    leaks_df = find_leaks(odd, benchmark)
    assert_columns_untouched(leaks_df, "leaks")
    assert collect_leaked_items(leaks_df.where("size(leaks) > 0")) == {
        5: [1],
        None: [None],
        2**63 - 1: [2],
    }
    clean_df = drop_contaminated(odd, benchmark)
    assert {row[1] for row in to_row_counter(odd) - to_row_counter(clean_df)} == {
        prose(55),
        prose(66),
        LONG_TEXT,
    }
    assert_columns_untouched(clean_df)


def test_empty_tables(spark, odd, empty):
    assert find_leaks(empty, make_items_df(spark, [(1, prose(1))])).isEmpty()
    assert drop_contaminated(odd, make_items_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
