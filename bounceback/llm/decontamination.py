"""Benchmark decontamination using latent semantic retrieval followed by exact checks.

Documents and benchmark items are split into overlapping passages, whose TF-IDF vectors are projected into a shared
latent space. A passage is a candidate for an item if its cosine similarity to any of the item's passages reaches a
threshold. A candidate is a leak if its context window contains most of the item in order (by longest common
subsequence), a substantial part of the item plus its answer (as in a paraphrase), or a long verbatim quote.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    length,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from bounceback.llm.arrays import changes, chunk_texts, list_array, concat_ranges
from bounceback.llm.corpus import (
    CompressedBroadcast,
    checkpoint_table,
    valid_utf8_text,
    document_join_keys,
    unique_column_name,
)
from bounceback.llm.latent_space import (
    CHUNK_BYTES,
    PASSAGE_WORDS,
    STRIDE,
    TERMS,
    LatentSpace,
    Passages,
    compute_idf,
    randomised_svd,
    hashes_to_terms,
    character_classes,
)
from bounceback.llm.leak_checks import (
    CandidateFilter,
    BenchmarkItem,
    LeakRules,
    stride_multiplier,
    hash_ngrams,
    select_signature_words,
)
from bounceback.operators.stacking import union_by_name

_LEAKS_SCHEMA = "array<struct<item_id: long, cosine: double, lcs_share: double, answer_share: double>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        **dict.fromkeys(("cosine", "lcs_share", "answer_share"), pa.float64()),
    }
)
_PASSAGES_PER_TASK = 4_096
_COSINES_PER_STEP = 2**18


@dataclass(frozen=True)
class IndexSettings:
    """Settings for fitting the latent space and retrieving candidate passages."""

    rank: int = 192
    # A lower threshold is slower but finds looser paraphrases. At -1, every passage is checked against every item.
    min_cosine: float = 0.5
    # The space is fitted on all items and at most this many corpus passages.
    sample_passages: int = 10_000
    # The vocabulary consists of all item terms plus this many of the most common corpus terms.
    common_terms: int = 4_096
    # Target size of each broadcast block of items, at about 100 bytes per character. A larger benchmark needs one
    # corpus scan per block. All blocks share one latent space, so the block size does not affect the result.
    block_characters: int = 2_000_000


class _PassageIndex:
    """A search index over the passage embeddings of one block of benchmark items."""

    def __init__(
        self,
        block: pa.Table,
        space: LatentSpace,
        n_passages: int,
        rules: LeakRules,
        min_cosine: float,
    ):
        self.space = space
        self.rules = rules
        self.min_cosine = min_cosine
        texts, answers = (
            Passages(block[name].combine_chunks(), character_classes())
            for name in ("text", "answer")
        )
        rows = zip(
            block["item_id"].to_pylist(),
            texts.words_by_text(),
            answers.words_by_text(),
            strict=True,
        )
        self.items = [
            BenchmarkItem(key, words, answer, space.idf, n_passages)
            for key, words, answer in rows
            if len(words)
        ]
        self._lengths = np.array([item.length for item in self.items])
        self._directions = space.directions(texts.terms)
        self._owners = np.cumsum(changes(texts.owners)) - 1
        clues = [item.clues(rules, space.idf) for item in self.items]
        self._clues = CandidateFilter(clues, rules)

        short_idx = np.flatnonzero(self._lengths < PASSAGE_WORDS).tolist()
        signatures = {
            (word, i)
            for i in short_idx
            for clue in clues[i][:2]
            for word in select_signature_words(clue, space.idf)
        }
        words, item_idx = np.array(sorted(signatures), np.uint64).reshape(-1, 2).T
        order = np.argsort(hashes_to_terms(words))
        self._rarest_terms = hashes_to_terms(words)[order]
        self._short_items = item_idx[order].astype(np.int64)

    @cached_property
    def _classes(self) -> np.ndarray:
        return character_classes()

    @cached_property
    def _is_rarest(self) -> np.ndarray:
        return np.bincount(self._rarest_terms, minlength=TERMS) > 0

    def _candidates(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs as arrays of passage indices and item indices.

        The surrounding words can dilute the similarity of an item shorter than a passage, so short items are also
        paired with every passage containing one of their signature words (see `select_signature_words`).
        """
        batch_size = max(64, _COSINES_PER_STEP // len(self._directions))
        for start in range(0, len(terms), batch_size):
            cosines = (
                self.space.directions(terms[start : start + batch_size])
                @ self._directions.T
            )
            rows, cols = np.divmod(
                np.flatnonzero(cosines >= self.min_cosine), len(self._directions)
            )
            yield start + rows, self._owners[cols]
        positions = np.flatnonzero(self._is_rarest.take(terms))
        low, high = (
            np.searchsorted(self._rarest_terms, terms.take(positions), side)
            for side in ("left", "right")
        )
        yield np.repeat(positions // PASSAGE_WORDS, high - low), self._short_items[
            concat_ranges(low, high - low)
        ]

    def _surroundings(self, passages: Passages) -> np.ndarray:
        """Return the context windows that may contain a leak, as rows of text index, item index, start and end."""
        rows, item_idx = map(
            np.concatenate, zip(*self._candidates(passages.terms), strict=True)
        )
        text_idx = passages.owners[rows]
        group_sizes = stride_multiplier(self._lengths[item_idx])
        # For long items, group adjacent passages into a single check.
        rows -= (rows - np.searchsorted(passages.owners, text_idx)) % group_sizes
        rows, item_idx = np.divmod(
            np.unique(rows * len(self.items) + item_idx), len(self.items)
        )
        text_idx = passages.owners[rows]
        passage_starts = passages.firsts[rows]
        lengths = self._lengths[item_idx]
        starts = np.maximum(passage_starts - lengths, passages.offsets[text_idx])
        ends = np.minimum(
            passage_starts + STRIDE * (stride_multiplier(lengths) + 1) + lengths,
            passages.offsets[text_idx + 1],
        )
        return np.stack([text_idx, item_idx, starts, ends])[
            :, self._clues.may_leak(passages.words, item_idx, starts, ends)
        ]

    def _cosine(self, passages: Passages, number: int, start: int, end: int) -> float:
        terms = passages.terms[slice(*np.searchsorted(passages.firsts, [start, end]))]
        item_embeddings = self._directions[
            slice(*np.searchsorted(self._owners, [number, number + 1]))
        ]
        return max(
            float((item_embeddings @ embedding).max())
            for embedding in self.space.directions(terms)
        )

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the best match for every benchmark item found in each text."""
        passages = Passages(texts, self._classes)
        best_matches = {}
        for text_idx, item_idx, start, end in self._surroundings(passages).T.tolist():
            if scores := self.items[item_idx].check(
                passages.words[start:end].tolist(), self.rules
            ):
                best_matches[text_idx, item_idx] = max(
                    best_matches.get((text_idx, item_idx), ()), (*scores, start, end)
                )
        leaks = [
            (
                self.items[item_idx].item_id,
                self._cosine(passages, item_idx, start, end),
                lcs_share,
                answer_share,
            )
            for (_, item_idx), (lcs_share, answer_share, start, end) in sorted(
                best_matches.items()
            )
        ]
        counts = Counter(text_idx for text_idx, _ in best_matches)
        return list_array(
            np.array([counts[i] for i in range(len(texts))]),
            pa.array(leaks, _LEAK_ARROW_TYPE),
        )


def _extract_passages(texts: DataFrame) -> DataFrame:
    class_table = character_classes()

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
                terms = Passages(chunk, class_table).terms
                term_lists = list_array(
                    np.full(len(terms), PASSAGE_WORDS),
                    pa.array(terms.ravel(), pa.int32()),
                )
                yield pa.record_batch({"terms": term_lists})

    return (
        texts.select("text")
        .mapInArrow(split_into_passages, "terms array<int>")
        .distinct()
    )


def fit_latent_space(
    texts: DataFrame, items: DataFrame, settings: IndexSettings
) -> tuple[LatentSpace | None, int]:
    """Fit a latent space on the `text` columns of the corpus and the benchmark items.

    Return the space and the number of corpus passages, or `(None, 0)` if no item contains any words.
    """
    item_passages = checkpoint_table(_extract_passages(items), "item-passages")
    if not (n_item_passages := item_passages.count()):
        return None, 0
    idf, n_passages = compute_idf(texts)
    # Sample by text hash so that duplicates contribute no more than a single copy.
    sampled_texts = texts.where(
        pmod(xxhash64("text"), lit(max(n_passages, 1))) < 4 * settings.sample_passages
    )
    sample = (
        _extract_passages(sampled_texts)
        .orderBy(xxhash64("terms"))
        .limit(settings.sample_passages)
    )
    # Give the items as much total weight as the corpus sample so that the space captures their rare words.
    n_sampled = min(n_passages, settings.sample_passages)
    weighted = item_passages.withColumn("weight", lit(1.0)).union(
        sample.withColumn(
            "weight", lit(n_item_passages / max(n_sampled, n_item_passages))
        )
    )
    # Floating-point rounding depends on summation order, so make that order independent of the input partitioning.
    weighted = weighted.repartition(
        math.ceil((n_sampled + n_item_passages) / _PASSAGES_PER_TASK), "terms"
    )
    weighted = checkpoint_table(
        weighted.sortWithinPartitions("terms", "weight"), "weighted-passages"
    )
    item_terms = (
        item_passages.select(explode("terms").alias("term"))
        .where("term > 0")
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    common_terms = np.argsort(idf[1:], kind="stable")[: settings.common_terms] + 1
    return (
        randomised_svd(
            weighted, idf, np.union1d(common_terms, item_terms), settings.rank
        ).with_unit_terms(),
        n_passages,
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    return benchmark.select(
        col("item_id").cast("long"),
        valid_utf8_text().alias("text"),
        make_valid_utf8(coalesce(answer.cast("string"), lit(""))).alias("answer"),
    ).distinct()


def _iter_item_blocks(items: DataFrame, block_characters: int) -> Iterator[pa.Table]:
    n_blocks = math.ceil(
        items.agg(F.sum(length("text") + length("answer"))).first()[0]
        / block_characters
    )
    for block_id in range(n_blocks):
        block = items.where(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block_id
        ).toArrow()
        yield block.sort_by([(name, "ascending") for name in items.columns])


def _search(docs: DataFrame, index: _PassageIndex) -> Column:
    broadcast = CompressedBroadcast(docs.sparkSession, index)

    @arrow_udf(_LEAKS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    broadcast.value.search(chunk)
                    for chunk in chunk_texts(texts, CHUNK_BYTES)
                ]
            )

    return search(valid_utf8_text())


def _with_leaks(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    rules: LeakRules,
    settings: IndexSettings,
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark)
    join_keys = document_join_keys(docs)
    no_leaks = array().cast(_LEAKS_SCHEMA)
    space, n_passages = fit_latent_space(
        docs.select(valid_utf8_text().alias("text")), items, settings
    )
    if space is None:
        return docs.withColumn(name, no_leaks)
    keyed_docs = docs.withColumns(join_keys)
    block_leaks = []
    for block in _iter_item_blocks(items, settings.block_characters):
        if (
            index := _PassageIndex(block, space, n_passages, rules, settings.min_cosine)
        ).items:
            leaks = keyed_docs.select(
                *join_keys, explode_outer(_search(docs, index)).alias(name)
            ).dropna()
            block_leaks.append(checkpoint_table(leaks, "leaks"))
    all_leaks = union_by_name(block_leaks)
    leak = col(name)
    best_matches = all_leaks.groupBy(*join_keys, leak["item_id"]).agg(
        max_by(leak, struct(leak["lcs_share"], leak)).alias(name)
    )
    doc_leaks = checkpoint_table(
        best_matches.groupBy(*join_keys).agg(
            sort_array(collect_list(leak)).alias(name)
        ),
        "leaks",
    )
    return (
        keyed_docs.join(doc_leaks, list(join_keys), "left")
        .withColumn(name, coalesce(name, no_leaks))
        .drop(*join_keys)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Add or replace a `leaks` column with the `item_id` and match scores of each benchmark item found in the text.

    `benchmark` has `item_id`, `text` and an optional `answer`, which defaults to the last third of the item. Items
    are never truncated. Matching ignores case and punctuation. Term weights are computed over all documents and every
    passage is searched; only the latent space is fitted on a sample. If matches for an item tie, `cosine` comes from
    the last one. Each text is held in memory in full, at about 50 bytes per character.

    Null or empty texts and items never match, and a duplicated `item_id` is listed once. Document ids may be null or
    duplicated, since only texts are compared. An empty benchmark produces no leaks, and an empty `docs` produces an
    empty result.
    """
    name = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, name, benchmark, rules, settings)
        .withColumn("leaks", col(name))
        .drop(name)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving all columns unchanged."""
    name = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, name, benchmark, rules, settings)
        .where(size(name) == 0)
        .drop(name)
    )
