"""Detect and collapse periodic runs (consecutive repetitions of a word sequence) in text.

A run that repeats q words at least three times contains a dyadic block of s words, where s <= q < 2s, that recurs
q words later. For each block, we look up the occurrences that start in the next block. They form an arithmetic
progression, which leaves at most four candidate periods. Extending a candidate in both directions gives its run.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from bounceback.llm.arrays import (
    changes,
    chunk_texts,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from bounceback.llm.corpus import text_or_empty, with_struct_fields
from bounceback.llm.substring_index import NOWHERE, SubstringIndex

_RUN_ANALYSIS_SCHEMA = "struct<n_words:long, runs:array<struct<start:long, length:long, period:long>>, collapsed:string>"
_CHUNK_BYTES = 300_000
_BLOCKS_PER_SEARCH = 50_000
_WORD_PATTERN = re.compile(rb"\S+")


def _candidates(
    index: SubstringIndex, size: int, starts: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return candidate (block start, period) pairs for runs covering each block, with `size <= period < 2 * size`."""
    first = index.suffixes.successor(spans, starts + size, starts + 2 * size)
    has_first = first != NOWHERE
    starts = starts[has_first]
    spans = spans[:, has_first]
    first = first[has_first]
    second = index.suffixes.successor(spans, first + 1, starts + 2 * size)
    has_second = second != NOWHERE
    block = starts[has_second]
    first_pos = first[has_second]
    second_pos = second[has_second]
    # With a third occurrence, the block is itself periodic with the progression's step. A longer period must then
    # align the start or end of that shorter-period repetition with the same boundary around the later occurrences.
    shifted = block + second_pos - first_pos
    end_aligned = (
        first_pos
        + index.match_after(first_pos, second_pos)
        - index.match_after(block, shifted)
    )
    start_aligned = (
        first_pos
        - index.match_before(first_pos, second_pos)
        + index.match_before(block, shifted)
    )
    starts = np.concatenate([starts, block, block, block])
    periods = np.concatenate([first, second_pos, end_aligned, start_aligned]) - starts
    in_range = (periods >= size) & (periods < 2 * size)
    return starts[in_range], periods[in_range]


def find_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return rows of run starts, lengths and periods, sorted by start and period. The last symbol must be unique."""
    index = SubstringIndex(symbols, min_count=min_repeats - 1)
    run_batches = [np.zeros((3, 0), np.int64)]
    for blocks in index.blocks:
        for batch_start in range(0, len(blocks.starts), _BLOCKS_PER_SEARCH):
            batch = slice(batch_start, batch_start + _BLOCKS_PER_SEARCH)
            queries = blocks.starts[batch].astype(np.int64), blocks.spans[
                :, batch
            ].astype(np.int64)
            pos, period = _candidates(index, blocks.size, *queries)
            pos, period = (
                pos[pos + period < len(symbols)],
                period[pos + period < len(symbols)],
            )
            left_extension = index.match_before(pos, pos + period)
            length = left_extension + period + index.match_after(pos, pos + period)
            is_run = length >= np.maximum(min_length, min_repeats * period)
            run_batches.append(
                np.stack([pos - left_extension, length, period])[:, is_run]
            )
    runs = np.concatenate(run_batches, axis=1)
    # Multiples of a run's period produce the same span, so deduplicate spans and keep the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, changes(runs[0]) | changes(runs[1])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _analyze_runs(texts: pa.Array, min_repeats: int, min_words: int) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    n_words = np.bincount(text_indices, minlength=len(texts))
    # Give each text its own symbols and a unique end sentinel, so that all texts can share one index.
    offsets = lengths_to_offsets(n_words + 1)
    positions = np.arange(len(words)) + text_indices
    symbols = -1 - np.arange(offsets[-1])
    symbols[positions] = (
        text_indices << 32 | words.dictionary_encode().indices.to_numpy()
    )

    start, length, period = find_runs(symbols, min_repeats, min_words)
    coverage_deltas = np.zeros(len(symbols), np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    keep_mask = coverage_deltas.cumsum()[positions] == 0
    collapsed_words = list_array(
        np.bincount(text_indices[keep_mask], minlength=len(texts)),
        words.filter(keep_mask),
    )
    run_text_indices = np.searchsorted(offsets, start, side="right") - 1
    runs = struct_array(
        start=start - offsets[run_text_indices], length=length, period=period
    )
    return struct_array(
        n_words=n_words,
        runs=list_array(np.bincount(run_text_indices, minlength=len(texts)), runs),
        collapsed=pc.binary_join(collapsed_words, pa.scalar(" ", words.type)),
    )


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < 3:
        raise ValueError(
            "min_repeats must be at least 3: a shorter run need not repeat a whole block"
        )


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add each document's `n_words`, periodic `runs` and `collapsed` text, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of `length` words from `start`
    that repeats its smallest `period` at least `min_repeats` times and has at least `min_words` words. Runs may
    overlap; all are returned, sorted by start and then by period. `collapsed` drops the words after the first period
    of each run and joins the rest with single spaces.

    Null text is treated as empty: no words, no runs and an empty `collapsed`. Returns one row per input row, so null
    or duplicate IDs and duplicate rows pass through, and empty input gives empty output. Existing columns with the
    three output names are replaced and all others are preserved. Even a very long text is indexed in full by a single
    Python worker, using about 150 bytes per word.
    """
    _validate_min_repeats(min_repeats)

    @arrow_udf(_RUN_ANALYSIS_SCHEMA)
    def analyze_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _analyze_runs(chunk, min_repeats, min_words)
                    for chunk in chunk_texts(texts, _CHUNK_BYTES)
                ]
            )

    return with_struct_fields(docs, analyze_runs_udf(text_or_empty()))


def _collapse_text_runs(text: bytes, runs: list[dict]) -> bytes:
    word_ends = np.fromiter(
        (word.end() for word in _WORD_PATTERN.finditer(text)), np.int64
    )
    segments, position = [], 0
    for drop_start, drop_end in sorted(
        (run["start"] + run["period"], run["start"] + run["length"]) for run in runs
    ):
        segments.append(text[position : word_ends[drop_start - 1]])
        position = max(position, word_ends[drop_end - 1])
    return b"".join([*segments, text[position:]])


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse each run in `text` to its first period, preserving formatting. Does not shuffle.

    Keeps the same words as `collapsed` in `find_periodic_runs`. Only the whitespace before a dropped word is removed
    with it, so other line breaks and indentation are preserved. Text without runs, including null or empty text, is
    unchanged. Returns one row per input row with all its columns, so duplicate IDs and rows pass through, and empty
    input gives empty output. Even a very long text is indexed in full by a single Python worker.
    """
    _validate_min_repeats(min_repeats)

    @arrow_udf("binary")
    def collapse_runs_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = []
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                runs_per_text = (
                    _analyze_runs(chunk, min_repeats, min_words)
                    .field("runs")
                    .to_pylist()
                )
                rows = zip(
                    chunk.cast(pa.binary()).to_pylist(), runs_per_text, strict=True
                )
                results += [
                    _collapse_text_runs(text, runs) if runs else None
                    for text, runs in rows
                ]
            yield pa.array(results, pa.binary())

    return docs.withColumn(
        "text", coalesce(collapse_runs_udf(text_or_empty()).cast("string"), "text")
    )
