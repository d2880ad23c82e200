"""Span-level language identification for mixed-language text.

A word's script restricts its candidates to the languages written in that script. Naive Bayes on character n-grams
scores the word for each candidate, and Viterbi decoding finds the best label sequence for each text, with a penalty
for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from bounceback.llm.arrays import (
    GOLDEN_GAMMA,
    Characters,
    changes,
    character_table,
    chunk_texts,
    expand_counts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from bounceback.llm.corpus import (
    CompressedBroadcast,
    valid_utf8_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# Inclusive Unicode ranges for each script. Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)),
}
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_COMBINING = 255

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 16
# Feature layout per language: hashed n-gram counts, followed by word counts per script.
_N_FEATURES = 2**_HASH_BITS + _OTHER_SCRIPT + 1
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.02
# Scores are in nats. A single word cannot outweigh two switch penalties unless its script excludes the language.
_WORD_LIMIT = 8.0
_EXCLUSION_PENALTY = 100.0
_SCORES_PER_CHUNK = 2**23

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


def _script_table() -> np.ndarray:
    """Map each code point to a 1-based script id, or 0 for non-letters.

    Combining marks map to `_COMBINING` so that they can inherit the script of their base letter.
    """
    is_letter = character_table(r"\p{L}")
    table = np.full(len(is_letter), _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[~is_letter] = 0
    table[character_table(r"\p{M}")] = _COMBINING
    return table


class _Words:
    """Texts tokenised into runs of letters in one script. `kinds` maps each token to its distinct-word id."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray):
        self.characters = Characters.of(pc.utf8_lower(texts))
        scripts = script_table.take(self.characters.codes, mode="clip")
        if (is_combining := scripts == _COMBINING).any():
            scripts = scripts[
                np.maximum.accumulate(
                    np.where(is_combining, -1, np.arange(len(scripts)))
                )
            ]
        boundaries = np.flatnonzero(changes(scripts))
        word_runs = np.flatnonzero(scripts[boundaries])
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        encoded = pc.dictionary_encode(
            self.characters.hash_words(self.starts, self.ends)
        )
        self.kinds = encoded.indices.to_numpy()
        self._samples = np.zeros(len(encoded.dictionary), np.int64)
        self._samples[self.kinds] = np.arange(len(self.kinds))
        self.scripts = scripts[self.starts[self._samples]]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and hash buckets for the n-grams of the space-padded distinct words, one length at a time."""
        padded_lengths = (self.ends - self.starts)[self._samples] + 2
        offsets = lengths_to_offsets(padded_lengths)
        codes = self.characters.codes[
            concat_ranges(self.starts[self._samples] - 1, padded_lengths)
        ].astype(np.uint64)
        codes[offsets[:-1]] = codes[offsets[1:] - 1] = ord(" ")
        word_ids = np.repeat(np.arange(len(padded_lengths)), padded_lengths)
        hashes = np.zeros(len(codes) + 1, np.uint64)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] ^ codes[length - 1 :]) * GOLDEN_GAMMA
            within_word = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 1 :]
            )
            yield word_ids[within_word], (
                hashes[within_word] >> np.uint64(64 - _HASH_BITS)
            ).view(np.int64)


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Run batched Viterbi decoding to find the labels that maximise total score minus `penalty` per switch.

    `scores` has a row per language and a column per word; `word_counts` gives the number of words in each text. Ties
    prefer the language of the following words, then the lowest language index.
    """
    text_idx, positions = expand_counts(word_counts)
    length_ranks = np.argsort(np.argsort(-word_counts, kind="stable"))
    step_offsets = lengths_to_offsets(np.bincount(positions))
    # Pack by time step, longest text first, so the active texts at each step are a prefix of the previous step's.
    packed_idx = step_offsets[positions] + length_ranks[text_idx]
    path_scores = np.empty(scores.shape, np.float64)
    path_scores[:, packed_idx] = scores
    bounds = step_offsets.tolist()
    for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:], strict=False):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - penalty
        )
    path_scores = path_scores[:, packed_idx]

    # Backtrack. A span starts after the latest word where its language trailed the best by more than the penalty.
    is_start = np.roll(
        path_scores < path_scores.max(axis=0, initial=-np.inf) - penalty, 1, axis=1
    ) | (positions == 0)
    backpointers = np.maximum.accumulate(
        is_start * np.arange(len(positions), dtype=np.int32), axis=1
    )
    labels = np.full(len(positions), -1)
    span_ends = np.cumsum(word_counts)[word_counts > 0] - 1
    while len(span_ends):
        best_labels = path_scores[:, span_ends].argmax(axis=0)
        span_starts = backpointers[best_labels, span_ends]
        labels[span_starts] = best_labels
        span_ends = span_starts[positions[span_starts] > 0] - 1
    span_starts = np.flatnonzero(labels >= 0)
    return np.repeat(labels[span_starts], np.diff(span_starts, append=len(labels)))


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with one row of feature counts per language, most common language first."""

    languages: tuple[str, ...]
    counts: np.ndarray

    @cached_property
    def _script_table(self) -> np.ndarray:
        return _script_table()

    @cached_property
    def _log_rates(self) -> np.ndarray:
        ngram_counts = self.counts[:, : 2**_HASH_BITS]
        rates = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
        return np.log(rates + _SMOOTHING * (rates.mean(axis=0) + 2.0**-_HASH_BITS))

    @cached_property
    def _candidates(self) -> np.ndarray:
        """A mask of allowed (language, script) pairs. Scripts that no language uses are allowed for all."""
        script_counts = self.counts[:, 2**_HASH_BITS :]
        uses_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        return uses_script | ~uses_script.any(axis=0)

    def _word_scores(self, words: _Words) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(words.scripts)))
        for word_ids, buckets in words.ngrams():
            for lang_idx, log_rates in enumerate(self._log_rates):
                scores[lang_idx] += np.bincount(
                    word_ids, log_rates[buckets], len(words.scripts)
                )
        # Rescale, since each character is counted once per n-gram length.
        scores = np.where(
            self._candidates[:, words.scripts], scores / _MAX_NGRAM_LENGTH, -np.inf
        )
        penalties = np.where(
            np.isinf(scores),
            _EXCLUSION_PENALTY,
            np.minimum(scores.max(axis=0) - scores, _WORD_LIMIT),
        )
        return -penalties.astype(np.float32).take(words.kinds, axis=1)

    def identify(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Return the `lang_pred`, `score` and `spans` of each text."""
        n_languages = len(self.languages)
        words = _Words(
            texts if n_languages else pa.array([""] * len(texts)), self._script_table
        )
        word_counts = words.characters.count_per_text(words.starts)
        scores = self._word_scores(words) if n_languages else np.zeros((1, 0))
        labels = viterbi_decode(scores, word_counts, switch_penalty)
        text_idx = np.repeat(np.arange(len(texts)), word_counts)

        flat_counts = np.bincount(
            text_idx * len(scores) + labels,
            words.ends - words.starts,
            len(texts) * len(scores),
        )
        letter_counts = flat_counts.reshape(len(texts), -1)
        main_lang = letter_counts.argmax(axis=1)
        is_main = labels == main_lang[text_idx]
        logits = np.stack(
            [np.bincount(text_idx, row * is_main, len(texts)) for row in scores]
        ).astype(np.float64)
        confidence = np.exp(
            logits[main_lang, np.arange(len(texts))] - np.logaddexp.reduce(logits)
        )

        span_starts = np.flatnonzero(changes(text_idx) | changes(labels))
        span_ends = np.append(span_starts, len(labels))[1:] - 1
        offsets = words.characters.offsets[text_idx[span_starts]]
        names = pa.array([*self.languages, UNDETERMINED])
        spans = struct_array(
            start=words.starts[span_starts] - offsets,
            end=words.ends[span_ends] - offsets,
            lang=names.take(labels[span_starts]),
        )
        return struct_array(
            lang_pred=names.take(np.where(word_counts > 0, main_lang, n_languages)),
            score=confidence
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            spans=list_array(
                np.bincount(text_idx[span_starts], minlength=len(texts)), spans
            ),
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    script_table = _script_table()
    counts_by_language = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = counts_by_language.setdefault(
                language.as_py(), np.zeros(_N_FEATURES)
            )
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], language)), 2**21
            ):
                words = _Words(texts, script_table)
                word_freqs = np.bincount(words.kinds)
                counts += np.bincount(
                    2**_HASH_BITS + words.scripts.astype(np.int64),
                    word_freqs,
                    _N_FEATURES,
                )
                for word_ids, buckets in words.ngrams():
                    counts += np.bincount(buckets, word_freqs[word_ids], _N_FEATURES)
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "feature": nonzero,
                "count": counts[nonzero],
            }
        )


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model by counting n-grams and scripts over the full `text` of every row with a non-null `lang`.

    Languages whose texts contain no letters are omitted. The model uses half a megabyte per language.
    """
    texts = labelled_docs.select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    ).dropna()
    counts = (
        texts.mapInArrow(_count_features, "lang string, feature long, count double")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("lang")
    )
    encoded = pc.dictionary_encode(counts["lang"].combine_chunks())
    count_matrix = np.zeros((len(encoded.dictionary), _N_FEATURES))
    count_matrix[encoded.indices.to_numpy(), counts["feature"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    order = np.argsort(-count_matrix.sum(axis=1), kind="stable")
    return LanguageModel(
        tuple(encoded.dictionary.take(order).to_pylist()), count_matrix[order]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` and `spans` columns, without a shuffle.

    `spans` lists the single-language runs as end-exclusive code point offsets. `lang_pred` is the language with the
    most letters, with ties broken by frequency in the training data. `score` is that language's fraction of the
    letters multiplied by the model's confidence in it.

    Only `text` is read, so duplicate rows get identical results and ids may be null. If the text is null or has no
    letters, or the model has no languages, the result is `und` with score 0 and no spans. Empty input produces an
    empty result. Each text is processed in full by one Python worker, at about 50 bytes per character.
    """
    broadcast = CompressedBroadcast(docs.sparkSession, model)
    chunk_bytes = _SCORES_PER_CHUNK // max(4, len(model.languages))

    @arrow_udf(_RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                broadcast.value.identify(chunk, switch_penalty)
                for chunk in chunk_texts(texts, chunk_bytes)
            )

    return with_struct_fields(docs, identify(valid_utf8_text()))
