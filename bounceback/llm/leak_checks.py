"""Exact benchmark contamination checks, and a fast prefilter that selects candidates for them."""

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from bounceback.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from bounceback.llm.latent_space import PASSAGE_WORDS, hashes_to_terms

# Common words are assumed to match, up to this fraction of the threshold. This only affects performance.
_ASSUMED_MATCH_SHARE = 0.6
# Approximate total weight of an answer. Weights are scaled to integers so that their sums are exact.
_ANSWER_WEIGHT = 2**20
_SLOTS_PER_WORD = 24
_WORDS_PER_STEP = 2**15

# Weights keyed by word or n-gram hash, and the minimum total weight that a text must match.
MatchCondition = tuple[dict[int, int], int]
_UNSATISFIABLE_CONDITION: MatchCondition = {}, 1


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document leaks a benchmark item."""

    # Fraction of the item's words that must match in order, without and with its answer respectively.
    copied_share: float = 0.7
    paraphrased_share: float = 0.4
    # Minimum IDF-weighted overlap with the answer's words.
    answer_share: float = 0.5
    # Common words can match in order by chance, so a paraphrase that spans more words than the item must also
    # reach this IDF-weighted overlap with all of the item's words.
    scattered_share: float = 1 / 3
    # A contiguous match of this many words, or of the whole question's length, counts regardless of its share.
    quoted_words: int = PASSAGE_WORDS
    # A shorter match may be a stem shared by many questions. Without the answer, it needs this many words and
    # this IDF-weighted overlap with the item.
    stem_words: int = 12
    stem_share: float = 0.5
    # Minimum number of in-order matches. A shorter item must match verbatim, and must either be the entire text or
    # occur by chance at most `chance_rate` times per word of text, regardless of corpus size.
    min_words: int = 6
    chance_rate: float = 1e-7


def lcs_length(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001).

    `masks` maps each word in a reference sequence of `length` words to a bitmask of its positions.
    """
    all_bits = unmatched = (1 << length) - 1
    for mask in filter(None, map(masks.get, words)):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & all_bits
    return length - unmatched.bit_count()


def hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram starting at each word. The last n-grams wrap around to the start of the array."""
    hashes = words
    for offset in range(1, length):
        hashes = hashes * GOLDEN_GAMMA + np.roll(words, -offset)
    return hashes


def stride_multiplier(length: np.ndarray | int) -> np.ndarray | int:
    """Return the factor that scales the sliding-window stride so that longer items don't need more checks."""
    return np.maximum(1, length // (4 * PASSAGE_WORDS))


class BenchmarkItem:
    """A full benchmark item prepared for the exact checks. If it has no answer, its last third is used as one."""

    def __init__(
        self,
        item_id: int | None,
        words: np.ndarray,
        answer: np.ndarray,
        idf: np.ndarray,
        n_passages: int,
    ):
        self.item_id = item_id
        self.length = len(words)
        self.words = words
        self.question_length = len(words) if len(answer) else len(words) * 2 // 3
        answer = answer if len(answer) else words[self.question_length :]
        word_idf = idf[hashes_to_terms(words)]
        self.answer = dict(
            zip(answer.tolist(), idf[hashes_to_terms(answer)].tolist(), strict=True)
        )
        self.weights = (
            dict(zip(words.tolist(), word_idf.tolist(), strict=True)) | self.answer
        )
        # Undo the IDF smoothing so that relative word frequencies don't depend on corpus size.
        doc_freqs = np.rint((n_passages + 2) * np.exp(-word_idf.astype(np.float64)) - 1)
        self.chance_rate = math.prod(
            (doc_freqs / (max(n_passages, 1) * PASSAGE_WORDS)).tolist()
        )

    @cached_property
    def masks(self) -> dict[int, int]:
        """Position bitmask of each word in the item, as expected by `lcs_length`."""
        masks = {}
        for position, word in enumerate(self.words.tolist()):
            masks[word] = masks.get(word, 0) | 1 << position
        return masks

    def check(self, words: list[int], rules: LeakRules) -> tuple[float, float] | None:
        """Return the matched fractions of the item and of its answer, or None if `words` is not a leak."""
        n_matched = lcs_length(self.masks, self.length, words)
        if n_matched < min(rules.min_words, self.length):
            return None
        item_share = n_matched / self.length
        answer_share = _weighted_overlap(self.answer, words)
        if self.length < rules.min_words:
            is_significant = (
                self.chance_rate <= rules.chance_rate or len(words) == self.length
            )
            is_leak = is_significant and self._shares_run(words, self.length)
        elif answer_share >= rules.answer_share:
            is_leak = self._is_copied(words, n_matched, rules) or self._is_paraphrased(
                words, n_matched, rules
            )
        else:
            is_leak = self._is_copied(
                words, n_matched, rules
            ) and self._is_more_than_a_stem(words, n_matched, rules)
        return (item_share, answer_share) if is_leak else None

    def _is_copied(self, words: list[int], n_matched: int, rules: LeakRules) -> bool:
        min_run = self._quote_length(rules)
        return n_matched / self.length >= rules.copied_share or (
            n_matched >= min_run and self._shares_run(words, min_run)
        )

    def _is_more_than_a_stem(
        self, words: list[int], n_matched: int, rules: LeakRules
    ) -> bool:
        if n_matched >= min(rules.quoted_words, self.length):
            return True
        return (
            n_matched >= rules.stem_words
            and _weighted_overlap(self.weights, words) >= rules.stem_share
        )

    def _is_paraphrased(
        self, words: list[int], n_matched: int, rules: LeakRules
    ) -> bool:
        """Check for enough in-order matches, either with enough IDF-weighted overlap or in an item-length window."""
        if n_matched / self.length < rules.paraphrased_share:
            return False
        if _weighted_overlap(self.weights, words) >= rules.scattered_share:
            return True
        starts = [start for start, word in enumerate(words) if word in self.masks][
            :: stride_multiplier(self.length)
        ]
        match_counts = (
            lcs_length(self.masks, self.length, words[start : start + self.length])
            for start in starts
        )
        return any(
            n >= rules.min_words and n / self.length >= rules.paraphrased_share
            for n in match_counts
        )

    def _quote_length(self, rules: LeakRules) -> int:
        return max(min(rules.quoted_words, self.question_length), rules.min_words)

    def _shares_run(self, words: list[int], length: int) -> bool:
        item_ngrams, text_ngrams = (
            {
                tuple(sequence[start : start + length])
                for start in range(len(sequence) - length + 1)
            }
            for sequence in (self.words.tolist(), words)
        )
        return not item_ngrams.isdisjoint(text_ngrams)

    def clues(
        self, rules: LeakRules, idf: np.ndarray
    ) -> tuple[MatchCondition, MatchCondition, MatchCondition]:
        """Build two match conditions on words and one on n-grams (`hash_ngrams`). Every leak meets at least one."""
        counts = Counter(self.words.tolist())
        min_matches = min(rules.min_words, self.length)
        copy_condition, paraphrase_condition = (
            _drop_common_words(counts, max(int(share * self.length), min_matches), idf)
            for share in (
                rules.copied_share,
                min(rules.paraphrased_share, rules.copied_share),
            )
        )
        scale = _ANSWER_WEIGHT / math.fsum(self.answer.values())
        weights = {
            word: int(weight * scale) + 1 for word, weight in self.answer.items()
        }
        answer_condition = _drop_common_words(
            weights, int(rules.answer_share * _ANSWER_WEIGHT), idf
        )
        ngrams = dict.fromkeys(hash_ngrams(self.words, rules.min_words).tolist(), 1)
        quote_condition = ngrams, self._quote_length(rules) - max(
            rules.min_words - 1, 0
        )
        # A paraphrase meets both conditions, so use the more selective one. An answer like "yes" filters out nothing.
        if _expected_word_matches(answer_condition, idf) < _expected_word_matches(
            paraphrase_condition, idf
        ):
            return copy_condition, answer_condition, quote_condition
        return paraphrase_condition, _UNSATISFIABLE_CONDITION, quote_condition


def _weighted_overlap(weights: dict[int, float], words: list[int]) -> float:
    return math.fsum(weights[word] for word in weights.keys() & words) / math.fsum(
        weights.values()
    )


def _lookup_idf(weights: dict[int, int], idf: np.ndarray) -> np.ndarray:
    return idf[hashes_to_terms(np.fromiter(weights, np.uint64))]


def _drop_common_words(
    weights: dict[int, int], threshold: int, idf: np.ndarray
) -> MatchCondition:
    """Drop the most common words and lower the threshold by their weight, as if they had all matched."""
    rare_weights, dropped_weight = {}, 0
    for _, word in sorted(
        zip(_lookup_idf(weights, idf).tolist(), weights, strict=True)
    ):
        if dropped_weight + weights[word] <= _ASSUMED_MATCH_SHARE * threshold:
            dropped_weight += weights[word]
        else:
            rare_weights[word] = weights[word]
    return rare_weights, threshold - dropped_weight


def select_signature_words(condition: MatchCondition, idf: np.ndarray) -> list[int]:
    """Select the smallest set of a condition's rarest words such that any matching text contains at least one."""
    weights, threshold = condition
    words = np.fromiter(weights, np.uint64)[
        np.argsort(_lookup_idf(weights, idf), kind="stable")
    ]
    return words[
        np.cumsum([weights[word] for word in words.tolist()]) >= threshold
    ].tolist()


def _expected_word_matches(condition: MatchCondition, idf: np.ndarray) -> float:
    """Estimate how many of a condition's words an average passage contains, or infinity if none are required."""
    weights, threshold = condition
    return (
        float(np.exp(-_lookup_idf(weights, idf)).sum()) if threshold > 0 else math.inf
    )


class CandidateFilter:
    """Prefilter on all items' hashed match conditions. Collisions only inflate weights, so no leak is missed.

    Word hashes are salted per item. N-gram matches are rare enough that all items share one unsalted table.
    """

    def __init__(
        self,
        conditions: list[tuple[MatchCondition, MatchCondition, MatchCondition]],
        rules: LeakRules,
    ):
        self._phrase_length = rules.min_words
        self._needed = (
            np.array(
                [[threshold for _, threshold in item] for item in conditions], np.int64
            )
            .reshape(-1, 3)
            .T
        )
        self._salts = mix64(np.arange(1, len(conditions) + 1, dtype=np.uint64))
        n_slots = (
            2
            ** (
                _SLOTS_PER_WORD * sum(len(ngrams) for _, _, (ngrams, _) in conditions)
            ).bit_length()
        )
        self._weights = np.zeros((2, n_slots), np.int32)
        self._is_phrase = np.zeros(n_slots, bool)
        for salt, (*word_conditions, (ngrams, _)) in zip(
            self._salts, conditions, strict=True
        ):
            self._is_phrase[self._slots(np.fromiter(ngrams, np.uint64))] = True
            for table, (weights, _) in zip(self._weights, word_conditions, strict=True):
                slots = self._slots(np.fromiter(weights, np.uint64) ^ salt)
                np.maximum.at(table, slots, np.fromiter(weights.values(), np.int32))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._is_phrase) - 1)

    def may_leak(
        self, words: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the spans of `words` that meet any condition of their item. Spans must be non-empty."""
        ngram_cumsum = lengths_to_offsets(
            self._is_phrase.take(self._slots(hash_ngrams(words, self._phrase_length)))
        )
        is_candidate = (
            ngram_cumsum[ends] - ngram_cumsum[starts] >= self._needed[2, items]
        )
        for batch in slice_by_size(ends - starts, _WORDS_PER_STEP):
            sizes = ends[batch] - starts[batch]
            batch_items = items[batch]
            slots = self._slots(
                words.take(concat_ranges(starts[batch], sizes))
                ^ np.repeat(self._salts[batch_items], sizes)
            )
            for weights, thresholds in zip(
                self._weights, self._needed[:2], strict=True
            ):
                is_candidate[batch] |= (
                    np.add.reduceat(
                        weights.take(slots),
                        lengths_to_offsets(sizes)[:-1],
                        dtype=np.int64,
                    )
                    >= thresholds[batch_items]
                )
        return is_candidate
