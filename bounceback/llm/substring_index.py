"""Vectorized internal pattern matching: find other occurrences of a sequence's blocks within that sequence."""

from dataclasses import dataclass

import numpy as np

from bounceback.llm.arrays import changes, lengths_to_offsets

NOWHERE = -1

# Store ranks only for block sizes that are powers of 2**3, saving memory at the cost of a few extra comparisons.
_LEVELS_PER_RANKING = 3


class WaveletTree:
    """A permutation stored as one bit vector per bit position, with each level partitioned into zeros, then ones."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(len(values).bit_length())):
            is_one = values & (1 << bit) > 0
            bits = np.packbits(
                np.pad(is_one, (0, 64 - len(values) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(bits))
            self._levels.append((bit, bits, ones_before, len(values) - ones_before[-1]))
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    @staticmethod
    def _children(
        spans: np.ndarray, bits: np.ndarray, ones_before: np.ndarray, n_zeros: int
    ) -> tuple[np.ndarray, ...]:
        """Map each span to its 0-bit and 1-bit child spans on the next level."""
        word_idx = spans >> 6
        low_mask = (np.uint64(1) << (spans & 63).view(np.uint64)) - np.uint64(1)
        ones = ones_before[word_idx] + np.bitwise_count(bits[word_idx] & low_mask)
        return spans - ones, n_zeros + ones

    def successor(
        self, spans: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value in `[lower, upper)` for each span of positions, or `NOWHERE`.

        `spans` has a row of starts and a row of exclusive ends. The first descent follows the bits of `lower` and
        records the last branch to larger values. If `lower` is absent, a second descent finds that branch's minimum.
        """
        result = np.full(len(lower), NOWHERE)
        branch_bit = np.full(len(lower), -1)
        branches = np.zeros_like(spans)
        active = np.flatnonzero((lower < upper) & (lower >> len(self._levels) == 0))
        spans = spans.take(active, axis=1)
        for bit, *level in self._levels:
            if not len(active):
                break
            zeros, ones = self._children(spans, *level)
            prefix = lower[active] >> bit
            go_right = prefix & 1 > 0
            candidates = (prefix | 1) << bit
            eligible = np.flatnonzero(
                ~go_right & (candidates < upper[active]) & (ones[0] < ones[1])
            )
            query_idx = active[eligible]
            result[query_idx], branch_bit[query_idx], branches[:, query_idx] = (
                candidates[eligible],
                bit,
                ones[:, eligible],
            )
            spans = np.where(go_right, ones, zeros)
            non_empty = np.flatnonzero(spans[0] < spans[1])
            active = active[non_empty]
            spans = spans.take(non_empty, axis=1)
        result[active], branch_bit[active] = lower[active], -1

        unresolved = np.flatnonzero(branch_bit > 0)
        for bit, *level in self._levels:
            if len(active := unresolved[branch_bit[unresolved] > bit]):
                zeros, ones = self._children(branches.take(active, axis=1), *level)
                go_right = zeros[0] == zeros[1]
                result[active] += go_right * (1 << bit)
                branches[:, active] = np.where(go_right, ones, zeros)
        return np.where(result < upper, result, NOWHERE)


@dataclass(frozen=True)
class Blocks:
    """Blocks of length `size` aligned to multiples of `size`, each with the suffix array span of its occurrences."""

    size: int
    starts: np.ndarray
    spans: np.ndarray


class SubstringIndex:
    """The suffix array of a sequence ending in a unique sentinel, stored as a `WaveletTree` in `suffixes`.

    Suffixes are sorted by prefix doubling. Those still tied after a round start with the same block, so the sort
    also produces `blocks`: for each power of two, the dyadic blocks that occur at least `min_count` times.
    """

    def __init__(self, symbols: np.ndarray, min_count: int = 2):
        self.blocks: list[Blocks] = []
        self._rankings: list[tuple[int, np.ndarray]] = []
        suffix_array, active = np.tile(np.arange(len(symbols), dtype=np.int32), (2, 1))
        ranks = np.zeros(len(symbols), np.int32)
        keys = symbols
        size = 1
        while len(active):
            sort_order = np.argsort(keys)
            suffix_array[active] = suffixes = suffix_array[active][sort_order]
            group_starts = np.flatnonzero(changes(keys[sort_order]))
            group_sizes = np.diff(group_starts, append=len(active)).astype(np.int32)
            span_starts = np.repeat(active[group_starts], group_sizes)
            counts = np.repeat(group_sizes, group_sizes)
            ranks[suffixes] = span_starts
            if len(self.blocks) % _LEVELS_PER_RANKING == 0:
                self._rankings.append((size, ranks.copy()))
            dyadic = np.flatnonzero(
                (counts >= min_count) & (suffixes & (size - 1) == 0)
            )
            spans = np.stack(
                [span_starts[dyadic], span_starts[dyadic] + counts[dyadic]]
            )
            self.blocks.append(Blocks(size, suffixes[dyadic], spans))
            active = active[counts > 1]
            tied = suffixes[counts > 1]
            keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + size]
            size *= 2
        self.suffixes = WaveletTree(suffix_array)

    def match_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        for size, ranks in reversed(self._rankings):
            active = np.arange(len(left))
            while len(
                active := active[
                    ranks[left[active] + lengths[active]]
                    == ranks[right[active] + lengths[active]]
                ]
            ):
                lengths[active] += size
        return lengths

    def match_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of positions `left < right`."""
        lengths = np.zeros(len(left), np.int64)
        for size, ranks in reversed(self._rankings):
            active = np.arange(len(left))
            while len(active := active[lengths[active] + size <= left[active]]):
                offset = lengths[active] + size
                active = active[
                    ranks[left[active] - offset] == ranks[right[active] - offset]
                ]
                lengths[active] += size
        return lengths
