"""NumPy and Arrow helpers for vectorised processing of text batches within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Unicode assigns no letters or digits at or above this code point.
CODE_POINTS = 0x40000
_SURROGATES = slice(0xD800, 0xE000)
_HASHED_PER_STEP = 2**18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within that group."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros(len(counts), np.int64), counts
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices totalling about `target_size` each, without splitting any item."""
    starts = np.flatnonzero(
        changes(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def chunk_texts(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split a batch of texts into chunks of about `target_bytes` to keep intermediate arrays small."""
    return (
        texts[chunk]
        for chunk in slice_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)
    )


def list_array(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Build a list array by grouping consecutive `values` into lists with the lengths in `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(counts), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def character_table(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the code points matching `pattern`. Index it with `take(..., mode="clip")`."""
    codes = np.arange(CODE_POINTS, dtype=np.uint32)
    codes[_SURROGATES] = 0
    return pc.match_substring_regex(pa.array(codes.view("U1")), pattern).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class Characters:
    """Code points for a batch of texts in one flat array, with a newline after each text."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        strings = texts.to_pylist()
        codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        return cls(
            codes,
            lengths_to_offsets(
                np.fromiter(map(len, strings), np.int64, len(strings)) + 1
            ),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text, excluding the appended newline."""
        return np.diff(self.offsets) - 1

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. `positions` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def hash_words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each given range. Long texts are processed in chunks."""
        lengths = ends - starts
        hashes = np.empty(len(starts), np.uint64)
        for chunk in slice_by_size(lengths, _HASHED_PER_STEP):
            hashes[chunk] = self._hash(starts[chunk], lengths[chunk])
        return hashes

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        terms = mix64(np.arange(1, lengths.max() + 1, dtype=np.uint64))[positions]
        terms *= self.codes[positions + np.repeat(starts, lengths)]
        return mix64(np.add.reduceat(terms, offsets[:-1]))
