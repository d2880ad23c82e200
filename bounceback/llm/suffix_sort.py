"""Depth-limited radix sort of suffixes, and the anchors (minimizers) used to partition it across tasks."""

from typing import NamedTuple

import numpy as np

from bounceback.llm.arrays import GOLDEN_GAMMA, changes, concat_ranges

_DIGIT_BYTES = 8


def _extract_radix_digits(data: bytes) -> np.ndarray:
    """Return the eight bytes at each position as a big-endian integer, zero-padded past the end of the data."""
    return np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=1).astype(
        np.uint64
    )


def non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the items in groups with more than one member, given a mask of group starts."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def group_equal_suffixes(
    data: bytes, positions: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose first `depth` bytes are duplicated within their bucket, and a mask of group starts.

    `buckets` must be sorted. Each pass sorts every group by its next digit, most significant first, and drops
    singleton groups. The remaining positions are returned as a suffix array sorted on the first `depth` bytes.
    """
    all_digits = _extract_radix_digits(data)
    is_group_start = changes(buckets)
    for offset in range(0, depth, _DIGIT_BYTES):
        if not len(positions):
            break
        digits = all_digits[offset:].take(positions)
        if (excess_bytes := offset + _DIGIT_BYTES - depth) > 0:
            digits >>= np.uint64(8 * excess_bytes)
        splits = np.flatnonzero(changes(digits) > is_group_start)
        if len(splits):
            group_offsets = np.append(np.flatnonzero(is_group_start), len(positions))
            groups_to_sort = np.searchsorted(group_offsets, splits) - 1
            groups_to_sort = groups_to_sort[changes(groups_to_sort)]
            sizes = group_offsets[groups_to_sort + 1] - group_offsets[groups_to_sort]
            members = concat_ranges(group_offsets[groups_to_sort], sizes)
            order = members[
                np.lexsort((digits[members], np.repeat(groups_to_sort, sizes)))
            ]
            positions[members] = positions[order]
            is_group_start[members] |= changes(digits[order])
        if len(splits) or not offset:
            keep_mask = non_singleton_mask(is_group_start)
            positions = positions[keep_mask]
            is_group_start = is_group_start[keep_mask]
    return positions, is_group_start


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. A run can contain duplicate windows only if `recurs` is set."""

    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    hashed_bytes = min(length, _DIGIT_BYTES)
    hashes = _extract_radix_digits(data)[: len(data) - hashed_bytes + 1] >> np.uint64(
        8 * (_DIGIT_BYTES - hashed_bytes)
    )
    hashes *= GOLDEN_GAMMA
    while hashed_bytes < length:
        step = min(hashed_bytes, length - hashed_bytes)
        prefix_hashes = hashes[:-step]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) * GOLDEN_GAMMA
            + hashes[step:]
        ) * GOLDEN_GAMMA
        hashed_bytes += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_anchor_runs(
    data: bytes, offsets: np.ndarray, depth: int, anchor_length: int
) -> AnchorRuns:
    """Split each text's `depth`-byte windows into runs by anchor. Every text must be at least `depth` bytes long.

    A window's anchor is the minimum hash of its `anchor_length`-byte substrings, as in Schleimer et al.,
    "Winnowing" (2003). It depends only on the window's bytes, so equal windows have equal anchors.
    """
    hashes = _hash_substrings(data, anchor_length)
    position_mask = np.uint64(2 ** len(data).bit_length() - 1)
    packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_keys, depth - anchor_length + 1)
    is_run_start = changes(minimizers)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    limits = offsets[np.searchsorted(offsets, starts, "right")] - depth + 1
    ends = np.minimum(np.append(starts[1:], len(minimizers)), limits)
    in_bounds = starts < limits
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    limits = limits[in_bounds]
    anchors = hashes[minimizers[starts] & position_mask].view(np.int64)
    first_idx = np.flatnonzero(changes(anchors) | changes(limits))
    last_idx = np.append(first_idx[1:], len(starts)) - 1
    return AnchorRuns(
        starts[first_idx],
        ends[last_idx] - starts[first_idx],
        anchors[first_idx],
        last_idx > first_idx,
    )
