"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

A node splits its points at their median Hamming distance from a vantage point. By the triangle inequality, a
query at distance d from that point differs in at least |d - r| bits from any point at distance r, so a branch
can be pruned once that lower bound exceeds the maximum search distance.

Over all 64 bits, distances concentrate around 32 and the bound rarely prunes anything. Each node therefore
compares only a few bits that none of its ancestors used. Bounds over disjoint bits are additive, which prunes
nearly all deep branches without missing any pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1
LEAF_SIZE = 96
_PROBED_POINTS = 128


@dataclass(frozen=True)
class LeafNode:
    """A leaf holding the points it was built from and a mask of the bits its ancestors have not used."""

    number: int
    points: np.ndarray
    unused: int


@dataclass(frozen=True)
class Node:
    """An internal node: points within `radius` of `vantage` on the `mask` bits go to `inner`, the rest to `outer`.

    `restarts` is set when a path has exhausted the varying bits: all bits become available and bounds are reset.
    """

    vantage: np.uint64
    mask: np.uint64
    radius: int
    restarts: bool
    inner: "Node | Leaf"
    outer: "Node | Leaf"


class Visitors(NamedTuple):
    """Probe points from outside a branch, each with a lower bound on its Hamming distance to the branch's points."""

    points: np.ndarray
    bounds: np.ndarray

    def within(self, max_distance: int) -> "Visitors":
        indices = np.flatnonzero(self.bounds <= max_distance)
        return Visitors(self.points[indices], self.bounds[indices])


EMPTY_POINTS = np.zeros(0, np.uint64)
EMPTY_PROBES = Visitors(EMPTY_POINTS, np.zeros(0, np.int8))


def bits_per_node(n_points: int) -> int:
    """Return the number of bits per node that lets a root-to-leaf path use each bit once, given the tree size."""
    depth = math.ceil(math.log2(max(n_points / LEAF_SIZE, 2)))
    return max(2, min(7, 64 // depth))


def _hamming_distances(
    points: np.ndarray, vantage: np.uint64, mask: np.uint64
) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & mask).view(np.int8)


def _select_balanced_bits(points: np.ndarray, allowed_mask: int, n_bits: int) -> int:
    sample = np.ascontiguousarray(
        points[:: max(1, len(points) // _PROBED_POINTS)], "<u8"
    )
    bit_counts = (
        np.unpackbits(sample.view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.int64)
    )
    bits_by_balance = np.argsort(
        np.abs(2 * bit_counts - len(sample)), kind="stable"
    ).tolist()
    return sum(
        [1 << bit for bit in bits_by_balance if allowed_mask >> bit & 1][:n_bits]
    )


def build_tree(
    points: np.ndarray, leaf_size: int, node_bits: int, unused_mask: int = ALL_BITS
) -> Node | LeafNode:
    """Build a tree over distinct fingerprints. To extend another tree's leaf, pass its `unused` as `unused_mask`."""
    leaf_ids = count()

    def build_subtree(points: np.ndarray, unused_mask: int) -> Node | LeafNode:
        if len(points) <= leaf_size:
            return LeafNode(next(leaf_ids), points, unused_mask)
        varying_mask = int(np.bitwise_or.reduce(points ^ points[0]))
        restarts = not unused_mask & varying_mask
        unused_mask = ALL_BITS if restarts else unused_mask
        mask = _select_balanced_bits(points, unused_mask & varying_mask, node_bits)
        vantage = points[len(points) // 2]
        distances = _hamming_distances(points, vantage, np.uint64(mask))
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.argmin(np.abs(2 * cumulative_counts - len(points))))
        inner, outer = (
            build_subtree(points[side], unused_mask & ~mask)
            for side in (distances <= radius, distances > radius)
        )
        return Node(vantage, np.uint64(mask), radius, restarts, inner, outer)

    return build_subtree(points, unused_mask)


def route_to_leaves(
    root: Node | LeafNode, points: np.ndarray, probes: Visitors, max_distance: int
) -> Iterator[tuple[LeafNode, np.ndarray, Visitors]]:
    """Yield each leaf with the points assigned to it and the probes that may be within `max_distance` of them.

    A point near a split boundary also probes the other branch, but only from inner to outer, so that two points
    in different leaves are compared in just one of them.
    """
    stack = [(root, points, probes)]
    while stack:
        node, points, probes = stack.pop()
        if not len(points) and not len(probes.points):
            continue
        if isinstance(node, LeafNode):
            yield node, points, probes
            continue
        bounds = np.int8(0) if node.restarts else probes.bounds
        radius_offsets = _hamming_distances(
            probes.points, node.vantage, node.mask
        ) - np.int8(node.radius)
        gap_to_outer = np.int8(node.radius + 1) - _hamming_distances(
            points, node.vantage, node.mask
        )
        is_inner = gap_to_outer > 0
        inner_probes = Visitors(probes.points, bounds + np.maximum(radius_offsets, 0))
        outer_probes = Visitors(
            np.concatenate([probes.points, points[is_inner]]),
            np.concatenate(
                [bounds + np.maximum(1 - radius_offsets, 0), gap_to_outer[is_inner]]
            ),
        )
        stack.append((node.outer, points[~is_inner], outer_probes.within(max_distance)))
        stack.append((node.inner, points[is_inner], inner_probes.within(max_distance)))


def find_close_pairs(
    root: Node | LeafNode,
    points: np.ndarray,
    probes: Visitors,
    max_distance: int,
    block: int = 2_048,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each point and probe with every other tree point within `max_distance`, in batches of `block` queries."""
    for leaf, assigned_points, leaf_probes in route_to_leaves(
        root, points, probes, max_distance
    ):
        queries = np.concatenate([assigned_points, leaf_probes.points])
        for start in range(0, len(queries), block):
            hits = np.flatnonzero(
                np.bitwise_count(queries[start : start + block, None] ^ leaf.points)
                <= max_distance
            )
            left = queries[start + hits // len(leaf.points)]
            right = leaf.points[hits % len(leaf.points)]
            if (is_distinct := left != right).any():
                yield left[is_distinct], right[is_distinct]
