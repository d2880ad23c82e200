"""A k-d tree over letter-count vectors, used to find candidate words within edit distance one.

An edit adds at most one letter and removes at most one, so it moves the count vector by an L1 distance of at most
two. The same bound holds for any prefix of the word. Prefix counts provide extra axes that are used only to separate
anagrams, which avoids pairwise comparison within large groups of anagrams.
"""

from dataclasses import dataclass

import numpy as np

from bounceback.llm.arrays import concat_ranges

# Code points map to axes modulo AXES, and counts are capped at _MAX_COUNT. Neither can increase a distance.
AXES = 32
_MAX_COUNT = 127
# Prefix length, in quarters of a word, for each group of axes after the whole-word group.
_QUARTERS = (2, 1, 3)


def letter_counts(codes: np.ndarray, indexed_length: int) -> np.ndarray:
    """Convert equal-length words (rows of code points) to count vectors for a tree of words of `indexed_length`."""
    bins = codes % AXES + AXES * np.arange(len(codes))[:, None]
    prefixes = [
        bins,
        *(bins[:, : indexed_length * quarters // 4] for quarters in _QUARTERS),
    ]
    counts = [
        np.bincount(prefix.ravel(), minlength=AXES * len(codes)).reshape(-1, AXES)
        for prefix in prefixes
    ]
    return np.hstack(
        [
            np.minimum(prefix_counts, _MAX_COUNT).astype(np.int8)
            for prefix_counts in counts
        ]
    )


def _split_axis(points: np.ndarray) -> int | None:
    """Return the highest-variance axis in the first axis group where the points differ, or None if all are equal."""
    for group_start in range(0, points.shape[1], AXES):
        variances = points[:, group_start : group_start + AXES].var(axis=0)
        if variances.any():
            return group_start + int(variances.argmax())
    return None


@dataclass(frozen=True)
class LetterTree:
    """A k-d tree in breadth-first order. It partitions the whole space, so a tree built on a sample covers any word.

    An internal node spans `low` to `high` on its `axis`. Counts up to `cut` go to node `child`, and larger ones to
    `child + 1`. A leaf has a `child` of 0 and contains the points `order[start : start + size]`.
    """

    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    child: np.ndarray
    axis: np.ndarray
    low: np.ndarray
    cut: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> "LetterTree":
        """Split `letter_counts` at the mean of the highest-variance axis until nodes fit `leaf_size` or are uniform."""
        order, nodes = np.arange(len(points)), []
        queue = [(0, len(points), {})]
        for start, size, bounds in queue:
            indices = order[start : start + size]
            axis = _split_axis(points[indices]) if size > leaf_size else None
            if axis is None:
                nodes.append((start, size, 0, 0, 0, 0, 0))
                continue
            counts = points[indices, axis]
            cut, (low, high) = int(counts.mean()), bounds.get(axis, (0, _MAX_COUNT))
            nodes.append((start, size, len(queue), axis, low, cut, high))
            left = indices[counts <= cut]
            right = indices[counts > cut]
            indices[:] = np.concatenate([left, right])
            queue.append((start, len(left), bounds | {axis: (low, cut)}))
            queue.append(
                (start + len(left), len(right), bounds | {axis: (cut + 1, high)})
            )
        return cls(order, *np.array(nodes, np.int32).T.copy())

    def leaves(
        self, queries: np.ndarray, max_deletes: int, max_inserts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) index pairs for the leaves reachable within the letter deletion and insertion limits.

        If both limits are 0, each query is paired only with the leaf that contains it.
        """
        query = np.arange(len(queries))
        node, deletes, inserts = np.zeros((3, len(queries)), np.int32)
        pairs = [(query[:0], node[:0])]
        while len(query):
            internal = self.child[node] > 0
            pairs.append((query[~internal], node[~internal]))
            query = query[internal]
            node = node[internal]
            deletes = deletes[internal]
            inserts = inserts[internal]
            axis = self.axis[node]
            cut = self.cut[node]
            left = self.child[node]
            count = queries[query, axis]
            left_cost = np.maximum(np.minimum(count, self.high[node]) - cut, 0)
            right_cost = np.maximum(cut + 1 - np.maximum(count, self.low[node]), 0)
            query = np.tile(query, 2)
            group = np.tile(axis // AXES, 2)
            node = np.concatenate([left, left + 1])
            deletes = np.concatenate([deletes + left_cost, deletes])
            inserts = np.concatenate([inserts, inserts + right_cost])
            # Deleting a letter from a prefix shifts the next letter into it, which counts as an insertion.
            reachable = (deletes <= max_deletes) & (
                inserts <= np.where(group > 0, max_deletes, max_inserts)
            )
            query, node = query[reachable], node[reachable]
            same_group = self.axis[node] // AXES == group[reachable]
            deletes = deletes[reachable] * same_group
            inserts = inserts[reachable] * same_group
        return tuple(map(np.concatenate, zip(*pairs, strict=True)))

    def within(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        max_deletes: int,
        max_inserts: int,
    ) -> tuple[np.ndarray, ...]:
        """Return (query, point) index pairs from `leaves` whose whole-word L1 distance is within the summed limits."""
        query, leaf = self.leaves(queries, max_deletes, max_inserts)
        query = np.repeat(query, self.size[leaf])
        point = self.order[concat_ranges(self.start[leaf], self.size[leaf])]
        in_range = (
            np.abs(queries[query, :AXES] - points[point, :AXES]).sum(axis=1)
            <= max_deletes + max_inserts
        )
        return query[in_range], point[in_range]
