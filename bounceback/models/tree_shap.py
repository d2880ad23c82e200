"""Exact path-dependent SHAP values of tree ensembles (Lundberg et al., Nature Machine Intelligence, 2020).

A leaf's contribution for a stay depends only on which features satisfy the split conditions on the leaf's path.
Contributions are therefore precomputed for every such combination, which reduces explaining a batch of stays to
table lookups. All encoded inputs of a feature count as one Shapley player, giving true per-feature SHAP values.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bounceback.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Node:
    """A tree node. Stays with `input` at most `threshold` go to the first child; a leaf has no children."""

    value: float
    n_stays: float
    input: int = -1
    threshold: float = 0.0
    children: tuple[int, ...] = ()


@dataclass(frozen=True)
class ShapLeaf:
    """A leaf's decision path and its precomputed contributions.

    `tests` holds each split on the path as (input index, threshold, goes left, feature bit). Column p of `table`
    applies to stays that fail a split condition on exactly those `features` whose bits are set in the bitmask p.
    """

    features: list[int]
    tests: list[tuple[int, float, bool, int]]
    table: np.ndarray
    expected_value: float


def _build_shapley_table(leaf_value: float, cover_fractions: np.ndarray) -> np.ndarray:
    """Compute a leaf's Shapley values for every bitmask of failed features.

    The value function is a product whose factors are `cover_fractions` for unknown features and 0 or 1 for known
    ones. By Owen's formula its Shapley values are polynomial integrals, so Gauss-Legendre quadrature is exact.
    """
    n_features = cover_fractions.size
    satisfied = 1 - ((np.arange(2**n_features) >> np.arange(n_features)[:, None]) & 1)
    delta = satisfied - cover_fractions[:, None]
    nodes, weights = np.polynomial.legendre.leggauss(n_features // 2 + 1)
    factors = cover_fractions[:, None, None] + delta[:, :, None] * (nodes + 1) / 2
    return leaf_value * delta * (factors.prod(axis=0) / factors @ (weights / 2))


def extract_leaves(
    tree: Mapping[int, Node], input_to_feature: Sequence[int]
) -> Iterator[ShapLeaf]:
    """Yield a `ShapLeaf` for each leaf of a tree rooted at node 0."""
    stack = [(tree[0], {}, [])]
    while stack:
        node, cover, splits = stack.pop()
        if not node.children:
            fractions = np.array(list(cover.values()))
            yield ShapLeaf(
                list(cover),
                splits,
                _build_shapley_table(node.value, fractions),
                node.value * float(fractions.prod()),
            )
        for side, child in enumerate(node.children):
            feature = input_to_feature[node.input]
            child_cover = cover | {
                feature: cover.get(feature, 1.0) * tree[child].n_stays / node.n_stays
            }
            split = (
                node.input,
                node.threshold,
                side == 0,
                1 << list(child_cover).index(feature),
            )
            stack.append((tree[child], child_cover, [*splits, split]))


def compute_shap_values(
    leaves: Sequence[ShapLeaf], inputs: np.ndarray, n_features: int
) -> np.ndarray:
    """Return one row of feature contributions for each row of inputs."""
    columns = np.ascontiguousarray(inputs.T)
    totals = np.zeros((n_features, len(inputs)))
    for leaf in leaves:
        bitmask = np.zeros(len(inputs), dtype=np.min_scalar_type(leaf.table.shape[1]))
        for input_index, threshold, goes_left, bit in leaf.tests:
            fails = (
                columns[input_index] > threshold
                if goes_left
                else columns[input_index] <= threshold
            )
            bitmask |= fails * bitmask.dtype.type(bit)
        for feature, contributions in zip(
            leaf.features, leaf.table.take(bitmask, axis=1), strict=True
        ):
            totals[feature] += contributions
    return totals.T


def shap_column(leaves: Sequence[ShapLeaf], inputs: Column, n_features: int) -> Column:
    """Return SHAP values as an array column, running `compute_shap_values` per Arrow batch on the executors."""

    @arrow_udf("array<double>")
    def contributions(vectors: pa.Array) -> pa.Array:
        values = compute_shap_values(
            leaves, vectors.flatten().to_numpy().reshape(len(vectors), -1), n_features
        )
        return pa.FixedSizeListArray.from_arrays(values.ravel(), n_features).cast(
            pa.list_(pa.float64())
        )

    return contributions(inputs)
