"""Connected components by iterative edge contraction.

Each task contracts the edges in its partition and emits one label per node. When tasks assign different labels to a
node, those labels are connected by new edges, which the next round contracts. A node therefore has at most one row
per task, regardless of the size of its component.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    sort_array,
)

from bounceback.llm.arrays import mix64
from bounceback.llm.corpus import checkpoint_table
from bounceback.operators.skew import join_skewed

LABELS_SCHEMA = "node long, label long"
EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Track connected components as edges are added. Memory usage scales with the number of nodes, not edges."""

    def __init__(self, seed: int = 0):
        self._seed = mix64(np.array([seed], np.uint64))
        self._links = [np.zeros((2, 0), np.uint64)]
        self._waiting = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between each node in `left` and the corresponding node in `right`."""
        self._links.append(np.stack([left, right]).view(np.uint64))
        self._waiting += len(left)
        if self._waiting > max(EDGES_PER_TASK, self._links[0].shape[1]):
            self._contract()

    def labels(self) -> pa.RecordBatch:
        """Return every node seen so far, labelled with the root of its component."""
        self._contract()
        nodes, roots = self._links[0].view(np.int64)
        return pa.record_batch({"node": nodes, "label": roots})

    def _contract(self) -> None:
        # The node with the smallest hash is the root. Reseeding each round shrinks any chain by a constant fraction.
        endpoints = np.concatenate(self._links, axis=1).ravel()
        _, first_indices, ranks = np.unique(
            mix64(endpoints ^ self._seed), return_index=True, return_inverse=True
        )
        edges = ranks.reshape(2, -1)
        parents = np.arange(len(first_indices))
        while edges.size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            edges = parents[edges]
            edges = edges[:, edges[0] != edges[1]]
        self._links, self._waiting = [
            np.stack([endpoints[first_indices], endpoints[first_indices[parents]]])
        ], 0


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        union_find = UnionFind(seed)
        for batch in batches:
            union_find.add(batch[0].to_numpy(), batch[1].to_numpy())
        yield union_find.labels()

    return edges.mapInArrow(contract_partition, LABELS_SCHEMA)


def merge_components(
    labels: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Merge per-task `UnionFind.labels` output into one row per `node`, with one `label` per connected component."""
    labels_by_round = []
    while True:
        nodes = checkpoint_table(
            labels.groupBy("node").agg(
                sort_array(collect_set("label")).alias("labels")
            ),
            "component-labels",
        )
        min_label = col("labels")[0]
        labels_by_round.append(nodes.select("node", min_label.alias("label")))
        edges = nodes.select(
            min_label.alias("left"),
            explode(array_remove("labels", min_label)).alias("right"),
        )
        if not (n_edges := edges.count()):
            break
        labels = _contract_edges(
            edges.repartition(math.ceil(n_edges / links_per_task)),
            seed=len(labels_by_round),
        )

    merged = labels_by_round.pop()
    for round_labels in reversed(labels_by_round):
        label_to_root = merged.select(
            col("node").alias("label"), col("label").alias("root")
        )
        joined = join_skewed(round_labels, label_to_root, ["label"], "left")
        merged = checkpoint_table(
            joined.select("node", coalesce("root", "label").alias("label")),
            "components",
        )
    return merged
