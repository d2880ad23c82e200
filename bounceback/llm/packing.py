"""Hierarchical residual bin packing of pieces into fixed-length sequences.

Pieces are hash-partitioned into groups, and a task packs each group using best-fit decreasing. Nearly full bins are
final. Underfull bins become the items of the next round, which merges several groups, as in a tree reduction, until
one group remains. Only keys and lengths are shuffled in these rounds, never tokens.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from bounceback.llm.corpus import checkpoint_table, row_hash, unique_column_name
from bounceback.llm.tokens import SEQUENCE_LENGTH
from bounceback.operators.ordered import count_over, ordered_groups
from bounceback.operators.skew import get_shuffle_partitions

_PLACEMENT_SCHEMA = "item long, bin long, offset long, group long, residual_size long"
_PIECES_PER_BATCH = 1_024


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits. Return bin IDs (each bin's first item) and offsets."""
    bins_by_space: dict[int, list[int]] = {}
    # Bit n is set if some bin has exactly n units of free space.
    space_mask = 0
    bin_ids, offsets = [], []
    for item, size in enumerate(sizes):
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_space.setdefault(free_space - size, []).append(bin_id)
        space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def bins_worth_merging(n_groups: int, fan_in: int) -> int:
    """Return how many of a group's emptiest bins can still reduce the sequence count with `n_groups` remaining.

    Best fit leaves at most one bin per group half empty, and no two fuller bins fit together. Each remaining round
    therefore adds to at most `fan_in` of the fuller bins, and anything that fits one of them also fits every emptier
    one. Carrying more bins forward would produce the same number of sequences.
    """
    return (
        1
        if n_groups <= 1
        else fan_in + bins_worth_merging(math.ceil(n_groups / fan_in), fan_in)
    )


def _add_item_ids(df: DataFrame, total: int) -> DataFrame:
    """Assign each `row` a unique `item` ID based on its `content` hash, independent of input partitioning."""
    n_buckets = max(1, math.ceil(total / _PIECES_PER_BATCH))
    bucketed = ordered_groups(
        df.withColumn("lot", pmod("content", lit(n_buckets))),
        ["lot"],
        ["content", "row"],
    )
    item_id = col("rank") * n_buckets + col("lot")
    return checkpoint_table(
        bucketed.fold(rank=count_over())
        .rows()
        .select("row", item_id.alias("item"), "size"),
        "items",
    )


def _pack_round(
    items: DataFrame, n_groups: int, capacity: int, min_fill: int, max_residuals: int
) -> DataFrame:
    """Run one packing round. A bin's ID is its first item, whose row has a `residual_size` if the bin carries over."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bin_ids, offsets = best_fit(sizes.tolist(), capacity)
        bins = np.unique(bin_ids)
        bin_sizes = np.bincount(bin_ids, sizes, len(sizes)).astype(np.int64)
        underfull = bins[bin_sizes[bins] < min_fill]
        is_final = np.ones(len(sizes), bool)
        is_final[
            underfull[np.argsort(bin_sizes[underfull], kind="stable")[:max_residuals]]
        ] = False
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_ids],
                "offset": offsets,
                "group": group["group"],
                "residual_size": pa.array(bin_sizes, mask=is_final),
            }
        )

    n_partitions = min(
        4 * n_groups, max(n_groups, get_shuffle_partitions(items.sparkSession))
    )
    return checkpoint_table(
        items.repartition(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA),
        "bins",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = 65_536,
    fan_in: int = 16,
    nearly_full: float = 0.99,
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`. Pieces in a sequence are contiguous from offset 0.

    Rows are packed by `length` without being split, duplicates are packed separately, and other columns are preserved.
    A null length counts as 0, a length outside 0 to `capacity` raises an error, and empty input gives empty output.
    Pieces are grouped and ordered by a hash of their values, so the sequences don't depend on input partitioning or
    sort order. First-round groups contain about `group_size` pieces. A bin is final once it is `nearly_full`, or once
    its group has enough emptier bins for all remaining rounds (see `bins_worth_merging`).
    """
    if fan_in < 2 or group_size < fan_in:
        raise ValueError(
            "A merge needs at least two groups, and room for an item from each"
        )
    key_col = unique_column_name(pieces, "key")
    size = coalesce(col("length").cast("long"), lit(0))
    hash_col = unique_column_name(pieces, "content")
    helper_cols = {key_col: monotonically_increasing_id(), hash_col: row_hash(pieces)}
    # Checkpoint the nondeterministic keys before using them, so that retried tasks see the same values.
    keyed = checkpoint_table(pieces.withColumns(helper_cols), "pieces")
    total, n_invalid = keyed.agg(
        count("*"), count_if(~size.between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}")

    n_groups = max(1, math.ceil(total / group_size))
    numbered = _add_item_ids(
        keyed.select(key_col, hash_col, size).toDF("row", "content", "size"), total
    )
    items = numbered.select(
        "item", "size", pmod(xxhash64("item"), lit(n_groups)).alias("group")
    )
    rounds = []
    while True:
        max_residuals = bins_worth_merging(n_groups, fan_in)
        rounds.append(
            _pack_round(
                items,
                n_groups,
                capacity,
                math.ceil(nearly_full * capacity),
                max_residuals,
            )
        )
        if n_groups == 1:
            break
        n_groups = math.ceil(n_groups / fan_in)
        residuals = rounds[-1].where(col("residual_size").isNotNull())
        items = residuals.select(
            "item",
            col("residual_size").alias("size"),
            (col("group") % n_groups).alias("group"),
        )

    placement_col = unique_column_name(keyed, "place")
    placements = (
        _resolve_bin_offsets(rounds)
        .join(numbered, "item")
        .select("row", struct("bin", "offset"))
        .toDF(key_col, placement_col)
    )
    joined = keyed.drop(hash_col).join(placements, key_col)
    return joined.withColumns(
        {
            "sequence_id": col(placement_col)["bin"],
            "offset": col(placement_col)["offset"],
        }
    ).drop(key_col, placement_col)


def _resolve_bin_offsets(rounds: list[DataFrame]) -> DataFrame:
    """Resolve each piece's final bin and cumulative offset across all packing rounds."""
    placements = rounds[-1]
    for previous_round in reversed(rounds[:-1]):
        parent_bins = placements.select(
            col("item").alias("bin"),
            col("bin").alias("outer"),
            col("offset").alias("shift"),
        )
        placements = previous_round.join(parent_bins, "bin", "left").select(
            "item",
            coalesce("outer", "bin").alias("bin"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return placements


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with concatenated `token_ids` and ordered piece `doc_ids` and `offsets`."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "parts", lit(b""), lambda acc, part: concat(acc, part["token_ids"])
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
