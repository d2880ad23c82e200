"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin,
with each shard taking the next free slot in its permutation. Slot counts therefore differ by at most one, and
adding or removing a shard moves few documents between the other shards. The table is broadcast, so assigning a
document takes a single lookup.
"""

import math
from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from bounceback.llm.corpus import unique_column_name, text_or_empty
from bounceback.storage.tables import create_literal_df

DEFAULT_TABLE_SIZE = 65_537
# Limits the broadcast size while still allowing 100 slots per shard for 10,000 shards.
MAX_TABLE_SIZE = 2**20


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def build_lookup_table(
    shards: Sequence[int], size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of `shards`."""
    shards = sorted(shards)
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("Name at least one shard, and none twice")
    if not len(shards) <= size <= MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"The table size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}, not {size}"
        )
    # The table size is prime, so any step size visits every slot.
    next_slots = [
        xxhash.xxh64_intdigest(str(shard).encode(), 1) % size for shard in shards
    ]
    steps = [
        xxhash.xxh64_intdigest(str(shard).encode(), 2) % (size - 1) + 1
        for shard in shards
    ]
    slot_to_shard: dict[int, int] = {}
    for i in range(size):
        shard_index = i % len(shards)
        while next_slots[shard_index] in slot_to_shard:
            next_slots[shard_index] = (
                next_slots[shard_index] + steps[shard_index]
            ) % size
        slot_to_shard[next_slots[shard_index]] = shards[shard_index]
    return [slot_to_shard[slot] for slot in range(size)]


def _shard_key_hash() -> Column:
    return when(col("doc_id").isNull(), xxhash64(text_or_empty())).otherwise(
        xxhash64(col("doc_id").cast("long"))
    )


def assign_shards(
    docs: DataFrame, shards: int | Sequence[int], table_size: int = DEFAULT_TABLE_SIZE
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns. Requires no shuffle.

    `shards` is a shard count or a sequence of active shard ids. Keep `table_size` fixed when the shards change.
    The shard key is `doc_id`, so duplicate texts are distributed evenly and rows with the same id are co-located.
    Rows with a null id are keyed by their text, treating null text as empty. Empty input returns an empty result.
    A very long text is never split across shards.
    """
    slot_to_shard = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    slot_col = unique_column_name(docs, "slot")
    shard_col = unique_column_name(docs, "shard")
    lookup_df = create_literal_df(
        docs.sparkSession, enumerate(slot_to_shard), f"{slot_col} int, {shard_col} int"
    )
    docs_with_slot = docs.withColumn(
        slot_col, pmod(_shard_key_hash(), lit(table_size)).cast("int")
    )
    joined_df = docs_with_slot.join(broadcast(lookup_df), slot_col, "left")
    return joined_df.withColumns({"slot": col(slot_col), "shard": col(shard_col)}).drop(
        slot_col, shard_col
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int | Sequence[int],
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Write the documents to a new path as Parquet, partitioned by shard (`shard=N`), and return the saved rows.

    Oversized shards are written by multiple tasks. Empty shards have no partition directory.
    """
    sharded_docs = assign_shards(docs, shards, table_size)
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
