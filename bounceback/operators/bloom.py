"""Filter out non-matching rows before a join's shuffle when the lookup keys are too large to broadcast.

A Bloom filter of the keys is broadcast instead, at about 1.5 bytes per key. It is stored as a DataFrame: a key's
hash selects one row, and one bit in each of that row's eight words (Putze, Sanders and Singler, 2007). Building the
filter takes one aggregation, and probing it takes one broadcast join.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from bounceback.functions.logic import all_of
from bounceback.operators.skew import join_skewed
from bounceback.storage.sizes import get_broadcast_threshold, fits_broadcast, is_small

# Config key for the maximum filter size. Defaults to the session's broadcast threshold times the multiplier below.
BLOOM_FILTER_BYTES = "spark.bounceback.bloomFilterBytes"
_BROADCAST_LIMIT_MULTIPLIER = 10

# A join function that takes a fact table, a lookup table, the join keys and the join type.
Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]

_WORDS_PER_ROW = 8
# In-memory size of a filter row: its words, row index and null bitmap.
_ROW_BYTES = 8 * (_WORDS_PER_ROW + 2)
# Keys per row for false positive rates of 0.4% and 50%. At 50% the filter is no longer worth its cost.
_KEYS_PER_ROW, _MOST_KEYS_PER_ROW = 40, 160


def _hash_to_filter_bits(
    keys: Sequence[Column], n_rows: int
) -> tuple[Column, list[Column]]:
    """Return a key's row index in the filter and its bit position in each word."""
    key_hash = xxhash64(lit(1), *keys)
    bits = [
        shiftrightunsigned(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_ROW)
    ]
    return pmod(xxhash64(*keys), lit(n_rows)), bits


def estimate_filter_rows(lookup: DataFrame) -> int:
    """Return the row count for a filter of `lookup`'s keys, or 0 if the size limit would let most keys pass."""
    default_bytes = _BROADCAST_LIMIT_MULTIPLIER * get_broadcast_threshold(lookup)
    max_rows = (
        max(
            0, int(lookup.sparkSession.conf.get(BLOOM_FILTER_BYTES, str(default_bytes)))
        )
        // _ROW_BYTES
    )
    if not max_rows or (n_keys := lookup.count()) > max_rows * _MOST_KEYS_PER_ROW:
        return 0
    return min(max_rows, max(1, math.ceil(n_keys / _KEYS_PER_ROW)))


def _cast_keys_to_fact_types(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup keys to the fact table's types, since equal values of different types hash differently."""
    return lookup.select(
        *[col(key).try_cast(facts.schema[key].dataType).alias(key) for key in keys]
    )


def _build_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], n_rows: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the lookup keys and the join condition that probes it with `facts`."""
    row_index, bits = _hash_to_filter_bits([col(key) for key in keys], n_rows)
    masks = [
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit)) for bit in bits
    ]
    bloom = lookup.groupBy(row_index.alias("row")).agg(
        *[mask.alias(f"word{i}") for i, mask in enumerate(masks)]
    )

    row_index, bits = _hash_to_filter_bits([facts[key] for key in keys], n_rows)
    all_bits_set = all_of(
        getbit(bloom[f"word{i}"], bit) == 1 for i, bit in enumerate(bits)
    )
    return broadcast(bloom), (bloom["row"] == row_index) & all_bits_set


def prefilter(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the facts whose keys are in the saved table `lookup`, plus a few false positives, without shuffling them.

    `facts` is returned unchanged when a Bloom filter would not help: if it is small, if the lookup keys can be
    broadcast directly, or if there are too many keys for `BLOOM_FILTER_BYTES`.
    """
    lookup = _cast_keys_to_fact_types(facts, lookup, keys)
    if (
        is_small(facts)
        or fits_broadcast(lookup)
        or not (n_rows := estimate_filter_rows(lookup))
    ):
        return facts
    return facts.dropna(subset=keys).join(
        *_build_bloom_filter(facts, lookup, keys, n_rows), "left_semi"
    )


def split_by_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `facts` into rows that may match the saved table `lookup` and rows that cannot. Neither is shuffled.

    The split is exact if the keys can be broadcast. If there are too many even for a Bloom filter, every row is
    treated as a possible match.
    """
    lookup = _cast_keys_to_fact_types(facts, lookup, keys)
    if fits_broadcast(lookup):
        join_args = broadcast(lookup), all_of(facts[key] == lookup[key] for key in keys)
    elif n_rows := estimate_filter_rows(lookup):
        join_args = _build_bloom_filter(facts, lookup, keys, n_rows)
    else:
        return facts, facts.limit(0)
    return facts.join(*join_args, "left_semi"), facts.join(*join_args, "left_anti")


def join_selective(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply `prefilter`, then `join_skewed`. Intended for a saved lookup table that only some of the facts match."""
    if how not in ("inner", "left_semi"):
        raise ValueError(f"A {how} join needs the facts that match nothing")
    if not fits_broadcast(lookup) and fits_broadcast(
        lookup_keys := lookup.select(*keys)
    ):
        facts = facts.join(broadcast(lookup_keys), list(keys), "left_semi")
    return join_skewed(prefilter(facts, lookup, keys), lookup, keys, how)
