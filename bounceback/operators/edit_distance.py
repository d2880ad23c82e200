"""Fuzzy string joins by edit distance, without comparing all pairs.

If a string is split into k + 1 grams, any k edits leave at least one gram intact, and shift it only slightly.
One side therefore emits its grams, the other emits the few substrings that could match each, and an equi-join on
length, gram index and gram finds every match (Li et al., "Pass-Join", VLDB 2011). The distance is computed only for
those candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
)

from bounceback.functions.logic import explode_rows
from bounceback.operators.skew import join_skewed
from bounceback.storage.scratch import materialize_if_large

_BLOCKING_KEYS = ["length", "number", "gram"]


def _gram_bounds(max_edits: int) -> tuple[Column, Column]:
    """Return the zero-based start and size of gram `number` in a string of `length`. Short strings have empty grams."""
    start, end = (
        floor(col("length").cast("long") * (col("number") + offset) / (max_edits + 1))
        for offset in (0, 1)
    )
    return start.cast("int"), (end - start).cast("int")


def _extract_grams(targets: DataFrame, max_edits: int) -> DataFrame:
    start, size = _gram_bounds(max_edits)
    gram_index = explode(sequence(lit(0), lit(max_edits)))
    exploded = targets.select(
        "target", length("target").alias("length"), gram_index.alias("number")
    )
    return exploded.withColumn("gram", col("target").substr(start + 1, size))


def _generate_probes(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate the blocking keys of all possible matches for each `text`: up to 19 for two edits, at any length.

    Some intact gram i has at most i edits before it and `max_edits` - i after it. Both limits bound its shift.
    """
    alignments = [
        {"surplus": lit(length_diff), "number": lit(gram_index), "shift": lit(shift)}
        for length_diff in range(-max_edits, max_edits + 1)
        for gram_index in range(max_edits + 1)
        for shift in range(-gram_index, gram_index + 1)
        if abs(length_diff - shift) <= max_edits - gram_index
    ]
    start, size = _gram_bounds(max_edits)
    start += col("shift")
    return (
        texts.select(
            "text", length("text").alias("own_length"), explode_rows(alignments)
        )
        .withColumn("length", col("own_length") - col("surplus"))
        .where(
            (col("length") >= 0) & (start >= 0) & (start + size <= col("own_length"))
        )
        .select(
            "text",
            "length",
            "number",
            col("text").substr(start + 1, size).alias("gram"),
        )
    )


def _select_distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    return materialize_if_large(
        df.select(col(column).alias(alias)).dropna().distinct(), f"distinct-{alias}s"
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, max_edits: int
) -> DataFrame:
    """Pair distinct left `text` and right `target` values, returning one row per blocking key they share."""
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    probes = _generate_probes(_select_distinct_values(left, left_on, "text"), max_edits)
    return join_skewed(
        probes,
        _extract_grams(_select_distinct_values(right, right_on, "target"), max_edits),
        _BLOCKING_KEYS,
    ).drop(*_BLOCKING_KEYS)


def join_by_edit_distance(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, max_edits: int
) -> DataFrame:
    """Inner join rows whose strings are at most `max_edits` apart, and add their Levenshtein `distance`.

    An edit inserts, deletes or replaces one code point, and nulls never match. Matching runs on distinct values,
    so `left` may be arbitrarily skewed. The inputs must have no column name in common, and are read twice.
    """
    if duplicate_cols := set(left.columns) & set(right.columns) | {"distance"} & {
        *left.columns,
        *right.columns,
    }:
        raise ValueError(
            f"The result would have more than one column {', '.join(sorted(duplicate_cols))}"
        )
    pairs = (
        find_candidate_pairs(left, right, left_on, right_on, max_edits)
        .select(
            "text", "target", levenshtein("text", "target", max_edits).alias("distance")
        )
        .where(col("distance") >= 0)
        .distinct()
        .toDF(left_on, right_on, "distance")
    )
    right_matches = materialize_if_large(pairs.join(right, right_on), "near-texts")
    return join_skewed(left, right_matches, [left_on]).select(
        *left.columns, *right.columns, "distance"
    )
