"""Set-containment join (relational division): compare each entity's elements with many reference sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, collect_set, explode, size, sort_array

from bounceback.functions.logic import alias_columns
from bounceback.operators.skew import join_code_list


def collect_sets(members: DataFrame, set_col: str, element_col: str) -> DataFrame:
    """Return one row per non-null `set_col` value, with its sorted, distinct, non-null elements as `parts`."""
    return (
        members.dropna(subset=[set_col, element_col])
        .groupBy(set_col)
        .agg(sort_array(collect_set(element_col)).alias("parts"))
    )


def match_sets(
    df: DataFrame,
    entity_col: str,
    element_col: str,
    sets: DataFrame,
    **aggregates: Column
) -> DataFrame:
    """Return one row for each entity and set from `collect_sets` that share at least one element.

    The result has `n_parts`, `n_held`, `complete` (whether the entity has the whole set) and the sorted `missing`
    elements. Additional `aggregates` are computed over the rows of `df` that match the set, and may use its name.

    Entities join to sets only on shared elements, and elements in no set are dropped before any shuffle. Collected
    elements are combined map-side and bounded by the size of one set, so an entity may have any number of rows.
    """
    (set_col,) = set(sets.columns) - {"parts"}
    matches = join_code_list(
        df, sets.select(set_col, explode("parts").alias(element_col)), [element_col]
    )
    grouped = matches.groupBy(entity_col, set_col).agg(
        collect_set(element_col).alias("held"), *alias_columns(**aggregates)
    )
    n_parts = size("parts").cast("long")
    n_held = size("held").cast("long")
    missing = array_except("parts", "held")
    comparison_cols = alias_columns(
        n_parts=n_parts, n_held=n_held, complete=n_held == n_parts, missing=missing
    )
    return join_code_list(grouped, sets, [set_col]).select(
        entity_col, set_col, *comparison_cols, *aggregates
    )
