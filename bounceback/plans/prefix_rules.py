"""Comorbidity categories from rules that map a code `prefix` to a `category`.

Published category definitions are lists of prefixes, with longer prefixes as exceptions. Unlike exact code lists,
they also cover codes that are newer or more specific than those in the available dictionaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit, struct, when

from bounceback.functions.logic import alias_columns
from bounceback.operators.prefixes import match_longest_prefix
from bounceback.operators.skew import join_code_list
from bounceback.operators.stacking import union_by_name
from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.scratch import materialize, materialize_if_large
from bounceback.storage.tables import to_ddl, create_literal_df


def build_rules_from_code_map(
    code_map: DataFrame, extra_prefixes: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Build prefix rules from every code in `code_map`, plus the `extra_prefixes` given per category."""
    rows = [
        (prefix, category)
        for category, prefixes in (extra_prefixes or {}).items()
        for prefix in prefixes
    ]
    extra_rules = create_literal_df(
        code_map.sparkSession, rows, to_ddl(TABLE_SCHEMAS["prefix_rules"])
    )
    return extra_rules.union(code_map.select("icd10_code", "category"))


def build_code_map_from_rules(diagnoses: DataFrame, rules: DataFrame) -> DataFrame:
    """Materialize a map from each billed `icd10_code` to every `category` of its longest matching `prefix`."""
    return materialize(
        match_longest_prefix(
            diagnoses, "icd10_code", rules.select("prefix", "category")
        ),
        "code-map",
    )


def categorize_by_prefix(
    diagnoses: DataFrame,
    rules: DataFrame,
    code_map: DataFrame,
    comorbidity_rules: DataFrame,
) -> DataFrame:
    """Return one row per stay and category that the prefix `rules` assign to any of the stay's codes.

    `n_codes` counts the distinct matching codes, and `prefix` is their longest matched prefix, with ties broken
    lexicographically. A category is `suppressed` if the stay also has the category that overrides it, and `recovered`
    if none of the stay's codes match it exactly in `code_map`. Each distinct code's effects on every category are
    precomputed, so the diagnoses are joined and aggregated only once.
    """
    stay_codes = materialize_if_large(
        diagnoses.select("hadm_id", "icd10_code").dropna(), "stay-codes"
    )
    prefix_matches = build_code_map_from_rules(stay_codes, rules)
    overrides = comorbidity_rules.select(
        *alias_columns(category=col("suppressed_by"), milder=col("category"))
    )
    overriding_codes = join_code_list(prefix_matches, overrides, ["category"])
    code_effects = union_by_name(
        [
            prefix_matches,
            overriding_codes.select(
                "icd10_code",
                *alias_columns(category=col("milder"), suppresses=lit(True))
            ),
            code_map.select("icd10_code", "category", lit(True).alias("is_listed")),
        ]
    )
    is_prefix_match = col("prefix").isNotNull()
    agg_exprs = alias_columns(
        n_codes=count_distinct(when(is_prefix_match, col("icd10_code"))),
        prefix=F.min(when(is_prefix_match, struct(-length("prefix"), "prefix")))[
            "prefix"
        ],
        suppressed=count("suppresses") > 0,
        recovered=count("is_listed") == 0,
    )
    categories = (
        join_code_list(stay_codes, code_effects, ["icd10_code"])
        .groupBy("hadm_id", "category")
        .agg(*agg_exprs)
    )
    return categories.where(col("n_codes") > 0)
