"""Longest-prefix matching against any number of prefixes, using only equi-joins.

Joining on `startswith` compares every string with every prefix. Instead, each distinct string is truncated to the
few prefix lengths that occur, and the resulting substrings are used as join keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, left, lit, transform

from bounceback.operators.skew import join_code_list


def match_all_prefixes(df: DataFrame, column: str, rules: DataFrame) -> DataFrame:
    """Pair each distinct value of `column` with every distinct matching `prefix` in `rules`.

    Matching is literal and case-sensitive. A string is a prefix of itself, the empty prefix matches every string, and
    null matches nothing. Unmatched values are dropped. `rules` can be any size, and skew from a short prefix that
    matches most values is handled. Only the distinct prefix lengths are collected to the driver, and there are few:
    n distinct lengths require about n * n / 2 characters of rules.
    """
    prefix_lengths = [
        length
        for (length,) in rules.select(F.length("prefix")).dropna().distinct().collect()
    ]
    text = col(column)
    valid_lengths = F.filter(
        lit(prefix_lengths).cast("array<int>"), lambda length: length <= F.length(text)
    )
    prefixes = transform(valid_lengths, lambda length: left(text, length))
    candidates_df = df.select(text).distinct().withColumn("prefix", explode(prefixes))
    return join_code_list(
        candidates_df, rules.select("prefix"), ["prefix"], "left_semi"
    )


def longest_of(matches: DataFrame, column: str) -> DataFrame:
    """Keep the longest `prefix` for each value in the output of `match_all_prefixes`."""
    # Among prefixes of the same string, the longest sorts last.
    return matches.groupBy(column).agg(F.max("prefix").alias("prefix"))


def match_longest_prefix(df: DataFrame, column: str, rules: DataFrame) -> DataFrame:
    """Pair each value matched by `match_all_prefixes` with all distinct rules for its longest matching `prefix`."""
    longest_matches = longest_of(match_all_prefixes(df, column, rules), column)
    return join_code_list(longest_matches, rules.distinct(), ["prefix"]).select(
        column, *rules.columns
    )
