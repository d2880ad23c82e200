"""Impact analysis of prefix rules on the billed codes, for review before the rules replace a code map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bounceback.functions.clinical import normalised_code
from bounceback.functions.logic import first_match, alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.operators.prefixes import longest_of, match_all_prefixes
from bounceback.operators.skew import join_code_list
from bounceback.storage.scratch import materialize, materialize_if_large


def rule_effects(
    translated: DataFrame, rules: DataFrame, code_map: DataFrame
) -> DataFrame:
    """Per distinct rule, count the distinct codes matched, those assigned by longest prefix match, and their stays.

    `n_unlisted` counts the assigned codes that `code_map` doesn't list for the category, and `first_unlisted` is the
    smallest: adopting the rule would add these codes. `status` is the first that applies of `malformed` (null, or
    not normalised: has dots, padding or lower case), `idle` (matches no code), `shadowed` (all its codes match
    longer prefixes), `widening` (is assigned unlisted codes) and `listed`.
    """
    rules = rules.select("prefix", "category").distinct()
    codes = materialize_if_large(
        translated.select("hadm_id", "icd10_code").dropna(), "stay-codes"
    )
    matches = materialize(
        match_all_prefixes(codes, "icd10_code", rules), "fitting-prefixes"
    )
    longest = longest_of(matches, "icd10_code")
    assigned = join_code_list(longest, rules, ["prefix"])
    unlisted = join_code_list(
        assigned, code_map, ["icd10_code", "category"], "left_anti"
    ).groupBy("prefix", "category")
    added = unlisted.agg(
        *alias_columns(n_unlisted=count("*"), first_unlisted=F.min("icd10_code"))
    )
    stays = (
        join_code_list(codes, longest, ["icd10_code"])
        .select("prefix", "hadm_id")
        .distinct()
    )

    report = rules.join(added, rules.columns, "left")
    inputs = {"n_fitting": matches, "n_won": longest, "n_stays": stays}
    for name, df in inputs.items():
        report = report.join(
            df.groupBy("prefix").agg(count("*").alias(name)), "prefix", "left"
        )
    counts = [zero_if_null(col(name)).alias(name) for name in (*inputs, "n_unlisted")]
    is_well_formed = (col("prefix") == normalised_code("prefix")) & col(
        "category"
    ).isNotNull()
    status = first_match(
        {
            "malformed": ~is_well_formed.eqNullSafe(True),
            "idle": col("n_fitting") == 0,
            "shadowed": col("n_won") == 0,
            "widening": col("n_unlisted") > 0,
        }
    )
    return report.select(*rules.columns, *counts, "first_unlisted").withColumn(
        "status", status.otherwise("listed")
    )
