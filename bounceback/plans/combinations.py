"""Combination mappings, where one ICD-9 code corresponds to several ICD-10 codes.

The crosswalk keeps one target per code, so ICD-9 records lose the other components of such a diagnosis. In ICD-10
records, nothing indicates that separately billed codes belong to the same diagnosis.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    explode,
    size,
    when,
)

from bounceback.operators.containment import collect_sets, match_sets
from bounceback.operators.skew import join_code_list
from bounceback.plans.diagnoses import get_crosswalk_candidates, is_icd10


def build_code_combinations(gem: DataFrame) -> DataFrame:
    """Return each `icd9cm` that has at least two distinct combination targets, with the targets in `parts`."""
    components = get_crosswalk_candidates(gem.where(col("combination") == "1"))
    return collect_sets(components, "icd9cm", "icd10cm").where(size("parts") >= 2)


def find_combinations(translated_df: DataFrame, combinations: DataFrame) -> DataFrame:
    """Return one row per stay and fully or partially matched combination.

    `translated_df` is the output of `with_icd10` and is scanned once. A stay is matched on its translated codes, plus
    all components of any combination whose ICD-9 code was billed directly, as indicated by the `billed` column.
    """
    source_code = when(~is_icd10(), col("normalised_code"))
    codes_df = translated_df.select(
        "hadm_id", "icd10_code", source_code.alias("source")
    )
    joined_df = join_code_list(
        codes_df, combinations.withColumnRenamed("icd9cm", "source"), ["source"], "left"
    )
    all_codes = array_append(coalesce("parts", array()), col("icd10_code"))
    exploded_df = joined_df.select(
        "hadm_id", "source", explode(all_codes).alias("code")
    )
    is_billed = bool_or(col("source").eqNullSafe(col("icd9cm")))
    matches = match_sets(exploded_df, "hadm_id", "code", combinations, billed=is_billed)
    return matches.withColumn("missing_codes", array_join("missing", ",")).drop(
        "missing"
    )
