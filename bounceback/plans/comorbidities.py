"""Per-stay comorbidity features, derived from translated diagnoses and the category reference tables."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    explode,
    explode_outer,
    getbit,
    lit,
    when,
)
from pyspark.sql.types import StructField

from bounceback.concepts import COMORBIDITIES
from bounceback.functions.logic import all_matches, any_of, first_match, alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.operators.skew import join_code_list
from bounceback.plans.diagnoses import count_unmapped
from bounceback.plans.history import with_prior_stays
from bounceback.storage.scratch import materialize

_BITS_PER_WORD = 63


def flag_name(category: str) -> str:
    """Return the flag column name for a category."""
    return f"elix_{category.lower()}"


def flag_names(categories: Sequence[str]) -> dict[str, str]:
    """Map each category to a unique, sanitized flag column name.

    Special characters are replaced with underscores. If names collide, as with `CHF` and `chf`, every category except
    the plain upper-case one is suffixed with a hash of its original spelling.
    """
    base_names = {
        category: re.sub(r"[^a-z0-9_]", "_", category.lower())
        for category in categories
    }
    name_counts = Counter(base_names.values())

    def disambiguate(category: str, base_name: str) -> str:
        if name_counts[base_name] == 1 or category == base_name.upper():
            return base_name
        return f"{base_name}_{hashlib.sha256(category.encode()).hexdigest()[:12]}"

    return {
        category: flag_name(disambiguate(category, base_name))
        for category, base_name in base_names.items()
    }


def get_flag_category(field: StructField) -> str:
    """Return a flag column's original category name from its metadata, or derive it from the column name."""
    return (
        field.metadata.get("category") or field.name.removeprefix(flag_name("")).upper()
    )


def list_categories(rules: DataFrame) -> list[str]:
    """Return the sorted, distinct categories in `rules`, for callers that need one column per category."""
    return sorted(
        row.category for row in rules.select("category").dropna().distinct().collect()
    )


def flagged_categories(categories: Sequence[str] = COMORBIDITIES) -> Column:
    """Return an array column of the categories whose flag is true."""
    return all_matches(
        {category: col(flag) for category, flag in flag_names(categories).items()}
    )


def extend_code_map(
    code_map: DataFrame,
    icd_dictionary: DataFrame,
    extra_categories: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Extend `code_map` with the dictionary's ICD-10 codes that match the prefixes in `extra_categories`."""
    code = col("icd_code")
    categories = all_matches(
        {
            name: any_of(map(code.startswith, prefixes))
            for name, prefixes in extra_categories.items()
        }
    )
    extra_codes = icd_dictionary.where(col("icd_version") == 10).select(
        *alias_columns(icd10_code=code, category=explode(categories))
    )
    return code_map.select(*extra_codes.columns).union(extra_codes).distinct()


def summarize_codes(
    translated_df: DataFrame,
    code_map: DataFrame,
    rules: DataFrame,
    categories: Sequence[str] = COMORBIDITIES,
) -> DataFrame:
    """Return category flags, `has_codes` and the `n_unmapped` row count for each stay with diagnoses.

    A flag is true if its category is present and not suppressed by a more severe category in `rules`. Flags are null
    if the stay has no mapped codes. Each code is first joined to the categories it indicates and suppresses, so a
    single aggregation resolves both. Categories are packed into bitmasks, so adding more costs little per row.
    """
    overrides = rules.select(
        *alias_columns(category=col("suppressed_by"), overrides=col("category"))
    )
    flag_cols = flag_names(categories)
    roles = ("category", "overrides")
    bit_positions = {
        category: divmod(index, _BITS_PER_WORD)
        for index, category in enumerate(flag_cols)
    }
    masks = defaultdict(dict)
    for role, (category, (word, bit)) in product(roles, bit_positions.items()):
        masks[f"{role}{word}"][1 << bit] = col(role) == category
    code_masks = code_map.join(overrides, "category", "left").select(
        "icd10_code",
        *[
            first_match(bit_conditions).cast("long").alias(mask)
            for mask, bit_conditions in masks.items()
        ],
    )

    def decode_flag(category: str) -> Column:
        word, bit = bit_positions[category]
        is_present, is_suppressed = (
            getbit(f"{role}{word}", lit(bit)).eqNullSafe(1) for role in roles
        )
        return when(col("has_codes"), is_present & ~is_suppressed).alias(
            flag_cols[category], metadata={"category": category}
        )

    summary_cols = alias_columns(
        has_codes=bool_or(col("icd10_code").isNotNull()), n_unmapped=count_unmapped()
    )
    return (
        join_code_list(
            translated_df.select("hadm_id", "icd10_code"),
            code_masks,
            ["icd10_code"],
            "left",
        )
        .groupBy("hadm_id")
        .agg(*summary_cols, *[bit_or(mask).alias(mask) for mask in masks])
        .select("hadm_id", *map(decode_flag, flag_cols), "has_codes", "n_unmapped")
    )


def flag_comorbidities(
    translated_df: DataFrame,
    code_map: DataFrame,
    rules: DataFrame,
    categories: Sequence[str] = COMORBIDITIES,
) -> DataFrame:
    """Return the flags from `summarize_codes` for stays with at least one mapped code."""
    return (
        summarize_codes(translated_df, code_map, rules, categories)
        .where("has_codes")
        .drop("has_codes", "n_unmapped")
    )


def score_comorbidities(
    flags: DataFrame, rules: DataFrame, categories: Sequence[str] = COMORBIDITIES
) -> DataFrame:
    """Count each stay's comorbidities and sum their readmission weights."""
    stay_categories = flags.select(
        "hadm_id", explode_outer(flagged_categories(categories)).alias("category")
    )
    return (
        join_code_list(
            stay_categories,
            rules.select("category", "readmit_weight"),
            ["category"],
            "left",
        )
        .groupBy("hadm_id")
        .agg(
            *alias_columns(
                n_comorbidities=count("category"),
                readmit_index=zero_if_null(F.sum("readmit_weight")),
            )
        )
    )


def flag_prior_comorbidities(
    stays: DataFrame,
    admissions: DataFrame,
    translated_df: DataFrame,
    code_map: DataFrame,
) -> DataFrame:
    """Flag whether each category on a stay was also recorded on one of the patient's earlier completed stays.

    This is a proxy for the present-on-admission flag, which the export lacks. `translated_df` must cover all
    admissions, not only `stays`.
    """
    stay_categories = (
        join_code_list(
            translated_df.select("hadm_id", "icd10_code"), code_map, ["icd10_code"]
        )
        .select("hadm_id", "category")
        .distinct()
    )
    stay_times = admissions.select("hadm_id", "subject_id", "admittime", "dischtime")
    category_history = materialize(
        stay_categories.join(stay_times, "hadm_id"), "stay-categories"
    )
    target_stays = category_history.join(stays, "hadm_id", "left_semi")
    return with_prior_stays(
        target_stays, category_history, ["subject_id", "category"]
    ).select(
        "hadm_id",
        "category",
        (col("n_prior_stays") > 0).alias("preexisting"),
        "n_prior_stays",
        col("first_discharge").alias("first_recorded"),
    )
