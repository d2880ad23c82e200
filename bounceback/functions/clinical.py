"""Expressions that apply the definitions in `bounceback.concepts` to the columns of the source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, replace, sha2, upper, when

from bounceback.concepts import (
    DIAGNOSIS_GROUPS,
    OTHER_DIAGNOSES,
    CohortRules,
    DrugClass,
)
from bounceback.functions.logic import any_of, to_column, first_match
from bounceback.functions.text import contains_any, strip


def is_qualifying_code(rules: CohortRules, code: Column, version: Column) -> Column:
    """Check whether a diagnosis qualifies its stay for the cohort. Codes are not normalised, so `e11.9` does not."""
    in_icd9 = any_of(code.startswith(prefix) for prefix in rules.icd9_prefixes)
    # A substring would block Parquet predicate pushdown for the whole filter; comparisons and prefixes push down.
    in_icd10 = any_of(
        code.between(low, high) | code.startswith(high)
        for low, high in rules.icd10_stem_ranges
    )
    return ((version == 9) & in_icd9) | ((version == 10) & in_icd10)


def discharge_conditions(rules: CohortRules) -> dict[str, Column]:
    """Return the named discharge conditions for readmission eligibility. A null result counts as false."""
    is_excluded = contains_any(upper("discharge_location"), rules.excluded_locations)
    is_unknown = col("discharge_location").isNull()
    return {
        "no_death_time": col("deathtime").isNull(),
        "expire_flag_zero": col("hospital_expire_flag") == 0,
        "not_hospice_or_died": when(is_unknown, rules.keep_unknown_location).otherwise(
            ~is_excluded
        ),
    }


def returned_within(gap_days: Column | str, horizon_days: int) -> Column:
    """Return the 0/1 readmission label for a gap. A negative gap (overlapping stays) gives 1; a null gap gives 0."""
    return when(to_column(gap_days) <= horizon_days, 1).otherwise(0)


def normalised_code(code: Column | str) -> Column:
    """Trim and uppercase a diagnosis code, and remove its dots."""
    return replace(upper(strip(code)), lit("."))


def diagnosis_group(version: Column, code: Column) -> Column:
    """Map a normalised code to its diagnosis group. Both ICD versions share the same groups."""
    stem = code.substr(1, 3)
    group = first_match(
        {
            name: any_of(
                (version == icd_version) & stem.between(*bounds)
                for icd_version, bounds in ranges.items()
            )
            for name, ranges in DIAGNOSIS_GROUPS.items()
        }
    )
    return coalesce(when(code.rlike("^[0-9A-Z][0-9]{2}"), group), lit(OTHER_DIAGNOSES))


def in_drug_class(drug: Column | str, drug_class: DrugClass) -> Column:
    """Check whether a drug name belongs to the class. Returns null for a null name."""
    name = lower(drug)
    return contains_any(name, drug_class.names) & ~contains_any(name, drug_class.unless)


def is_analyte_item(analyte_items: Mapping[str, Sequence[int]]) -> Column:
    """Check whether `itemid` belongs to any of the analytes. Supports Parquet predicate pushdown."""
    return col("itemid").isin(
        [item_id for ids in analyte_items.values() for item_id in ids]
    )


def analyte_for_item(analyte_items: Mapping[str, Sequence[int]]) -> Column:
    """Map `itemid` to its analyte, or null if it is unmapped."""
    return first_match(
        {
            analyte: col("itemid").isin(list(ids))
            for analyte, ids in analyte_items.items()
        }
    )


def age_band(age: Column | str) -> Column:
    """Bucket an age into its age band. Returns null for a null age."""
    years = to_column(age)
    return first_match(
        {
            "under 50": years < 50,
            "50-64": years < 65,
            "65-79": years < 80,
            "80+": years >= 80,
        }
    )


def patient_digest() -> Column:
    """Return the hex SHA-256 of `subject_id`, for sampling that is reproducible across tools and patient subsets."""
    return sha2(col("subject_id").cast("string"), 256)
