"""Patient demographic features and subgroups for each stay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, year

from bounceback.concepts import (
    MISSING_SUBGROUP,
    OLDEST_REPORTED_AGE,
    SUBGROUP_DIMENSIONS,
)
from bounceback.functions.clinical import age_band
from bounceback.operators.skew import HotKeys, join_skewed


def demographic_features(
    stays: DataFrame, patients: DataFrame, hot_patients: HotKeys | None = None
) -> DataFrame:
    """Return gender and anchor age for each stay with a matching patient record."""
    stay_keys = stays.select("hadm_id", "subject_id")
    demographics = patients.select("subject_id", "gender", "anchor_age")
    return join_skewed(stay_keys, demographics, ["subject_id"], hot=hot_patients).drop(
        "subject_id"
    )


def ages_at_admission(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the `demographic_features` columns, plus age in the admission year and a flag for top-coded ages."""
    anchor_age = col("anchor_age")
    return join_skewed(
        stays.select("hadm_id", "subject_id", "admittime"), patients, ["subject_id"]
    ).select(
        "hadm_id",
        "gender",
        anchor_age,
        (anchor_age.cast("long") + year("admittime") - col("anchor_year")).alias(
            "age_at_admission"
        ),
        (anchor_age > OLDEST_REPORTED_AGE).alias("age_capped"),
    )


def get_subgroup(dimension: str) -> Column:
    """Return a stay's subgroup for a fairness audit dimension, replacing null with `MISSING_SUBGROUP`."""
    value = age_band("anchor_age") if dimension == "age_band" else col(dimension)
    return coalesce(value, lit(MISSING_SUBGROUP)).alias(dimension)


def map_demographic_subgroups(stays: DataFrame) -> DataFrame:
    """Map `race`, `gender` and `anchor_age` to subgroups."""
    return stays.withColumns(
        {dimension: get_subgroup(dimension) for dimension in SUBGROUP_DIMENSIONS}
    ).drop("anchor_age")


def with_subgroups(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Add subgroup columns to every stay, including those without a matching patient record."""
    demographics = patients.select("subject_id", "gender", "anchor_age")
    joined_df = join_skewed(stays, demographics, ["subject_id"], "left")
    return map_demographic_subgroups(
        joined_df.select(*stays.columns, "gender", "anchor_age")
    )
