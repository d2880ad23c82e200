"""Audit of the drug names matched by the drug class patterns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, lower

from bounceback.concepts import DRUG_CLASSES, DrugClass
from bounceback.functions.clinical import in_drug_class
from bounceback.functions.logic import all_matches, alias_columns
from bounceback.functions.text import contains_any
from bounceback.operators.skew import join_skewed


def matched_drug_names(
    stays: DataFrame,
    prescriptions: DataFrame,
    classes: Mapping[str, DrugClass] = DRUG_CLASSES,
) -> DataFrame:
    """Count orders and stays for each drug name that a class matches or excludes (as `<class>_excluded`)."""
    drug_name = lower("drug")
    matches = {}
    for class_name, rule in classes.items():
        matches[class_name] = in_drug_class("drug", rule)
        matches[f"{class_name}_excluded"] = contains_any(
            drug_name, rule.names
        ) & contains_any(drug_name, rule.unless)
    has_keyword = contains_any(
        drug_name, [keyword for rule in classes.values() for keyword in rule.names]
    )
    cohort = stays.select("hadm_id", lit(True).alias("in_cohort"))
    return (
        join_skewed(
            prescriptions.where(has_keyword).select("hadm_id", "drug"),
            cohort,
            ["hadm_id"],
            "left",
        )
        .groupBy("drug", "hadm_id", "in_cohort")
        .count()
        .groupBy("drug")
        .agg(
            *alias_columns(
                n_rows=F.sum("count"),
                n_stays=count("*"),
                n_cohort_stays=count("in_cohort"),
            )
        )
        .select(explode(all_matches(matches)).alias("drug_class"), "*")
    )
