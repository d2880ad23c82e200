"""Profiling of lab results and their coverage in the features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from bounceback.concepts import KEY_LAB_ITEMS, KEY_LAB_WORDS
from bounceback.functions.clinical import analyte_for_item, is_analyte_item
from bounceback.functions.logic import explode_rows, first_match, alias_columns
from bounceback.functions.numeric import finite, is_finite, zero_if_null
from bounceback.functions.times import elapsed_days
from bounceback.operators.quantiles import compute_exact_quantiles
from bounceback.operators.skew import join_code_list, join_skewed
from bounceback.plans.labs import LabItems, get_results_as_of_discharge

PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def candidate_items(
    dictionary: DataFrame,
    labevents: DataFrame,
    items: LabItems = KEY_LAB_ITEMS,
    keywords: Mapping[str, str] = KEY_LAB_WORDS,
) -> DataFrame:
    """List the lab items configured for an analyte or matching its keyword, with their units and value ranges."""
    candidates = dictionary.select(
        "itemid",
        "label",
        "fluid",
        explode_rows(
            {
                "analyte": lit(analyte),
                "configured": col("itemid").isin(*item_ids),
                "named_alike": lower("label").contains(keywords[analyte]),
            }
            for analyte, item_ids in items.items()
        ),
    ).where(col("configured") | col("named_alike"))
    results = labevents.select(
        "itemid", "labevent_id", "valueuom", finite("valuenum").alias("value")
    )
    results = join_code_list(
        results, candidates.select("itemid"), ["itemid"], "left_semi"
    ).distinct()
    quantiles = {"min_value": 0, "median_value": 0.5, "max_value": 1}
    value_stats = compute_exact_quantiles(
        results, ["itemid", "valueuom"], "value", quantiles
    )
    return candidates.join(value_stats, "itemid", "left").select(
        *["analyte", "itemid", "valueuom", "label", "fluid", "configured"],
        *alias_columns(
            n_results=zero_if_null("n_rows"), n_numeric=zero_if_null("n_values")
        ),
        *quantiles,
    )


def classify_lab_results(
    stays: DataFrame, labevents: DataFrame, items: LabItems = KEY_LAB_ITEMS
) -> DataFrame:
    """Count each analyte's results by reason for exclusion from the features, or by timing relative to the stay."""
    results = labevents.where(is_analyte_item(items)).select(
        "labevent_id",
        "hadm_id",
        "charttime",
        "valuenum",
        analyte_for_item(items).alias("analyte"),
    )
    chart_time = col("charttime")
    status = first_match(
        {
            "no_stay": col("hadm_id").isNull(),
            "outside_cohort": col("admittime").isNull(),
            "no_number": col("valuenum").isNull(),
            "no_time": chart_time.isNull() | col("dischtime").isNull(),
            "after_discharge": chart_time > col("dischtime"),
            "before_admission": chart_time < col("admittime"),
        }
    ).otherwise("during_stay")
    return (
        join_skewed(
            results,
            stays.select("hadm_id", "admittime", "dischtime"),
            ["hadm_id"],
            "left",
        )
        .groupBy("analyte", status.alias("fate"), "hadm_id")
        .agg(count_distinct("labevent_id").alias("n_results"))
        .groupBy("analyte", "fate")
        .agg(*alias_columns(n_results=F.sum("n_results"), n_stays=count("hadm_id")))
        .withColumn(
            "share",
            col("n_results") / F.sum("n_results").over(Window.partitionBy("analyte")),
        )
    )


def last_value_lineage(
    stays: DataFrame, labevents: DataFrame, items: LabItems = KEY_LAB_ITEMS
) -> DataFrame:
    """Return the source result of each last lab value, with its item, unit and age, to trace implausible features."""
    result = struct("charttime", "valuenum", "labevent_id", "itemid", "valueuom")
    return (
        get_results_as_of_discharge(
            stays, labevents, items, keep=["labevent_id", "valueuom"]
        )
        .groupBy("hadm_id", "analyte", "dischtime")
        .agg(F.max(result).alias("last"))
        .select(
            "hadm_id",
            "analyte",
            "last.*",
            elapsed_days("last.charttime", "dischtime").alias("age_days"),
        )
    )


def value_distributions(
    labevents: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute the range and approximate quantiles per test and unit, to reveal invalid values and unit mismatches.

    The quantiles come from sketches that merge map-side. Their relative rank error is at most `relative_error`.
    """
    quantiles = percentile_approx(
        "valuenum", list(PROFILE_QUANTILES.values()), int(1 / relative_error)
    )
    return (
        labevents.where(is_finite("valuenum"))
        .groupBy("itemid", "valueuom")
        .agg(
            *alias_columns(n_values=count("*"), min_value=F.min("valuenum")),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(PROFILE_QUANTILES)
            ],
            F.max("valuenum").alias("max_value"),
        )
    )


def approx_coverage_by_year(labevents: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate the distinct patients and stays for each test, per year and overall (null year).

    The overall estimates merge the yearly sketches, so the results are scanned once. A theta sketch is exact up
    to 2**sketch_bits ids and, unlike a streamed HyperLogLog estimate, does not depend on input order.
    """
    id_columns = {"approx_patients": "subject_id", "approx_stays": "hadm_id"}
    yearly_sketches = (
        labevents.where(col("valuenum").isNotNull() & col("charttime").isNotNull())
        .groupBy("itemid", year("charttime").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            *[
                theta_sketch_agg(key, sketch_bits).alias(name)
                for name, key in id_columns.items()
            ],
        )
    )
    return (
        yearly_sketches.withColumn("chart_year", explode(array("year", lit(None))))
        .groupBy("itemid", "chart_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)
                for name in id_columns
            ],
        )
    )
