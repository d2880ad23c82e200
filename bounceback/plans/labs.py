"""Features from lab results.

This is the largest table, and it can be heavily skewed by stay. Every function therefore filters by item at
the scan, uses `join_selective` or a temporal join, and relies on aggregates that combine map-side.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, col, count, struct, when

from bounceback.concepts import BLOOD_LAB_LABELS, KEY_LAB_ITEMS, WORST_WHEN_LOW
from bounceback.functions.clinical import analyte_for_item, is_analyte_item
from bounceback.functions.logic import first_match, alias_columns
from bounceback.functions.numeric import is_finite
from bounceback.functions.text import normalise_name
from bounceback.functions.times import (
    earliest_value,
    elapsed_days,
    next_timestamp,
    latest_value,
)
from bounceback.operators.asof import aggregate_as_of
from bounceback.operators.bloom import Join, join_selective
from bounceback.operators.intervals import find_latest_covering_interval
from bounceback.operators.ordered import max_of
from bounceback.operators.skew import join_code_list
from bounceback.storage.scratch import materialize_if_large
from bounceback.storage.tables import create_literal_df

LabItems = Mapping[str, Sequence[int]]

_SUMMARY_INPUT_COLUMNS = ("hadm_id", "labevent_id", "charttime", "valuenum")


def last_value_name(analyte: str) -> str:
    """Return the feature column name for an analyte's last value."""
    return f"{analyte}_last"


def stay_results(
    labevents: DataFrame, items: LabItems = KEY_LAB_ITEMS, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to numeric results for `items` that have a stay ID, selecting only the required and `keep` columns."""
    is_valid = (
        is_analyte_item(items)
        & col("hadm_id").isNotNull()
        & col("valuenum").isNotNull()
    )
    return labevents.where(is_valid).select(
        "hadm_id", "itemid", "charttime", "valuenum", *keep
    )


def get_results_as_of_discharge(
    stays: DataFrame,
    labevents: DataFrame,
    items: LabItems = KEY_LAB_ITEMS,
    keep: Sequence[str] = (),
    join: Join = join_selective,
) -> DataFrame:
    """Return the `stay_results` charted at or before discharge, with an added `analyte` column.

    There is no lower time bound because emergency room samples taken before admission belong to the stay.
    """
    return (
        join(
            stay_results(labevents, items, keep),
            stays.select("hadm_id", "dischtime"),
            ["hadm_id"],
        )
        .where(col("charttime") <= col("dischtime"))
        .withColumn("analyte", analyte_for_item(items))
    )


def build_reading_struct() -> Column:
    """Build a struct that orders lab readings by chart time, breaking ties by value."""
    return struct("charttime", "valuenum")


def get_last_readings(results: DataFrame, analytes: Iterable[str]) -> DataFrame:
    """Return one row per stay, with a column holding the latest reading struct for each analyte."""
    return results.groupBy("hadm_id").agg(
        *[
            F.max(when(col("analyte") == analyte, build_reading_struct())).alias(
                analyte
            )
            for analyte in analytes
        ]
    )


def aggregate_last_values(
    results: DataFrame, items: LabItems = KEY_LAB_ITEMS
) -> DataFrame:
    """Aggregate `get_results_as_of_discharge` rows by stay into one last-value feature column per analyte."""
    value_cols = [col(name)["valuenum"].alias(last_value_name(name)) for name in items]
    return get_last_readings(results, items).select("hadm_id", *value_cols)


def get_last_lab_values(
    stays: DataFrame,
    labevents: DataFrame,
    items: LabItems = KEY_LAB_ITEMS,
    join: Join = join_selective,
) -> DataFrame:
    """Return each analyte's last value as of discharge, for stays with results. Scans `labevents` once."""
    return aggregate_last_values(
        get_results_as_of_discharge(stays, labevents, items, join=join), items
    )


def filter_results_by_items(labevents: DataFrame, items: LabItems) -> DataFrame:
    """Filter lab results to `items` and add an `analyte` column."""
    return labevents.where(is_analyte_item(items)).withColumn(
        "analyte", analyte_for_item(items)
    )


def filter_results_for_summary(
    labevents: DataFrame,
    d_labitems: DataFrame,
    labels: Mapping[str, str] = BLOOD_LAB_LABELS,
) -> DataFrame:
    """Filter results to the key items and the blood items in `d_labitems` matching `labels`, and add `analyte`."""
    key_items = [
        (item, analyte) for analyte, items in KEY_LAB_ITEMS.items() for item in items
    ]
    analyte = first_match(
        {name: normalise_name("label") == label for name, label in labels.items()}
    )
    blood_items = d_labitems.where(
        (normalise_name("fluid") == "blood")
        & ~is_analyte_item(KEY_LAB_ITEMS)
        & analyte.isNotNull()
    )
    blood_analytes = blood_items.groupBy("itemid").agg(F.min(analyte))
    items = create_literal_df(
        d_labitems.sparkSession, key_items, "itemid bigint, analyte string"
    ).union(blood_analytes)
    return join_code_list(
        labevents.select("itemid", *_SUMMARY_INPUT_COLUMNS), items, ["itemid"]
    )


def summarize_labs(stays: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize each `analyte` from admission to discharge: count, first, last, min, max, mean, worst and change."""
    results = results.where(is_finite("valuenum")).select(
        "analyte", *_SUMMARY_INPUT_COLUMNS
    )
    stay_times = stays.select("hadm_id", "admittime", "dischtime")
    summary = (
        join_selective(results.dropna(subset="hadm_id"), stay_times, ["hadm_id"])
        .where(col("charttime").between(col("admittime"), col("dischtime")))
        .select(*results.columns)
        .distinct()
        .groupBy("hadm_id", "analyte")
        .agg(
            *alias_columns(
                n_results=count("*"),
                first_value=earliest_value("charttime", "valuenum"),
                last_value=latest_value("charttime", "valuenum"),
                min_value=F.min("valuenum"),
                max_value=F.max("valuenum"),
                mean_value=avg("valuenum"),
                spans_time=F.min("charttime") < F.max("charttime"),
            )
        )
    )
    worst_value = when(
        col("analyte").isin(*WORST_WHEN_LOW), col("min_value")
    ).otherwise(col("max_value"))
    value_change = when(col("spans_time"), col("last_value") - col("first_value"))
    return summary.withColumns(
        {"worst_value": worst_value, "value_change": value_change}
    ).drop("spans_time")


def get_latest_patient_result(
    stays: DataFrame,
    labevents: DataFrame,
    analyte: str,
    items: LabItems = KEY_LAB_ITEMS,
) -> DataFrame:
    """Return the patient's latest `analyte` result as of each discharge, including other stays and unlinked results."""
    # Invert the ID's bits so that max() uses the smallest ID as the final tiebreaker.
    candidate = struct(
        "charttime",
        "valuenum",
        bitwise_not("labevent_id").alias("inverted_id"),
        "hadm_id",
    )
    results = labevents.where(
        col("itemid").isin(*items[analyte]) & is_finite("valuenum")
    ).select("subject_id", "charttime", candidate.alias("candidate"))
    results = materialize_if_large(results, "patient-results")
    discharges = stays.select("hadm_id", "subject_id", "dischtime")
    latest = col("best")
    return aggregate_as_of(
        discharges,
        results,
        ["subject_id"],
        "dischtime",
        "charttime",
        {"best": max_of("candidate")},
    ).select(
        "hadm_id",
        bitwise_not(latest["inverted_id"]).alias("labevent_id"),
        latest["charttime"].alias("charttime"),
        latest["valuenum"].alias(analyte),
        elapsed_days(latest["charttime"], "dischtime").alias("age_days"),
        when(latest.isNotNull(), latest["hadm_id"].eqNullSafe(col("hadm_id"))).alias(
            "from_this_stay"
        ),
    )


def link_results_to_stays(labevents: DataFrame, admissions: DataFrame) -> DataFrame:
    """Link each result without a stay ID to the patient's latest-starting stay that covers its chart time, if any."""
    unlinked = labevents.where(col("hadm_id").isNull()).select(
        "labevent_id", "subject_id", "charttime"
    )
    stay_intervals = admissions.select(
        "subject_id",
        *alias_columns(
            id=col("hadm_id"), start=col("admittime"), end=next_timestamp("dischtime")
        ),
    )
    distinct_results = materialize_if_large(unlinked.distinct(), "unlinked-results")
    return find_latest_covering_interval(
        distinct_results, stay_intervals, ["subject_id"], "charttime"
    ).withColumnsRenamed(
        {"covering_id": "linked_hadm_id", "n_covering": "n_candidates"}
    )
