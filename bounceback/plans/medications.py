"""Features from drug orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    trim,
    upper,
    when,
)

from bounceback.concepts import DRUG_CLASSES, KEY_LAB_ITEMS, DrugClass
from bounceback.functions.clinical import in_drug_class
from bounceback.functions.logic import all_matches, explode_rows, alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.functions.text import normalise_name
from bounceback.functions.times import earliest_value, elapsed_seconds, latest_value
from bounceback.operators.bloom import Join, join_selective
from bounceback.operators.ordered import WindowFrame, max_of, ordered_groups
from bounceback.plans.labs import filter_results_by_items, summarize_labs
from bounceback.storage.scratch import materialize_if_large

_PLAIN_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
_SECONDS_PER_HOUR = 3600


def class_flag_name(drug_class: str) -> str:
    """Return the feature column name for a drug class flag."""
    return f"on_{drug_class}"


def build_drug_class_flags(classes: Mapping[str, DrugClass]) -> list[Column]:
    """Build one aggregate per class that is true if any `drug` matches, and null if all drug names are null."""
    return [
        bool_or(in_drug_class("drug", rule)).alias(class_flag_name(name))
        for name, rule in classes.items()
    ]


def count_medications(
    stay_drugs: DataFrame, classes: Mapping[str, DrugClass] = DRUG_CLASSES
) -> DataFrame:
    """Aggregate distinct (`hadm_id`, `drug`) pairs, batch or streaming, into a drug count and class flags per stay."""
    return stay_drugs.groupBy("hadm_id").agg(
        count("drug").alias("n_distinct_medications"), *build_drug_class_flags(classes)
    )


def summarize_medications(
    stays: DataFrame,
    prescriptions: DataFrame,
    classes: Mapping[str, DrugClass] = DRUG_CLASSES,
    join: Join = join_selective,
) -> DataFrame:
    """Return the number of distinct raw drug names and a flag per drug class for each stay with orders."""
    orders = join(
        prescriptions.select("hadm_id", "drug"),
        stays.select("hadm_id"),
        ["hadm_id"],
        "left_semi",
    )
    return count_medications(orders.distinct(), classes)


def count_medication_changes(stays: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Count the drugs started, stopped and continued since the patient's previous stay among `stays`.

    Each drug name is joined to the consecutive-stay pairs that include its stay, which avoids collecting a stay's
    drugs into a single array.
    """
    timelines = ordered_groups(
        stays.select("hadm_id", "subject_id", "admittime"),
        ["subject_id"],
        ["admittime", "hadm_id"],
    )
    stay_pairs = materialize_if_large(
        timelines.fold(
            previous=max_of(struct("admittime", "hadm_id"), WindowFrame.BEFORE)
        )
        .rows()
        .where(col("previous").isNotNull())
        .select("hadm_id", col("previous.hadm_id").alias("previous_hadm_id")),
        "consecutive-stays",
    )
    exploded_pairs = stay_pairs.select(
        "hadm_id",
        explode_rows(
            [
                {"source": col("hadm_id"), "is_current": lit(True)},
                {"source": col("previous_hadm_id"), "is_current": lit(False)},
            ]
        ),
    )
    drug_names = prescriptions.select(
        *alias_columns(source=col("hadm_id"), name=normalise_name("drug"))
    )
    in_current = col("now")
    in_previous = col("before")
    conditions = {
        "n_started": in_current & ~in_previous,
        "n_stopped": in_previous & ~in_current,
        "n_continued": in_current & in_previous,
    }
    changes = (
        join_selective(drug_names.where(col("name") != ""), exploded_pairs, ["source"])
        .groupBy("hadm_id", "name")
        .agg(
            *alias_columns(
                now=bool_or("is_current"), before=bool_or(~col("is_current"))
            )
        )
        .groupBy("hadm_id")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return stay_pairs.join(changes, "hadm_id", "left").withColumns(
        {name: zero_if_null(name) for name in conditions}
    )


def summarize_insulin_doses(stays: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Return each stay's first and last insulin dose as of discharge, using only plain numeric doses in units."""
    dose = trim("dose_val_rx")
    orders = prescriptions.where(
        (upper(trim("dose_unit_rx")) == "UNIT")
        & dose.rlike(_PLAIN_NUMBER_PATTERN)
        & in_drug_class("drug", DRUG_CLASSES["insulin"])
    ).select("hadm_id", "starttime", dose.try_cast("double").alias("dose"))
    first = col("first_dose")
    last = col("last_dose")
    return (
        join_selective(orders, stays.select("hadm_id", "dischtime"), ["hadm_id"])
        .where(col("starttime") <= col("dischtime"))
        .groupBy("hadm_id")
        .agg(
            *alias_columns(
                first_dose=earliest_value("starttime", "dose"),
                last_dose=latest_value("starttime", "dose"),
            )
        )
        .withColumn(
            "dose_change",
            when(last > first, "up").when(last < first, "down").otherwise("steady"),
        )
    )


def is_dose_steady_with_rising_creatinine(creatinine_change_col: str) -> Column:
    """Return whether the insulin `dose_change` is steady while creatinine rose; false if either is null."""
    return (
        (col("dose_change") == "steady") & (col(creatinine_change_col) > 0)
    ).eqNullSafe(True)


def flag_steady_insulin_with_rising_creatinine(
    stays: DataFrame, prescriptions: DataFrame, labevents: DataFrame
) -> DataFrame:
    """Flag stays that ended on an unchanged insulin dose although kidney function worsened."""
    results = filter_results_by_items(
        labevents, {"creatinine": KEY_LAB_ITEMS["creatinine"]}
    )
    creatinine = summarize_labs(stays, results).select(
        "hadm_id", col("value_change").alias("creatinine_change")
    )
    return (
        summarize_insulin_doses(stays, prescriptions)
        .join(creatinine, "hadm_id", "left")
        .withColumn(
            "flagged", is_dose_steady_with_rising_creatinine("creatinine_change")
        )
    )


def _get_order_intervals(
    stays: DataFrame, prescriptions: DataFrame, classes: Mapping[str, DrugClass]
) -> DataFrame:
    """Return order intervals per drug class, clipped to the stay, keeping the longest for each `start`."""
    matched_classes = all_matches(
        {name: in_drug_class("drug", rule) for name, rule in classes.items()}
    )
    orders = prescriptions.where(col("starttime").isNotNull()).select(
        "hadm_id", "starttime", "stoptime", explode(matched_classes).alias("drug_class")
    )
    completed_stays = stays.where(col("dischtime").isNotNull()).select(
        "hadm_id", "admittime", "dischtime"
    )
    return (
        join_selective(orders, completed_stays, ["hadm_id"])
        .withColumns(
            {
                "start": greatest("starttime", "admittime"),
                "end": least("stoptime", "dischtime"),
            }
        )
        .where(col("start") < col("end"))
        .groupBy("hadm_id", "drug_class", "admittime", "dischtime", "start")
        .agg(F.max("end").alias("end"))
    )


def summarize_treatment_courses(
    stays: DataFrame,
    prescriptions: DataFrame,
    classes: Mapping[str, DrugClass] = DRUG_CLASSES,
) -> DataFrame:
    """Summarize course count, hours covered and status at discharge for each completed stay and drug class.

    Overlapping or adjacent orders form one course, and an order without a stop time runs until discharge. Each order
    adds only its time past the running maximum end of earlier orders, which avoids double counting and a self-join.
    """
    group_keys = ["hadm_id", "drug_class"]
    intervals = materialize_if_large(
        _get_order_intervals(stays, prescriptions, classes), "order-periods"
    )
    prev_max_end = col("reach")
    covered_seconds = F.sum(
        elapsed_seconds(greatest("start", prev_max_end), greatest("end", prev_max_end))
    ).cast("double")
    agg_exprs = alias_columns(
        n_courses=count_if(prev_max_end.isNull() | (col("start") > prev_max_end)),
        first_start=F.min("start"),
        last_stop=F.max("end"),
        hours_covered=covered_seconds / _SECONDS_PER_HOUR,
        share_of_stay=covered_seconds
        / F.max(elapsed_seconds("admittime", "dischtime")).cast("double"),
        on_at_discharge=bool_or(col("end") == col("dischtime")),
    )
    timelines = ordered_groups(intervals, group_keys, ["start"]).fold(
        reach=max_of("end", WindowFrame.BEFORE)
    )
    return timelines.rows().groupBy(*group_keys).agg(*agg_exprs)
