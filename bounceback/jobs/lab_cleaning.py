"""Clean lab results before building features: deduplicate, standardize units and quarantine invalid values."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, struct, when

from bounceback.concepts import IMPLAUSIBLE_RATIO, UNIT_CONVERSIONS, UnitConversion
from bounceback.functions.logic import first_match, alias_columns
from bounceback.functions.numeric import finite
from bounceback.functions.text import normalise_name
from bounceback.operators.quantiles import compute_exact_quantiles
from bounceback.operators.skew import join_code_list
from bounceback.operators.stacking import union_by_name
from bounceback.session import run_concurrently
from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import save_table

ACCEPTED = "ok"

_LABEVENT_SCHEMA = TABLE_SCHEMAS["labevents"]
_ID_COLUMNS = ("labevent_id", "hadm_id", "itemid")


def _convert_units(
    results: DataFrame, conversions: Sequence[UnitConversion]
) -> DataFrame:
    """Add the normalised `unit` and finite `number` columns, applying any matching unit conversion to both."""
    source_unit = col("unit")
    unit, value = source_unit, col("valuenum")
    for conversion in conversions:
        needs_conversion = col("itemid").isin(*conversion.items) & (
            source_unit == conversion.source
        )
        unit = when(needs_conversion, conversion.target).otherwise(unit)
        value = when(needs_conversion, col("valuenum") * conversion.factor).otherwise(
            value
        )
    normalised = results.withColumn("unit", nullif(normalise_name("valueuom"), lit("")))
    return normalised.withColumns({"unit": unit, "number": finite(value)})


def _most_frequent_units(results: DataFrame) -> DataFrame:
    """Return each item's most frequent unit, breaking ties by the unit that sorts first."""
    counts = results.groupBy("itemid", "unit").count().dropna(subset="unit")
    return counts.groupBy("itemid").agg(
        F.min(struct(-col("count"), "unit"))["unit"].alias("item_unit")
    )


def validate_results(
    labevents: DataFrame,
    conversions: Sequence[UnitConversion] = UNIT_CONVERSIONS,
    max_ratio: float = IMPLAUSIBLE_RATIO,
) -> DataFrame:
    """Deduplicate results and add the converted `number`, the test's most frequent unit (`item_unit`) and a `status`.

    Rejection statuses are `no_number` (null or non-finite), `other_unit` (differs from `item_unit`) and `implausible`
    (more than a factor of `max_ratio` above or below the test's exact median, if that is positive). A missing unit is
    assumed to be `item_unit`. Full rows are shuffled only once, to deduplicate resent results.
    """
    deduplicated = materialize(
        labevents.select(*_LABEVENT_SCHEMA).dropDuplicates(["labevent_id"]), "results"
    )
    results = _convert_units(deduplicated, conversions)
    results = join_code_list(
        results,
        materialize(_most_frequent_units(results), "item-units"),
        ["itemid"],
        "left",
    )
    value, median = col("number"), col("median")
    reject_rules = {
        "no_number": value.isNull(),
        "other_unit": col("unit") != col("item_unit"),
    }
    medians = compute_exact_quantiles(
        results.where(first_match(reject_rules).isNull()),
        ["itemid"],
        "number",
        {"median": 0.5},
    )
    medians = materialize(medians.select("itemid", "median"), "item-medians")
    is_outlier = (median > 0) & (
        (value > max_ratio * median) | (median > max_ratio * value)
    )
    status = first_match(reject_rules | {"implausible": is_outlier}).otherwise(ACCEPTED)
    with_medians = join_code_list(results, medians, ["itemid"], "left")
    return with_medians.select(
        *_LABEVENT_SCHEMA, value, "item_unit", status.alias("status")
    )


def clean_results(labevents: DataFrame, output_dir: str) -> DataFrame:
    """Write each result to exactly one of the `accepted` and `quarantine` tables, and return its status.

    `accepted` is a drop-in replacement for `labevents`. Its `valuenum` and `valueuom` are cleaned; the raw `value` and
    the reference range are unchanged. `quarantine` holds the original rows with their status.
    """
    validated = validate_results(labevents)
    is_accepted = col("status") == ACCEPTED
    cleaned = validated.where(is_accepted).withColumns(
        {"valuenum": col("number"), "valueuom": col("item_unit")}
    )
    accepted, quarantine = run_concurrently(
        labevents.sparkSession,
        [
            partial(
                save_table, cleaned.select(*_LABEVENT_SCHEMA), f"{output_dir}/accepted"
            ),
            partial(
                save_table,
                validated.where(~is_accepted).drop("number"),
                f"{output_dir}/quarantine",
            ),
        ],
    )
    report_cols = alias_columns(
        item_unit=col("valueuom"), status=lit(ACCEPTED), clean_value=col("valuenum")
    )
    return union_by_name(
        [
            accepted.select(*_ID_COLUMNS, *report_cols),
            quarantine.select(*_ID_COLUMNS, "item_unit", "status"),
        ]
    )
