"""Streaming jobs for lab results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    greatest,
    struct,
)

from bounceback.concepts import KEY_LAB_ITEMS
from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import finite
from bounceback.functions.times import plus_days
from bounceback.plans.labs import (
    LabItems,
    get_last_readings,
    last_value_name,
    get_results_as_of_discharge,
    stay_results,
)
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import materialize
from bounceback.storage.sizes import prefilter_by_batch_keys
from bounceback.streaming.feeds import (
    StreamJob,
    materialize_lookup_table,
    deduplicate_within_batches,
)


def build_last_value_job(
    results: DataFrame, stays: DataFrame, path: str, items: LabItems = KEY_LAB_ITEMS
) -> StreamJob:
    """Build a job that maintains the latest value and chart time per stay and analyte.

    Each micro-batch is aggregated as a static table, so a skewed stay is split across tasks. Its readings are
    then merged with the stored ones, keeping the later chart time regardless of arrival order.
    """
    schema = {"hadm_id": "bigint"} | dict.fromkeys(
        map(last_value_name, items), "double"
    )
    schema |= {f"{name}_charttime": "timestamp_ntz" for name in ("latest", *items)}
    table = KeyedTable(results.sparkSession, path, schema, ["hadm_id"])
    stays = materialize_lookup_table(stays.select("hadm_id", "dischtime"), "hadm_id")

    def get_latest_reading(analyte: str) -> Column:
        stored_fields = alias_columns(
            charttime=col(f"{analyte}_charttime"),
            valuenum=col(last_value_name(analyte)),
        )
        return greatest(analyte, struct(*stored_fields))

    latest_readings = {analyte: get_latest_reading(analyte) for analyte in items}
    merged_columns = {
        last_value_name(analyte): reading["valuenum"]
        for analyte, reading in latest_readings.items()
    }
    charttime_columns = {
        f"{analyte}_charttime": reading["charttime"]
        for analyte, reading in latest_readings.items()
    }
    merged_columns |= charttime_columns | {
        "latest_charttime": array_max(array(*charttime_columns.values()))
    }

    def apply_batch(batch_df: DataFrame) -> None:
        batch_keys_df = materialize(
            batch_df.select("hadm_id").distinct(), "named-stays"
        )
        pre_discharge_df = get_results_as_of_discharge(
            prefilter_by_batch_keys(stays, batch_keys_df, ["hadm_id"]), batch_df, items
        )
        incoming_df = get_last_readings(pre_discharge_df, items)
        table.upsert(table.with_stored(incoming_df).withColumns(merged_columns))

    return StreamJob(stay_results(results, items), table, apply_batch)


def summarize_daily_results(results: DataFrame) -> DataFrame:
    """Compute total, numeric and late result counts and the value range per lab test and chart date.

    A result is late if it was stored more than a day after its chart time. Accepts a batch or streaming
    DataFrame and deduplicates on `labevent_id`.
    """
    value = finite("valuenum")
    charted_df = results.select(
        "labevent_id", "itemid", "charttime", "storetime", "valuenum"
    ).dropna(subset="charttime")
    return (
        deduplicate_within_batches(charted_df)
        .dropDuplicates(["labevent_id"])
        .groupBy("itemid", col("charttime").cast("date").alias("chart_date"))
        .agg(
            *alias_columns(
                n_results=count("*"),
                n_numeric=count(value),
                n_late=count_if(col("storetime") > plus_days("charttime", 1)),
                min_value=F.min(value),
                max_value=F.max(value),
            )
        )
    )


def daily_summary_job(results: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains the output of `summarize_daily_results`.

    The state store retains every result ID, so redelivered results are never counted twice.
    """
    summary_df = summarize_daily_results(results)
    keys = ["itemid", "chart_date"]
    table = KeyedTable(results.sparkSession, path, dict(summary_df.dtypes), keys)
    return StreamJob(summary_df, table, table.upsert)
