"""Track the latest lab values as of discharge and update them with late-arriving results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from bounceback.functions.logic import alias_columns
from bounceback.plans.labs import build_reading_struct, get_results_as_of_discharge
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import materialize

_STORE_SCHEMA = {
    "hadm_id": "bigint",
    "analyte": "string",
    "value_at_discharge": "double",
    "value_final": "double",
    "charttime": "timestamp_ntz",
    "change": "string",
}
_KEYS = ["hadm_id", "analyte"]


def split_by_storetime(
    stays: DataFrame, labevents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the latest result per stay and analyte, separately for results stored by discharge and after it.

    Both DataFrames come from a single scan. A result with a null `storetime` is treated as on time.
    """
    is_late = (col("storetime") > col("dischtime")).eqNullSafe(True)
    latest_results = materialize(
        get_results_as_of_discharge(stays, labevents, keep=["storetime"])
        .groupBy(*_KEYS, is_late.alias("is_late"))
        .agg(F.max(build_reading_struct()).alias("last"))
        .select(*_KEYS, "is_late", "last.*"),
        "last-results",
    )
    return latest_results.where(~col("is_late")), latest_results.where("is_late")


def _get_latest_results(results: DataFrame) -> DataFrame:
    return results.groupBy(*_KEYS).agg(F.max(build_reading_struct()).alias("new"))


class LastValueStore:
    """A table with one row per stay and analyte, holding the value available at discharge and the final value."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STORE_SCHEMA, _KEYS)

    def initialize(self, on_time_results: DataFrame) -> None:
        """Create the table from the latest results known at discharge if it does not already exist."""
        if not self.table.exists():
            value = col("new.valuenum")
            initial_cols = alias_columns(
                value_at_discharge=value, value_final=value, change=lit("unchanged")
            )
            self.table.replace(
                _get_latest_results(on_time_results).select(
                    *_KEYS, "new.charttime", *initial_cols
                )
            )

    def merge(self, late_results: DataFrame) -> None:
        """Upsert late-arriving results. Only readings newer than the stored one apply, so the merge is idempotent."""
        stored_reading = struct("charttime", col("value_final").alias("valuenum"))
        change = when(col("value_at_discharge").isNull(), "inserted").otherwise(
            "updated"
        )
        updates = self.table.with_stored(_get_latest_results(late_results)).where(
            col("new") > stored_reading
        )
        updated_cols = {
            "charttime": col("new.charttime"),
            "value_final": col("new.valuenum"),
            "change": change,
        }
        self.table.upsert(updates.withColumns(updated_cols))

    def read(self) -> DataFrame:
        """Return the stored rows; `change` records whether a late-arriving result inserted or updated each one."""
        return self.table.read()
