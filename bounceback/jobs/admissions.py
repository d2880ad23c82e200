"""Ingest delivered admissions files and upsert their corrections and late-arriving stays into the stored table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from bounceback.functions.logic import first_match, alias_columns
from bounceback.operators.stacking import union_by_name
from bounceback.session import run_concurrently
from bounceback.sources.deliveries import (
    STATUS_ACCEPTED,
    get_accepted_stays,
    parse_deliveries,
    get_rejected_lines,
)
from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.tables import to_ddl, save_table

_ADMISSION_SCHEMA = TABLE_SCHEMAS["admissions"]
_STORE_SCHEMA = {
    **_ADMISSION_SCHEMA,
    "change": "string",
    "source_line_id": "bigint",
    "received_at": "timestamp_ntz",
    "exported": f"struct<{to_ddl(_ADMISSION_SCHEMA)}>",
}


def ingest_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to the typed table `accepted` and the rest to `quarantine`; return each line's status."""
    parsed = parse_deliveries(lines)
    accepted, quarantine = run_concurrently(
        lines.sparkSession,
        [
            partial(save_table, get_accepted_stays(parsed), f"{output_dir}/accepted"),
            partial(save_table, get_rejected_lines(parsed), f"{output_dir}/quarantine"),
        ],
    )
    all_lines = union_by_name(
        [accepted.withColumn("status", lit(STATUS_ACCEPTED)), quarantine]
    )
    return all_lines.select("line_id", "file_name", "status", *_ADMISSION_SCHEMA)


class AdmissionsStore:
    """The exported admissions with all deliveries applied.

    Each delivered row stores its line ID, its arrival time and the exported row it replaced. This makes merges
    idempotent and order-independent, and keeps `change` relative to the original export.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STORE_SCHEMA, ["hadm_id"])

    def initialize(self, admissions: DataFrame) -> None:
        """Create the table from the export if it does not already exist."""
        if not self.table.exists():
            null_metadata = {
                name: lit(None)
                for name in ("source_line_id", "received_at", "exported")
            }
            self.table.replace(
                admissions.withColumns({"change": lit("unchanged"), **null_metadata})
            )

    def merge(self, accepted: DataFrame) -> None:
        """Upsert the output of `get_accepted_stays`. Each stay's most recently received line replaces the whole row."""
        stay = struct(*_ADMISSION_SCHEMA)
        latest = accepted.groupBy("hadm_id").agg(
            F.max(struct("received_at", "line_id", stay.alias("stay"))).alias("new")
        )
        is_stored = col("change").isNotNull()
        was_delivered = col("source_line_id").isNotNull()
        exported = when(was_delivered, col("exported")).when(is_stored, stay)
        change = first_match(
            {"inserted": exported.isNull(), "unchanged": exported == col("new.stay")}
        )
        lineage_cols = alias_columns(
            change=change.otherwise("updated"),
            source_line_id=col("new.line_id"),
            exported=exported,
        )
        # Nulls sort first in struct comparisons, so any delivery is newer than an exported or missing row.
        stored_version = struct("received_at", col("source_line_id").alias("line_id"))
        updates = self.table.with_stored(latest).where(
            struct("new.received_at", "new.line_id") > stored_version
        )
        self.table.upsert(
            updates.select("new.stay.*", "new.received_at", *lineage_cols)
        )

    def read(self) -> DataFrame:
        """Return every stay with its `change` relative to the export and the `source_line_id` it came from."""
        return self.table.read().drop("received_at", "exported")
