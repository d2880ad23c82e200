"""Stage the full CSV export as Parquet, and write small patient samples back to CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from bounceback.functions.clinical import patient_digest
from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.operators.stacking import union_by_name
from bounceback.session import run_concurrently, temporary_settings
from bounceback.sources.export import open_export, write_export
from bounceback.sources.records import SourceTables, get_parquet_path
from bounceback.sources.schemas import CLUSTERINGS, HOSPITAL_TABLES, TABLE_SCHEMAS
from bounceback.storage.sizes import get_max_partition_bytes
from bounceback.storage.tables import save_table

_ALL_COLUMNS = {table: list(TABLE_SCHEMAS[table]) for table in HOSPITAL_TABLES}

# Rows are many times larger in memory than gzipped, so cap each task's input to let it sort without spilling.
_PACKED_BYTES_PER_TASK = 48 * 2**20

_SAMPLE_COUNTS = {
    "n_admissions": "admissions",
    "n_diagnoses": "diagnoses_icd",
    "n_labevents": "labevents",
    "n_prescriptions": "prescriptions",
}


def control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Return row, null and character counts per column for reconciliation with the source system."""
    column_stats = [
        struct(
            *alias_columns(
                table_name=lit(table_name),
                column_name=lit(column),
                n_rows=count("*"),
                n_null=count("*") - count(column),
                n_chars=(
                    zero_if_null(F.sum(length(column)))
                    if dtype == "string"
                    else lit(None).cast("long")
                ),
            )
        )
        for column, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def stage_export(spark: SparkSession, export_dir: str, data_dir: str) -> DataFrame:
    """Load the export into typed Parquet tables, register them as views, and return their `control_totals`.

    Gzip files are not splittable, so one task parses each file and the rows are shuffled to parallelise the casts and
    the write. Tables with enough evenly sized part files skip the shuffle: each task casts and writes what it parses.
    This cost is paid once; the staged tables are splittable and can be read with `SourceTables.from_parquet`. Lab
    results and diagnoses are clustered so that jobs filtering on a few tests or codes can skip unrelated pages.
    """
    export = open_export(spark, export_dir, _ALL_COLUMNS, spread=True)
    writers = {
        table: CLUSTERINGS[table].save if table in CLUSTERINGS else save_table
        for table in HOSPITAL_TABLES
    }
    partition_bytes = min(get_max_partition_bytes(spark), _PACKED_BYTES_PER_TASK)
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(partition_bytes)}
    ):
        run_concurrently(
            spark,
            [
                partial(writers[name], export[name], get_parquet_path(data_dir, name))
                for name in writers
            ],
        )
    staged = SourceTables.from_parquet(spark, data_dir)
    staged.register_views(HOSPITAL_TABLES)
    return union_by_name(
        control_totals(table, staged[table]) for table in HOSPITAL_TABLES
    )


def write_sample_export(
    spark: SparkSession, sources: SourceTables, export_dir: str, n_patients: int = 100
) -> DataFrame:
    """Export all rows for a deterministic sample of patients and return the written row counts per patient.

    The sampled IDs are pushed down as a filter so that scans can skip other patients' files and row groups.
    """
    sample = (
        sources.patients.select("subject_id")
        .orderBy(patient_digest())
        .limit(n_patients)
    )
    is_sampled = col("subject_id").isin(
        [patient.subject_id for patient in sample.collect()]
    )
    write_export(
        spark,
        {
            table: sources[table].where(is_sampled).hint("rebalance")
            for table in HOSPITAL_TABLES
        },
        export_dir,
    )
    exported = open_export(spark, export_dir, _ALL_COLUMNS)
    return (
        union_by_name(
            exported[table].select("subject_id", lit(table).alias("source"))
            for table in HOSPITAL_TABLES
        )
        .groupBy("subject_id")
        .agg(
            *[
                count_if(col("source") == table).alias(name)
                for name, table in _SAMPLE_COUNTS.items()
            ]
        )
    )
