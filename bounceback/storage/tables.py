"""Helpers for writing tables and creating small DataFrames of parameters or metrics."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bounceback.storage import files
from bounceback.storage.scratch import materialize_in_order, scratch_scope

# Maps column names to Spark SQL types.
TableSchema = Mapping[str, str]


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if overwriting the path would delete anything other than previous Spark output."""
    if files.is_file(spark, path):
        raise FileExistsError(
            f"{path} is a file, and so no earlier output: those are folders"
        )
    unexpected_names = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("part-", "_", "."))
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is no part of an earlier output"
        )


def overwrite_safely(
    table: DataFrame, path: str, file_format: str, options: Mapping[str, object]
) -> None:
    """Write a table, creating folders as needed. Existing output is overwritten only after all new rows are staged.

    Bad input or a failure during staging leaves the output intact, and a table may be derived from the output it
    replaces. The output is unavailable only while staged rows are copied; use `storage.releases` for an atomic swap.
    """
    spark = table.sparkSession
    ensure_replaceable(spark, path)
    with scratch_scope(spark):
        output_df = (
            materialize_in_order(table, "replacement")
            if files.list_names(spark, path)
            else table
        )
        output_df.write.mode("overwrite").format(file_format).options(**options).save(
            path
        )


def save_table(
    table: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a table as Parquet using `overwrite_safely`, and return the saved rows."""
    overwrite_safely(table, path, "parquet", options or {})
    return table.sparkSession.read.schema(table.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
