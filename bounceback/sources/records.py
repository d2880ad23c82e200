"""A common interface to the source tables, independent of where they are stored."""

from collections.abc import Callable, Iterable
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.tables import to_ddl


def get_parquet_path(folder: str, table: str) -> str:
    """Return the Parquet path of a table in a staging folder."""
    return f"{folder}/{table}.parquet"


class SourceTables:
    """Lazy access to the tables in `schemas.TABLE_SCHEMAS`, by attribute or by key."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        """Load each table from `<folder>/<table>.parquet`, which may be a file or a folder of files."""
        return cls(
            lambda table: spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
                get_parquet_path(folder, table)
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> Self:
        """Load tables from a warehouse schema, optionally qualified by its catalog."""
        return cls(lambda table: spark.table(f"{schema}.{table}"))

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Self:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise AttributeError(f"No source table is called {table}")
        return self[table]

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        return type(self)(
            lambda table: tables[table] if table in tables else self[table]
        )

    def register_views(self, tables: Iterable[str]) -> None:
        """Register tables as temporary views for use in `spark.sql`."""
        for table in tables:
            self[table].createOrReplaceTempView(table)
