"""Shared test helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bounceback.operators.bloom import BLOOM_FILTER_BYTES
from bounceback.operators.skew import HOT_KEY_ROWS
from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.tables import to_ddl, create_literal_df

EPOCH = datetime(2150, 1, 1)

# Force small tables through the large-table code paths: disable broadcast joins, lower the hot key threshold, and
# undersize Bloom filters so that they produce many false positives.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS: "3",
    BLOOM_FILTER_BYTES: "160",
}


def day(days: float) -> datetime:
    """Return the timestamp the given number of days after EPOCH."""
    return EPOCH + timedelta(days=days)


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a source table DataFrame from partial rows, filling omitted columns with null."""
    schema = TABLE_SCHEMAS[table_name]
    return create_literal_df(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each row's unique key to its column value, or to a tuple of values for multiple columns."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _iter_operators(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_operators(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _iter_operators(plan.plan())
    else:
        yield plan
        for index in range(plan.children().size()):
            yield from _iter_operators(plan.children().apply(index))


def _collect_operator_metric(
    df: DataFrame, operator_prefix: str, metric: str
) -> list[int]:
    df = df.select("*")
    df.toArrow()
    operators = _iter_operators(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in operators
        if node.simpleString(9).startswith(operator_prefix)
    ]


def count_shuffled_rows(df: DataFrame, key: str = "") -> list[int]:
    """Execute the DataFrame and return the rows written by each shuffle, optionally filtered by partitioning key."""
    return _collect_operator_metric(
        df,
        f"Exchange hashpartitioning({key}" if key else "Exchange",
        "shuffleRecordsWritten",
    )


def count_scanned_rows(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows read by each Parquet scan."""
    return _collect_operator_metric(df, "FileScan parquet", "numOutputRows")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a directory of Parquet source tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
                )
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder otherwise distinct rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
):
    """Assert that column names, types and rows are equal, ignoring row order."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in t.to_pylist()), key=_sort_key)
        for t in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = all(
            _values_match(left, right, tolerance)
            for left, right in zip(row, expected_row, strict=True)
        )
        assert rows_match, f"{row} != {expected_row}"
