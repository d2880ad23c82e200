"""Schema and value profiling of delivered CSV files before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from bounceback.functions.logic import first_match, alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.functions.text import csv_value
from bounceback.sources.deliveries import (
    parse_file_headers,
    split_records,
    try_cast_strict,
)
from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.scratch import materialize_if_large

_EXPECTED_COLUMNS = list(TABLE_SCHEMAS["admissions"])


def _classify_header_columns(headers: DataFrame) -> DataFrame:
    """Assign a `role` to each header column, and add a row with a null position for each missing expected column."""

    def describe_column(name: Column, index: Column) -> Column:
        role = first_match(
            {
                "unnamed": name.isNull(),
                "repeated": array_position("names", name) <= index,
                "bound": name.isin(_EXPECTED_COLUMNS),
            }
        ).otherwise("extra")
        return struct(
            *alias_columns(
                position=index + 1, column_name=coalesce(name, lit("")), role=role
            )
        )

    def mark_missing(name: Column) -> Column:
        return struct(
            *alias_columns(
                position=lit(None).cast("int"), column_name=name, role=lit("missing")
            )
        )

    missing = array_except(lit(_EXPECTED_COLUMNS), "names")
    return headers.select(
        "file_name",
        inline(
            concat(
                transform("names", describe_column), transform(missing, mark_missing)
            )
        ),
    )


def _value_counts(records: DataFrame) -> DataFrame:
    """Count non-empty values, valid ids and valid timestamps per file and position, skipping wrong-width lines."""
    valid_fields = when(size("fields") == col("width"), col("fields"))
    value = col("value")
    return (
        records.select("file_name", posexplode(valid_fields))
        .select(
            "file_name",
            *alias_columns(position=col("pos") + 1, value=csv_value(col("col")))
        )
        .groupBy("file_name", "position")
        .agg(
            *alias_columns(
                n_values=count(value),
                n_ids=count(try_cast_strict(value, "bigint")),
                n_times=count(try_cast_strict(value, "timestamp_ntz")),
            )
        )
    )


def delivery_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file and column, to detect schema drift before the loader rejects lines.

    `role` is `missing`, `unnamed`, `repeated`, `bound` (matches an admissions column) or `extra`. `detected_type` is
    the type that more than half of the values parse as under the loader's rules, and `n_misfits` counts the rest.
    Lines whose field count differs from the header's are not profiled.
    """
    headers = materialize_if_large(parse_file_headers(lines), "headers")
    counts = _value_counts(
        split_records(
            lines.drop("received_at"), headers.select("file_name", "header_id", "width")
        )
    )
    n_values = col("n_values")
    n_parsed = greatest("n_ids", "n_times")
    dtype = first_match(
        {
            "bigint": 2 * col("n_ids") > n_values,
            "timestamp": 2 * col("n_times") > n_values,
            "string": n_values > 0,
        }
    )
    n_invalid = when(2 * n_parsed > n_values, n_values - n_parsed)
    profile = alias_columns(
        n_values=zero_if_null(n_values),
        detected_type=dtype,
        n_misfits=zero_if_null(n_invalid),
    )
    return (
        _classify_header_columns(headers)
        .join(counts, ["file_name", "position"], "left")
        .select("file_name", "position", "column_name", "role", *profile)
    )
