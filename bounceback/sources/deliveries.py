"""Parse incremental admissions deliveries: raw CSV lines from files with varying column layouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from bounceback.functions.logic import any_of, first_match, alias_columns
from bounceback.functions.text import csv_fields, csv_value
from bounceback.operators.skew import join_skewed, spread
from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.scratch import materialize, materialize_if_large

STATUS_ACCEPTED = "ok"
REQUIRED_FIELDS = ("hadm_id", "subject_id", "admittime")

_ADMISSIONS_SCHEMA = TABLE_SCHEMAS["admissions"]
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
# A cast alone would also accept padding, a plus sign, a date without a time, or a time zone.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line ID, column names, column count and zero-based admissions column positions."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min(struct("line_id", "line_text")).alias("line")
    )
    headers_df = first_lines_df.select(
        "file_name",
        *alias_columns(
            header_id=col("line.line_id"),
            names=transform(csv_fields("line.line_text"), csv_value),
        ),
    )
    positions = transform(
        lit(list(_ADMISSIONS_SCHEMA)),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    return headers_df.select(
        "file_name",
        "header_id",
        "names",
        *alias_columns(width=size("names"), positions=positions),
    )


def split_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join non-header lines to their file's `parse_file_headers` row and split them into raw `fields`."""
    return (
        spread(join_skewed(lines_df, headers_df, ["file_name"]), "line_id")
        .where(col("line_id") != col("header_id"))
        .withColumn("fields", csv_fields("line_text"))
    )


def _get_raw_field(name: str) -> Column:
    return col("texts")[list(_ADMISSIONS_SCHEMA).index(name)]


def try_cast_strict(raw_col: Column, data_type: str) -> Column:
    """Cast a string column to `data_type`, returning null unless the value matches that type's exact format."""
    return (
        raw_col
        if data_type == "string"
        else when(raw_col.rlike(_TYPE_PATTERNS[data_type]), raw_col.try_cast(data_type))
    )


def parse_deliveries(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines, adding a validation `status` and, for accepted lines, the typed admissions columns.

    Invalid lines are rejected as `bad_shape`, `bad_value` or `missing_key` without failing the job. The result is
    materialized because Spark would otherwise repeat the parsing inside each filter on the status.
    """
    status = first_match(
        {
            "bad_shape": size("fields") != col("width"),
            "bad_value": any_of(
                _get_raw_field(name).isNotNull() & col(name).isNull()
                for name in _ADMISSIONS_SCHEMA
            ),
            "missing_key": any_of(col(name).isNull() for name in REQUIRED_FIELDS),
        }
    ).otherwise(STATUS_ACCEPTED)
    parsed_df = (
        split_records(
            lines_df,
            materialize_if_large(parse_file_headers(lines_df).drop("names"), "headers"),
        )
        .withColumn(
            "texts",
            transform("positions", lambda position: csv_value(get("fields", position))),
        )
        .withColumns(
            {
                name: try_cast_strict(_get_raw_field(name), data_type)
                for name, data_type in _ADMISSIONS_SCHEMA.items()
            }
        )
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            *[
                when(is_accepted(), col(name)).alias(name)
                for name in _ADMISSIONS_SCHEMA
            ],
        )
    )
    return materialize(parsed_df, "deliveries")


def is_accepted() -> Column:
    """Return a predicate that is true for parsed lines that passed validation."""
    return col("status") == STATUS_ACCEPTED


def get_accepted_stays(parsed_df: DataFrame) -> DataFrame:
    """Return accepted lines as typed admissions, with their line ID, source file and arrival time."""
    return parsed_df.where(is_accepted()).drop("line_text", "status")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and rejection reason."""
    return parsed_df.where(~is_accepted()).drop(*_ADMISSIONS_SCHEMA)
