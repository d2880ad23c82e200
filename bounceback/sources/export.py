"""Read and write the hospital export: one gzip CSV file with a header per table, or a folder of such part files.

Embedded quotes are doubled, null is an empty field and an empty string is a quoted empty field.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    raise_error,
    when,
)

from bounceback.operators.skew import get_target_parallelism
from bounceback.operators.stacking import union_by_name
from bounceback.session import run_concurrently
from bounceback.sources.headers import Header, read_header
from bounceback.sources.records import SourceTables
from bounceback.sources.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS
from bounceback.storage import files
from bounceback.storage.sizes import is_small
from bounceback.storage.tables import to_ddl, overwrite_safely

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would be dropped when it precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    # By default a quoted empty field is also null. A sentinel of noncharacters limits null to unquoted empty fields.
    "nullValue": "\uffff\ufffenull\ufffe\uffff",
}

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    # Gzip is not splittable, so cap the part size to bound the work of the task that reads it.
    "maxRecordsPerFile": 500_000,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExportError(ValueError):
    """Raised when an export has a missing table or column, a duplicate column, or mixed line endings in a file."""


def get_export_path(export_dir: str, table: str) -> str:
    """Return the path of a table in an export folder."""
    return f"{export_dir}/{table}.csv.gz"


def _cast_field(table: str, name: str) -> Column:
    """Cast a column to its declared type. An invalid value fails the job regardless of ANSI mode."""
    raw_col = col(name)
    data_type = TABLE_SCHEMAS[table][name]
    if data_type == "string":
        return raw_col
    cast_error = raise_error(f"{table}.{name} holds a value that is no {data_type}")
    return when(raw_col != "", coalesce(raw_col.try_cast(data_type), cast_error)).alias(
        name
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[Header, list[str]]:
    """Return the glob-escaped paths of the files at `path`, grouped by header. Empty files are skipped."""
    file_paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    paths_by_header = defaultdict(list)
    headers = run_concurrently(
        spark, [partial(read_header, spark, file_path) for file_path in file_paths]
    )
    for file_path, header in zip(file_paths, headers, strict=True):
        if header.mixes_line_ends:
            raise ExportError(
                f"{file_path} ends its header with {header.line_end!r} and some of its rows differently"
            )
        if header.names:
            paths_by_header[header].append(
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path)
            )
    return paths_by_header


def _read_fields(
    spark: SparkSession, file_paths: list[str], header: Header, table: str
) -> DataFrame:
    """Read the declared columns as strings from files that share a header."""
    names = [
        name if name in TABLE_SCHEMAS[table] else f"_extra{position}"
        for position, name in enumerate(header.names)
    ]
    reader = spark.read.schema(to_ddl(dict.fromkeys(names, "string"))).options(
        **_READ_OPTIONS, lineSep=header.line_end
    )
    return reader.csv(file_paths).select(
        *[name for name in names if name in TABLE_SCHEMAS[table]]
    )


def _needs_repartition(df: DataFrame) -> bool:
    """Return whether the input is a single file, or its largest file exceeds twice the average bytes per core."""
    spark = df.sparkSession
    sizes = run_concurrently(
        spark,
        [partial(files.total_bytes, spark, unquote(uri)) for uri in df.inputFiles()],
    )
    return len(sizes) == 1 or max(
        sizes
    ) * spark.sparkContext.defaultParallelism > 2 * sum(sizes)


def read_csv(
    spark: SparkSession,
    path: str,
    table: str,
    required: Collection[str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read a table's declared columns by header name, ignoring any others. Column layout may vary by part file.

    Fails if a part file lacks a `required` column (by default, every non-optional column). Each file is parsed by one
    task. With `spread`, a large table is repartitioned before casting, unless its files already provide enough
    parallelism.
    """
    required = required or [
        name
        for name in TABLE_SCHEMAS[table]
        if name not in OPTIONAL_COLUMNS.get(table, ())
    ]
    if not files.exists(spark, path):
        raise ExportError(f"Table {table} is missing: nothing at {path}")
    paths_by_header = _group_files_by_header(spark, path)
    for names in [header.names for header in paths_by_header] or [()]:
        if missing := [name for name in required if name not in names]:
            raise ExportError(
                f"Table {table} at {path} lacks the columns {', '.join(missing)}"
            )
        if duplicates := [
            name for name in TABLE_SCHEMAS[table] if names.count(name) > 1
        ]:
            raise ExportError(
                f"Table {table} at {path} has more than one column {', '.join(duplicates)}"
            )
    raw_df = union_by_name(
        _read_fields(spark, file_paths, header, table)
        for header, file_paths in paths_by_header.items()
    )
    if spread and not is_small(raw_df) and _needs_repartition(raw_df):
        # A row's position in its file is deterministic across retries and, unlike round robin, needs no sort.
        raw_df = raw_df.repartition(
            get_target_parallelism(raw_df), monotonically_increasing_id()
        )
    return raw_df.select(
        *[
            _cast_field(table, name)
            for name in TABLE_SCHEMAS[table]
            if name in raw_df.columns
        ]
    )


def open_csv_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    required: Mapping[str, Collection[str]],
    spread: bool = False,
) -> SourceTables:
    """Open each table at its path, validating all headers before any data is processed."""
    read_tasks = [
        partial(read_csv, spark, path, table, required.get(table), spread)
        for table, path in paths.items()
    ]
    return SourceTables.from_frames(
        **dict(zip(paths, run_concurrently(spark, read_tasks), strict=True))
    )


def open_export(
    spark: SparkSession,
    export_dir: str,
    required: Mapping[str, Collection[str]],
    spread: bool = False,
) -> SourceTables:
    """Open the export tables listed in `required`, which maps table names to their required columns."""
    return open_csv_tables(
        spark,
        {table: get_export_path(export_dir, table) for table in required},
        required,
        spread,
    )


def write_csv(table: DataFrame, path: str) -> None:
    """Write gzip CSV part files that round-trip through `read_csv`, overwriting previous output."""
    string_df = table.select(*[col(name).cast("string") for name in table.columns])
    overwrite_safely(string_df, path, "csv", _WRITE_OPTIONS)


def write_export(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> None:
    """Write tables in the layout that `open_export` reads."""
    run_concurrently(
        spark,
        [
            partial(write_csv, tables[name], get_export_path(export_dir, name))
            for name in tables
        ],
    )
