"""Read raw CSV headers, before Spark renames empty and duplicate columns."""

import csv
import io
import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from bounceback.storage import files

_INITIAL_READ_BYTES = 4_096
# Prevent an unclosed quote in the first data row from loading the whole file onto the driver.
_MAX_ROW_BYTES = 1_000_000
# Match any blank lines, then quoted or unquoted fields up to a line ending or the end of the text.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++[^,\r\n]*+|(?!")[^,\r\n]*+)'
_ROW_PATTERN = re.compile(
    rf"[\r\n]*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(\r\n|\n|\r|\Z)"
)


class Header(NamedTuple):
    """A file's column names (none if it is empty), header line ending, and whether its first rows mix line endings."""

    names: tuple[str, ...]
    line_end: str
    mixes_line_ends: bool = False


def _match_complete_rows(text: str, is_whole_file: bool) -> list[re.Match]:
    """Match the rows in a file prefix, excluding a final row that may be truncated."""
    rows, position = [], 0
    while (
        position < len(text)
        and (row := _ROW_PATTERN.match(text, position))
        and (is_whole_file or row.end() < len(text))
    ):
        rows.append(row)
        position = row.end()
    return rows


def read_header(spark: SparkSession, path: str) -> Header:
    """Return the header of a plain or compressed file, reading little more than its first two rows."""
    read_size = _INITIAL_READ_BYTES
    while True:
        prefix = files.read_first_bytes(spark, path, read_size)
        rows = _match_complete_rows(
            prefix.decode("utf-8-sig", errors="replace"),
            is_whole_file=len(prefix) < read_size,
        )
        if (
            len(prefix) < read_size
            or len(rows) > 1
            or (rows and read_size > _MAX_ROW_BYTES)
        ):
            break
        read_size *= 4
    header_text, line_end = rows[0].groups() if rows else ("", "")
    names = tuple(next(csv.reader(io.StringIO(header_text, newline="")), ()))
    return Header(
        names, line_end or "\n", any(row[2] not in ("", line_end) for row in rows)
    )
