"""Column expressions for strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

from bounceback.functions.logic import any_of

# Characters with the Unicode White_Space property: the ASCII subset and the full set.
_ASCII_WHITE_SPACE = "\t\n\v\f\r "
_WHITE_SPACE = _ASCII_WHITE_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Matches a quoted or unquoted CSV field and its trailing comma. Possessive to avoid backtracking on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    # Trimming cost grows with the number of trim characters, so use the shorter list for ASCII strings.
    is_ascii = length(text) == octet_length(text)
    return btrim(text, when(is_ascii, _ASCII_WHITE_SPACE).otherwise(_WHITE_SPACE))


def normalise_name(text: Column | str) -> Column:
    """Trim and lowercase a name."""
    return lower(strip(text))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings. Returns null for null text."""
    return any_of(text.contains(substring) for substring in substrings)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV record into an array of fields, preserving quotes.

    Unlike `from_csv`, this needs no schema and exposes the actual number of fields in a line.
    """
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)


def csv_value(field: Column) -> Column:
    """Unquote a field from `csv_fields`. Returns null for an empty field, whether quoted or not."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
