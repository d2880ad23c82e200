"""Expressions that combine or reshape several columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column by its keyword, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *remaining_cases = cases.items()
    return reduce(
        lambda acc, case: acc.when(case[1], case[0]),
        remaining_cases,
        when(condition, name),
    )


def all_matches(cases: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in the order given."""
    return array_compact(
        array(*[when(condition, name) for name, condition in cases.items()])
    )


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that explodes each input row into one row per mapping of names to values."""
    return inline(array(*[struct(*alias_columns(**row)) for row in rows]))
