"""Publish tables atomically, so that readers never see a missing or partially written table."""

import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Writes a DataFrame to catalog tables prefixed with the given name, and returns their names, the given one first.
Writer = Callable[[DataFrame, str], Sequence[str]]
# Validates the new rows against the published rows, if any. Returns an error message, or None if they pass.
Check = Callable[[DataFrame, DataFrame | None], str | None]

_RELEASE_SUFFIX_PATTERN = r"__(\d{8}_\d{12})"
_NOTE_PROPERTY = "bounceback.note"


class ReleaseError(ValueError):
    """Raised when a release fails validation or does not exist, or a name cannot be used for publishing."""


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a catalog schema if it does not exist, at `location` or by default in the warehouse folder."""
    location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_normalize_identifier(schema)} {location_clause}"
    )


def write_plain(table: DataFrame, name: str) -> list[str]:
    """Write a single Parquet catalog table. This is the default `Writer`."""
    table.write.format("parquet").saveAsTable(name)
    return [name]


class Publication:
    """A catalog view that points to one of its releases, each stored as a table named `<name>__<release>`.

    Publishing follows write-audit-publish: write a new release, validate it, then repoint the view in a single
    catalog operation. A failed run leaves the view unchanged, and in-flight queries finish on the release they
    started with. All state is stored in the catalog. Earlier releases are retained until their owner drops them.
    """

    def __init__(self, spark: SparkSession, name: str):
        schema, _, self._table = _normalize_identifier(name).rpartition(".")
        self.spark = spark
        self._schema = schema or spark.catalog.currentDatabase()
        self.name = f"{self._schema}.{self._table}"

    def releases(self) -> list[str]:
        """List all releases, oldest first. Each is identified by its UTC start timestamp."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {self._schema} LIKE '{self._table}__*'"
        ).collect()
        return sorted(
            match[1]
            for row in tables
            if (
                match := re.fullmatch(
                    self._table + _RELEASE_SUFFIX_PATTERN, row.tableName
                )
            )
        )

    def current(self) -> str | None:
        """Return the release that the view points to, or None if nothing has been published."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        view_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}").collect()[0][0]
        if not (match := re.search(self._table + _RELEASE_SUFFIX_PATTERN, view_ddl)):
            raise ReleaseError(f"{self.name} exists, and is no view of a release")
        return match[1]

    def table_name(self, release: str | None = None) -> str:
        """Return the name of a release's primary table, defaulting to the current release."""
        if not (release := release or self.current()):
            raise ReleaseError(f"{self.name} has not been published")
        return f"{self.name}__{release}"

    def read(self) -> DataFrame:
        """Return the published rows. Later releases do not affect the returned DataFrame."""
        return self.spark.table(self.name)

    def note(self) -> str | None:
        """Return the note attached to the current release, if any, such as the inputs it was built from."""
        if not (release := self.current()):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.table_name(release)}").collect()
        ).get(_NOTE_PROPERTY)

    def publish(
        self,
        table: DataFrame,
        writer: Writer = write_plain,
        check: Check | None = None,
        note: str = "",
    ) -> DataFrame:
        """Publish `table` as the current release and return the saved rows. It may be derived from this view."""
        published_df = self.read() if self.current() else None
        table_names = writer(
            table, self.table_name(datetime.now(UTC).strftime("%Y%m%d_%H%M%S%f"))
        )
        if check and (
            validation_error := check(
                self.spark.sql(_build_union_sql(table_names)), published_df
            )
        ):
            for name in table_names:
                self.spark.sql(f"DROP TABLE {name}")
            raise ReleaseError(f"{self.name} was left as it was: {validation_error}")
        if note:
            self.spark.sql(
                f"ALTER TABLE {table_names[0]} SET TBLPROPERTIES ('{_NOTE_PROPERTY}' = {_quote_sql_string(note)})"
            )
        return self._show(table_names)

    def restore(self, release: str) -> DataFrame:
        """Point the view to an existing release and return its rows."""
        if release not in self.releases():
            raise ReleaseError(f"{self.name} has no release {release}")
        tables = self.spark.sql(
            f"SHOW TABLES IN {self._schema} LIKE '{self._table}__{release}*'"
        ).collect()
        return self._show(sorted(f"{self._schema}.{row.tableName}" for row in tables))

    def _show(self, table_names: Sequence[str]) -> DataFrame:
        # CREATE OR REPLACE is not atomic: it drops the view before recreating it.
        command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.name} AS {_build_union_sql(table_names)}")
        return self.read()


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"(\w+\.){0,2}\w+", name):
        raise ReleaseError(f"{name!r} is no plain name of a table or schema")
    return name.lower()


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _build_union_sql(table_names: Sequence[str]) -> str:
    return " UNION ALL ".join(f"SELECT * FROM {name}" for name in table_names)
