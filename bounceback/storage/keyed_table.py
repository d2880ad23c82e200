"""Upserts stored as append-only Parquet folders, for clusters without a table format that supports MERGE."""

import re
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from bounceback.storage import files
from bounceback.storage.clustering import Clustering
from bounceback.storage.scratch import materialize
from bounceback.storage.sizes import prefilter_by_batch_keys
from bounceback.storage.tables import TableSchema, to_ddl, create_literal_df

_BATCH_FOLDER_PATTERN = re.compile(r"(\d{10})-(changes|whole)-\w+")
_BATCH_COLUMNS = {"_batch": "bigint", "_deleted": "boolean"}
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class KeyedTable:
    """A merge-on-read table with one row per non-null key, taken from the latest batch that contains the key.

    Each batch is a numbered Parquet folder, committed once Spark writes its `_SUCCESS` marker, so readers see a
    consistent table even if a writer fails. Files are sorted by the keys, the first of which should be the main
    lookup column. Only one writer may run at a time, and files are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: TableSchema, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.layout = dict(schema)
        self.keys = list(keys)
        self._finished: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, reading its schema and keys from the Parquet metadata."""
        if not (folders := cls(spark, path, {}, [])._folders()):
            raise FileNotFoundError(f"{path} holds no finished batch")
        fields = (
            spark.read.parquet(f"{path}/{folders[-1]}").drop(*_BATCH_COLUMNS).schema
        )
        indexed_keys = sorted(
            (field.metadata["key"], field.name)
            for field in fields
            if "key" in field.metadata
        )
        schema = {field.name: field.dataType.simpleString() for field in fields}
        return cls(spark, path, schema, [name for _, name in indexed_keys])

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        folders = self._folders()
        snapshot_df = self._scan(
            [name for name in folders if _is_snapshot(name)]
        ).select(*self.layout)
        if not (change_folders := [name for name in folders if not _is_snapshot(name)]):
            return snapshot_df
        unchanged_df = snapshot_df.join(
            self._scan(change_folders).select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.select(*self.layout).union(
            self._latest(self._scan(change_folders))
        )

    def matching(self, batch_df: DataFrame, join_keys: Sequence[str] = ()) -> DataFrame:
        """Return a superset of the rows that match a materialized batch on `join_keys` (default: the table's keys).

        Rows that are filtered out are never shuffled.
        """
        return self._latest(
            prefilter_by_batch_keys(
                self._scan(self._folders()), batch_df, join_keys or self.keys
            )
        )

    def with_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Left join the stored columns to incoming rows (null for new keys), to decide what to upsert."""
        incoming_df = materialize(incoming_df, "incoming")
        return incoming_df.join(self.matching(incoming_df), self.keys, "left")

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing `df` as a full snapshot."""
        self._append(df, self._next_number(), "whole", lit(False))

    def upsert(self, df: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert rows by key in a single batch. Rows matching `delete_where` become tombstones that delete their key."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._append(df, self._next_number(), "changes", is_deleted)

    def rewrite(self) -> list[str]:
        """Compact the current rows into one snapshot folder, and return the superseded paths.

        Run this periodically as a separate job. The snapshot reuses the number of the last batch it includes, so the
        writer can keep running concurrently.
        """
        if len(folders := self._folders()) < 2:
            return []
        self._append(
            self._latest(self._scan(folders)),
            _parse_batch_number(folders[-1]),
            "whole",
            lit(False),
        )
        return [f"{self.path}/{name}" for name in folders]

    def _folders(self) -> list[str]:
        """List the committed batch folders in order, starting from the latest full snapshot."""
        folders = []
        for name in reversed(
            list(
                filter(
                    _BATCH_FOLDER_PATTERN.fullmatch,
                    files.list_names(self.spark, self.path),
                )
            )
        ):
            if name in self._finished or files.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                folders.append(name)
                if _is_snapshot(name):
                    break
        self._finished = set(folders)
        return folders[::-1]

    def _next_number(self) -> int:
        return max(map(_parse_batch_number, self._folders()), default=-1) + 1

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = to_ddl(self.layout | _BATCH_COLUMNS)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )

    def _latest(self, batches_df: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*[name for name in batches_df.columns if name not in self.keys]),
            "_batch",
        )
        latest_df = (
            batches_df.groupBy(*self.keys)
            .agg(latest_row.alias("_row"))
            .select(*self.keys, "_row.*")
        )
        return latest_df.where(~col("_deleted")).select(*self.layout)

    def _append(
        self, df: DataFrame, batch_number: int, batch_type: str, is_deleted: Column
    ) -> None:
        key_metadata = {
            key: {"key": position} for position, key in enumerate(self.keys)
        }
        columns = [
            col(name).cast(data_type).alias(name, metadata=key_metadata.get(name, {}))
            for name, data_type in self.layout.items()
        ]
        batch_df = df.select(
            *columns,
            lit(batch_number).cast("long").alias("_batch"),
            is_deleted.alias("_deleted"),
        )
        options = (
            Clustering(tuple(self.keys), (self.keys[0],)).options
            | _SUCCESS_MARKER_OPTIONS
        )
        writer = (
            batch_df.hint("rebalance", *self.keys)
            .sortWithinPartitions(*self.keys)
            .write.options(**options)
        )
        writer.parquet(
            f"{self.path}/{batch_number:010d}-{batch_type}-{uuid.uuid4().hex[:8]}"
        )


def _parse_batch_number(folder: str) -> int:
    return int(_BATCH_FOLDER_PATTERN.fullmatch(folder)[1])


def _is_snapshot(folder: str) -> bool:
    return _BATCH_FOLDER_PATTERN.fullmatch(folder)[2] == "whole"
