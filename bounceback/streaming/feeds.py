"""Streaming source readers and jobs that write micro-batches to keyed tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from bounceback.session import temporary_settings
from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import materialize, scratch_scope
from bounceback.storage.tables import to_ddl

# Exact results require unbounded state, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    table_name: str,
    source_dir: str,
    max_files_per_batch: int = 1000,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the source table's schema.

    `max_files_per_batch` spreads a backlog over several micro-batches to avoid one oversized batch.
    """
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(source_dir)


def materialize_lookup_table(df: DataFrame, key: str) -> DataFrame:
    """Materialize a static table sorted by `key`, so `prefilter_by_batch_keys` reads only the pages a batch needs."""
    return materialize(df.orderBy(key, xxhash64(*df.columns)), f"by-{key}")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, ahead of a streaming `dropDuplicates`.

    Streaming `dropDuplicates` has no partial aggregation before its shuffle, so every copy of a heavily
    duplicated row would otherwise go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its target table, and the function that writes each micro-batch."""

    stream: DataFrame
    table: KeyedTable
    apply_batch: Callable[[DataFrame], object]

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval`, such as `5 minutes`; without one, process available data and stop.

        `partitions` overrides the session's shuffle partition count, which is sized for full tables rather than
        micro-batches. It cannot change after the first run. The checkpoint is stored inside the table's directory
        so the two stay in sync.
        """
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.table.path}/_progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with temporary_settings(
            self.stream.sparkSession, _ROCKSDB_STATE_SETTINGS | shuffle_settings
        ):
            return writer.start()

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all new data since the last run and return the target table."""
        self.start(partitions=partitions).awaitTermination()
        return self.table.read()

    def _run_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(self.table.spark):
            self.apply_batch(batch_df)
