"""Cluster Parquet files so that selective filters benefit from data skipping."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from bounceback.storage.tables import save_table

# Readers skip pages using min/max statistics, and row groups using Bloom filters.
_ROWS_PER_PAGE = 1_000
_BYTES_PER_ROW_GROUP = 32 * 2**20


@dataclass(frozen=True)
class Clustering:
    """A file layout sorted by `order`, with Bloom filters on the `lookups` ID columns that the sort leaves unclustered.

    Rows are sorted only within partitions. That already yields long runs of every frequent value, so clustering
    needs no shuffle, and writes and reads of a skewed value stay balanced across tasks.
    Parquet omits a Bloom filter when the column's dictionary already provides an exact membership test.
    """

    order: tuple[str, ...]
    lookups: tuple[str, ...] = ()

    @property
    def options(self) -> dict[str, str]:
        """The Parquet writer options for this layout."""
        return {
            "parquet.page.row.count.limit": str(_ROWS_PER_PAGE),
            "parquet.block.size": str(_BYTES_PER_ROW_GROUP),
            "parquet.bloom.filter.adaptive.enabled": "true",
            **{
                f"parquet.bloom.filter.enabled#{column}": "true"
                for column in self.lookups
            },
        }

    def save(self, df: DataFrame, path: str) -> DataFrame:
        """Write a DataFrame in this layout using `save_table`, and return the saved rows."""
        return save_table(df.sortWithinPartitions(*self.order), path, self.options)
