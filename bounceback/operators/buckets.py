"""Bucketed catalog tables, shuffled once on write so that joins and aggregations on the bucket key need no shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, xxhash64

from bounceback.operators.skew import find_hot_keys
from bounceback.storage.clustering import Clustering


def overflow_table_name(table_name: str) -> str:
    """Return the name of the table holding the rows that `Bucketing.write_split` excludes from a bucketed table."""
    return f"{table_name}_overflow"


def get_bucket_count(spark: SparkSession, table_name: str) -> int:
    """Return the number of buckets in a bucketed catalog table."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
    }
    return int(details["Num Buckets"])


@dataclass(frozen=True)
class Bucketing:
    """A bucketing spec: `n_buckets` hash buckets on `key`, each sorted by `clustering` if set, or else by the key."""

    key: str
    n_buckets: int
    clustering: Clustering | None = None

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each task holds one bucket and writes one file."""
        return df.repartition(self.n_buckets, self.key)

    def write(
        self, df: DataFrame, table_name: str, extra: DataFrame | None = None
    ) -> list[str]:
        """Save rows already partitioned by bucket, then append a few `extra` rows, which may have any partitioning."""
        self._bucketed(df).saveAsTable(table_name)
        if extra is not None:
            self._bucketed(extra).mode("append").saveAsTable(table_name)
        return [table_name]

    def write_split(self, df: DataFrame, table_name: str) -> list[str]:
        """Save any DataFrame as a bucketed table and an overflow table. All rows of a key go to the same table.

        One task reads a whole bucket, so null keys and hot keys larger than an average bucket go to the overflow
        table. Those rows are written without a shuffle, to splittable files.
        """
        hot_keys = find_hot_keys(df, [self.key], self.n_buckets)
        is_overflow = col(self.key).isNull() | xxhash64(self.key).isin(list(hot_keys))
        overflow = df.where(is_overflow).sortWithinPartitions(*self._order())
        self._writer(overflow).saveAsTable(overflow_table_name(table_name))
        return [
            *self.write(self.deal(df.where(~is_overflow)), table_name),
            overflow_table_name(table_name),
        ]

    def _order(self) -> tuple[str, ...]:
        return self.clustering.order if self.clustering else (self.key,)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").options(
            **(self.clustering.options if self.clustering else {})
        )

    def _bucketed(self, df: DataFrame) -> DataFrameWriter:
        return (
            self._writer(df).bucketBy(self.n_buckets, self.key).sortBy(*self._order())
        )
