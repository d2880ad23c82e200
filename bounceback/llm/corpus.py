"""Column expressions and DataFrame helpers shared by the corpus operators."""

import pickle
import zlib
from collections.abc import Mapping
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from bounceback.operators.bloom import split_by_keys
from bounceback.session import temporary_settings
from bounceback.storage.scratch import materialize
from bounceback.storage.sizes import is_small

Value = TypeVar("Value")

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class CompressedBroadcast(Generic[Value]):
    """A compressed broadcast variable that executors can deserialise without having this package installed."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": zlib.compress(cloudpickle.dumps(value), 1)}
        )

    @property
    def value(self) -> Value:
        """The broadcast value, deserialised once per Python worker and cached across tasks."""
        payload = self._broadcast.value
        if "packed" in payload:
            payload["value"] = pickle.loads(zlib.decompress(payload.pop("packed")))
        return payload["value"]

    def release(self) -> None:
        """Destroy the broadcast. Call this only when no DataFrame still to be evaluated depends on it."""
        self._broadcast.destroy()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, for operators that decode characters."""
    return make_valid_utf8(text_or_empty())


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def document_join_keys(docs: DataFrame) -> Mapping[str, Column]:
    """Return two non-null join keys that distinguish documents even when ids are null or duplicated.

    Rows that match on both keys have the same text, so any result derived from the text applies to all of them.
    """
    return {
        unique_column_name(docs, "id"): coalesce(col("doc_id").cast("long"), lit(0)),
        unique_column_name(docs, "checksum"): xxhash64(
            col("doc_id").isNull(), text_or_empty()
        ),
    }


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(
        *(df["`" + name.replace("`", "``") + "`"] for name in hashable_cols)
    )


def first_per_group(df: DataFrame, keys: list[str], *order_by: Column) -> DataFrame:
    """Return the first row of each group according to `order_by`, breaking ties by row hash.

    Spark reduces each group to one row per task before the shuffle, so this is safe for groups of any size.
    """
    rank_col = unique_column_name(df, "rank")
    tiebreaker = row_hash(df)
    ranked = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by, tiebreaker)),
    )
    return ranked.where(col(rank_col) == 1).drop(rank_col)


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """Call `materialize` with stronger compression and immediate cleanup of upstream shuffle files."""
    with temporary_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df, label)


def drop_duplicates_by_key(
    df: DataFrame, duplicates: DataFrame, keys: list[str]
) -> DataFrame:
    """Drop rows whose `keys` appear in `duplicates`, keeping one row for each key marked `tied`.

    A key is tied if the row to retain has that same key. Keys must be non-null, and every repeated key must appear in
    `duplicates`. Rows ruled out by the duplicate keys, or by a Bloom filter of them, are not shuffled.
    """
    duplicates = checkpoint_table(duplicates.select(*keys, "tied").distinct(), "losers")
    candidates, unmatched = split_by_keys(df, duplicates, keys)
    if is_small(duplicates):
        deduplicated = first_per_group(
            candidates.join(broadcast(duplicates.where("tied")), keys, "left_semi"),
            keys,
        )
    else:
        deduplicated = first_per_group(candidates, keys).join(
            duplicates.where("NOT tied"), keys, "left_anti"
        )
    return unmatched.unionByName(deduplicated)
