"""Intermediate tables, kept under `spark.checkpoint.dir` where the loss of an executor cannot reach them."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from bounceback.storage import files
from bounceback.storage.sizes import is_small

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


@cache
def _create_local_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="bounceback-")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _create_local_folder()


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder, grouped by application ID."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{_get_shared_folder(spark)}/bounceback-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(
    spark: SparkSession, purpose: str, write_fn: Callable[[str], object]
) -> str:
    """Populate a new scratch folder using `write_fn` and return its path.

    The folder is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    folder = generate_scratch_path(spark, purpose)
    write_fn(folder)
    if (created_folders := _scoped_folders.get()) is None:
        fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    else:
        created_folders.append(folder)
    return folder


def materialize(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to Parquet and read it back, computing it once for reuse and truncating its lineage.

    Unlike a cache, the copy survives executor loss. Unlike `checkpoint`, it supports columnar compression, column
    pruning and predicate pushdown, and gives the optimizer an accurate size. See `create_scratch_folder` for cleanup.
    """
    spark = table.sparkSession
    folder = create_scratch_folder(
        spark, purpose, table.write.mode("errorifexists").parquet
    )
    return spark.read.schema(table.schema).parquet(folder)


def materialize_if_large(table: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table unless it is small enough that recomputing it is cheaper."""
    return table if is_small(table) else materialize(table, purpose)


def materialize_in_order(table: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table, restoring its original partitioning and row order with one shuffle."""
    row_id_col = "_place".ljust(max(map(len, table.columns)) + 1, "_")
    materialized_df = materialize(
        table.withColumn(row_id_col, monotonically_increasing_id()), purpose
    )
    partition_id = shiftright(row_id_col, _ROW_BITS).cast("int")
    max_partition_id = materialized_df.agg(F.max(partition_id)).first()[0] or 0
    return (
        materialized_df.repartitionById(max_partition_id + 1, partition_id)
        .sortWithinPartitions(row_id_col)
        .drop(row_id_col)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within the block on exit, so that streaming jobs do not accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
