"""Tests for overwrites: a failed job preserves existing output, and a successful one keeps its own file layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, raise_error, when

from bounceback.session import temporary_settings
from bounceback.sources.export import write_csv
from bounceback.storage.tables import save_table


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def read_ids_by_part_file(folder: Path) -> list[list[int]]:
    return [
        pq.read_table(part_file)["id"].to_pylist()
        for part_file in sorted(folder.glob("part-*"))
    ]


@pytest.mark.parametrize("write", [save_table, write_csv])
def test_failed_overwrite_preserves_existing_output(spark, tmp_path, write):
    write(spark.range(5), str(tmp_path))
    original_contents = read_folder_contents(tmp_path)
    failing_col = when(col("id") < 900, col("id")).otherwise(raise_error("a bad row"))
    with pytest.raises(Exception, match="a bad row"):
        write(spark.range(1_000).select(failing_col.alias("id")), str(tmp_path))
    assert read_folder_contents(tmp_path) == original_contents


def test_overwrite_matches_partitioning_and_row_order_of_initial_write(spark, tmp_path):
    df = spark.range(1_000).repartition(5, "id").sortWithinPartitions(desc("id"))
    save_table(df, str(tmp_path))
    initial_ids_by_file = read_ids_by_part_file(tmp_path)
    save_table(df, str(tmp_path))
    assert (
        len(initial_ids_by_file) == 5
        and read_ids_by_part_file(tmp_path) == initial_ids_by_file
    )


def test_overwrite_preserves_sort_order_across_part_files(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        save_table(spark.range(1_000).orderBy(desc("id")), str(tmp_path))
    ids_by_file = read_ids_by_part_file(tmp_path)
    assert len(ids_by_file) > 1 and sum(ids_by_file, []) == list(range(999, -1, -1))


def test_save_table_can_overwrite_its_input_path(spark, tmp_path):
    saved = save_table(spark.range(6), str(tmp_path))
    saved = save_table(saved.where("id > 3"), str(tmp_path))
    assert sorted(saved.collect()) == [(4,), (5,)]
    assert save_table(saved.limit(0), str(tmp_path)).isEmpty()
