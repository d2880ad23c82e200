"""Tests that clustering preserves table contents and improves data skipping."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col, input_file_name, percentile_approx

from bounceback.jobs.staging import stage_export
from bounceback.plans.cohort import qualifying_stays
from bounceback.plans.labs import stay_results
from bounceback.session import temporary_settings
from bounceback.sources.export import write_export
from bounceback.sources.records import SourceTables
from bounceback.sources.schemas import HOSPITAL_TABLES
from tests.support import assert_same_rows, count_scanned_rows
from tests.worked import GLUCOSE


@pytest.fixture(scope="module")
def given(spark, larger_data_dir):
    return SourceTables.from_parquet(spark, larger_data_dir)


@pytest.fixture(scope="module")
def staged_dir(spark, given, tmp_path_factory):
    export_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("export", "staged")
    )
    write_export(
        spark,
        {name: given[name].repartition(8, given[name][0]) for name in HOSPITAL_TABLES},
        export_dir,
    )
    stage_export(spark, export_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def staged(spark, staged_dir):
    return SourceTables.from_parquet(spark, staged_dir)


@pytest.mark.parametrize(
    ("table", "select"),
    [("labevents", stay_results), ("diagnoses_icd", qualifying_stays)],
)
def test_common_filters_scan_fewer_rows_with_same_results(given, staged, table, select):
    assert_same_rows(select(staged[table]), select(given[table]))
    (scanned_before,), (scanned_after,) = count_scanned_rows(
        select(given[table])
    ), count_scanned_rows(select(staged[table]))
    assert scanned_after < scanned_before / 3


def test_most_frequent_item_is_distributed_across_all_write_tasks(staged):
    counts = (
        staged.labevents.where(col("itemid") == GLUCOSE)
        .groupBy(input_file_name())
        .count()
        .collect()
    )
    assert len(counts) == 8
    assert max(n for _, n in counts) < 0.2 * sum(n for _, n in counts)


def test_parquet_bloom_filters_skip_files_on_point_lookup(
    spark, given, staged, staged_dir
):
    file_glob = Path(staged_dir) / "labevents.parquet" / "*.parquet"
    bloom_columns_sql = f"SELECT path_in_schema FROM parquet_metadata('{file_glob}') WHERE bloom_filter_offset IS NOT NULL"
    assert duckdb.sql(bloom_columns_sql).fetchall().count(("labevent_id",)) == 8

    predicate = (
        col("labevent_id")
        == given.labevents.agg(percentile_approx("labevent_id", 0.5)).first()[0]
    )
    assert_same_rows(
        staged.labevents.where(predicate), given.labevents.where(predicate)
    )
    with temporary_settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        (scanned_without_bloom,) = count_scanned_rows(staged.labevents.where(predicate))
    assert (
        count_scanned_rows(staged.labevents.where(predicate))[0]
        < scanned_without_bloom / 3
    )
