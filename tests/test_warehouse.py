"""Tests that the bucketed warehouse builds the standard feature table without shuffling facts or feature blocks."""

import uuid

import pytest
from pyspark.sql.functions import col, input_file_name

from bounceback import cli
from bounceback.jobs.warehouse import FACTS, Warehouse, feature_blocks
from bounceback.operators.buckets import get_bucket_count, overflow_table_name
from bounceback.plans.features import join_feature_blocks
from bounceback.session import temporary_settings
from bounceback.specs import load_spec_sql
from tests import hospital
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

FEATURE_BLOCK_NAMES = [f"block_{name}" for name in feature_blocks()]


@pytest.fixture(scope="module")
def warehouse(spark, awkward):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        bucketed_warehouse = Warehouse(spark, f"test_{uuid.uuid4().hex}", n_buckets=12)
        bucketed_warehouse.load(
            awkward.replacing(**{name: awkward[name].repartition(4) for name in FACTS})
        )
        bucketed_warehouse.build_features()
    return bucketed_warehouse


def test_views_contain_all_source_rows(warehouse, awkward):
    for name in FACTS:
        assert_same_rows(warehouse[name].read(), awkward[name])


def test_feature_blocks_join_without_shuffle(warehouse, awkward_dir, as_if_large):
    features_df = join_feature_blocks(
        warehouse["cohort"].read(),
        [warehouse[name].read() for name in FEATURE_BLOCK_NAMES],
    )
    assert "Exchange" not in get_physical_plan(features_df)
    assert_same_rows(features_df, run_sql(awkward_dir, load_spec_sql("feature_table")))
    assert_same_rows(warehouse["features"].read(), features_df)
    assert len(warehouse["features"].read().inputFiles()) == 12


@pytest.mark.parametrize("name", ["comorbidities", "labs", "medications"])
def test_fact_tables_are_not_shuffled_and_hot_key_is_salted(
    spark, warehouse, as_if_large, name
):
    block = feature_blocks()[name]
    bucketed_df, hot_key_df = warehouse.plan_block(block)
    assert "Exchange hashpartitioning(hadm_id" not in get_physical_plan(bucketed_df)
    assert "_salt" in get_physical_plan(hot_key_df)
    assert [row.hadm_id for row in hot_key_df.collect()] == [hospital.HOT_STAY]

    table_name = warehouse[block.inputs[0]].table_name()
    is_hot_key = col("hadm_id") == hospital.HOT_STAY
    assert spark.table(table_name).where(is_hot_key | col("hadm_id").isNull()).isEmpty()
    assert (
        spark.table(overflow_table_name(table_name))
        .where(is_hot_key)
        .select(input_file_name())
        .distinct()
        .count()
        == 4
    )


def test_rebuilds_only_tables_downstream_of_changed_source(spark, warehouse, tmp_path):
    def run_incremental_build(*options: str) -> set[str]:
        previous_releases = {
            name: warehouse[name].current()
            for name in ["cohort", *FEATURE_BLOCK_NAMES, "features"]
        }
        cli.main(["warehouse", "--schema", warehouse.schema, *options])
        return {
            name
            for name, release in previous_releases.items()
            if warehouse[name].current() != release
        }

    tables = hospital.generate_edge_case_tables()
    data_dir = hospital.write_parquet(
        tables | {"labevents": tables["labevents"][::2]}, tmp_path
    )
    original_labs_release = warehouse["labevents"].current()
    assert run_incremental_build() == set()
    assert run_incremental_build("--data-dir", data_dir, "--tables", "labevents") == {
        "block_labs",
        "features",
    }
    assert get_bucket_count(spark, warehouse["labevents"].table_name()) == 12
    assert_same_rows(
        warehouse["features"].read(), run_sql(data_dir, load_spec_sql("feature_table"))
    )

    warehouse["labevents"].restore(original_labs_release)
    assert run_incremental_build() == {"block_labs", "features"}
