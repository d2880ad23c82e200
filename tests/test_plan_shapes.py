"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from bounceback.operators import skew
from bounceback.plans.cohort import qualifying_stays
from bounceback.plans.features import with_features, comorbidity_features
from bounceback.plans.labs import get_last_lab_values
from bounceback.plans.medications import summarize_medications
from bounceback.session import temporary_settings
from bounceback.storage.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def cohort(data):
    return materialize(data.cohort, "cohort")


def find_file_scans(df, table_name):
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return re.findall(
            rf"FileScan .*/{table_name}\.parquet.*", get_physical_plan(df)
        )


def test_features_run_in_jvm_and_use_equi_joins(cohort, data, either_size):
    plan = get_physical_plan(with_features(cohort, data))
    assert not re.search(
        "Python|InPandas|InArrow|NestedLoop|Cartesian|SinglePartition", plan
    )


def test_tables_above_size_threshold_are_not_broadcast(
    spark, cohort, data, monkeypatch
):
    expected = data.features
    monkeypatch.setattr(skew, "MAX_CODE_LIST_BYTES", 0)
    with temporary_settings(spark, NO_BROADCAST_SETTINGS):
        features = with_features(cohort, data)
        assert "Broadcast" not in get_physical_plan(features)
        assert_same_rows(features, expected)


def test_diagnoses_are_partially_aggregated_before_shuffle(spark, cohort, data):
    with temporary_settings(spark, NO_BROADCAST_SETTINGS):
        plan_above_scan = get_physical_plan(comorbidity_features(cohort, data)).split(
            "FileScan"
        )[0]
    assert plan_above_scan.count("Exchange") == 1
    assert "partial_max" in plan_above_scan.split("Exchange")[1]


def test_last_lab_values_scan_once_with_pushdown_and_column_pruning(cohort, data):
    (scan,) = find_file_scans(get_last_lab_values(cohort, data.labevents), "labevents")
    assert "In(itemid" in scan.split("PushedFilters")[1]
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == [
        "hadm_id",
        "itemid",
        "charttime",
        "valuenum",
    ]


def test_icd_code_filter_is_pushed_down(data):
    (scan,) = find_file_scans(qualifying_stays(data.diagnoses_icd), "diagnoses_icd")
    assert (
        "StringStartsWith(icd_code,250)" in scan
        and "GreaterThanOrEqual(icd_code,E08)" in scan
    )


def test_prescriptions_are_shuffled_once_without_skew(spark, cohort, data):
    with temporary_settings(spark, NO_BROADCAST_SETTINGS):
        assert (
            get_physical_plan(summarize_medications(cohort, data.prescriptions)).count(
                "Exchange"
            )
            == 2
        )


def test_skewed_lab_results_are_salted_and_partially_aggregated_before_final_shuffle(
    awkward, as_if_large
):
    plan = get_physical_plan(get_last_lab_values(awkward.stays, awkward.labevents))
    assert re.search(
        r"Exchange hashpartitioning\(hadm_id#\d+L, 8\).*partial_max.*Join \[[^]]*_salt",
        plan,
        re.DOTALL,
    )
