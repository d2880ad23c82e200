"""Shared test fixtures. `TEST_DATA_DIR` must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from functools import partial

import pytest

from bounceback.plans.study_data import StudyData
from bounceback.session import build_session, temporary_settings
from tests import hospital, worked
from tests.support import LARGE_TABLE_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time, which must not affect timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return hospital.write_parquet(
        hospital.generate_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return hospital.write_parquet({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data(spark, data_dir):
    return StudyData.from_parquet(spark, data_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return StudyData.from_parquet(spark, awkward_dir)


@pytest.fixture
def run(spark, tmp_path):
    return partial(worked.run_query, spark, tmp_path)


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    with temporary_settings(
        spark, LARGE_TABLE_SETTINGS if request.param == "large" else {}
    ):
        yield
