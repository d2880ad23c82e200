"""Tests comparing the approximate lab profiles with exact statistics."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, make_date

from bounceback.audits import queries
from bounceback.audits.labs import PROFILE_QUANTILES, approx_coverage_by_year
from tests.support import assert_same_rows, collect_by_key, run_sql


@pytest.fixture(params=["larger_data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    groups = run_sql(
        folder,
        "SELECT itemid, valueuom, list(valuenum ORDER BY valuenum) AS numbers"
        " FROM labevents WHERE isfinite(valuenum) GROUP BY ALL",
    ).to_pylist()
    actual = {
        (row.itemid, row.valueuom): row
        for row in queries.approx_lab_quantiles(spark, folder).collect()
    }

    assert len(actual) == len(groups)
    for group in groups:
        row, values = actual[group["itemid"], group["valueuom"]], np.array(
            group["numbers"]
        )
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, q in PROFILE_QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert np.abs(ranks - q * len(values)).min() <= 0.001 * len(values) + 1


def test_coverage_is_exact_within_sketch_capacity(spark, folder):
    expected_rows = run_sql(
        folder,
        """
        SELECT itemid, year(charttime)::INT AS chart_year, count(*) AS n_rows,
               count(DISTINCT subject_id) AS approx_patients, count(DISTINCT hadm_id) AS approx_stays
        FROM labevents WHERE valuenum IS NOT NULL AND charttime IS NOT NULL
        GROUP BY itemid, ROLLUP (chart_year)
        """,
    ).to_pylist()
    actual = {
        (row.itemid, row.chart_year): row
        for row in queries.approx_lab_coverage(spark, folder).collect()
    }

    assert len(actual) == len(expected_rows)
    for expected in expected_rows:
        row = actual[expected["itemid"], expected["chart_year"]]
        assert row.n_rows == expected["n_rows"]
        for name in ("approx_patients", "approx_stays"):
            assert row[name] == pytest.approx(
                expected[name], rel=0 if expected[name] <= 2**13 else 0.04
            )


def test_high_cardinality_coverage_estimates_ignore_duplicates_and_row_order(spark):
    labevents = spark.range(300_000).select(
        lit(1).alias("itemid"),
        lit(1.0).alias("valuenum"),
        make_date(2150 + col("id") % 3, lit(1), lit(1)).alias("charttime"),
        (col("id") % 100_000).alias("subject_id"),
        col("id").alias("hadm_id"),
    )
    coverage = approx_coverage_by_year(labevents)
    assert collect_by_key(coverage, "chart_year", "approx_patients")[
        None
    ] == pytest.approx(100_000, rel=0.04)
    assert_same_rows(
        approx_coverage_by_year(labevents.union(labevents).repartition(3)).drop(
            "n_rows"
        ),
        coverage.drop("n_rows"),
    )
