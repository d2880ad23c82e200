"""Tests for model evaluation queries that cannot be expressed in SQL, checked against brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from bounceback.concepts import LABEL
from bounceback.evaluation import queries
from bounceback.evaluation.bootstrap import patient_weights, resampled_metrics
from bounceback.evaluation.calibration import Isotonic, Platt, calibration_counts
from bounceback.evaluation.outreach import save_worklists
from bounceback.session import temporary_settings
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import create_literal_df
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key

SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_calibration_df(spark, outcomes):
    rows = [("m", "calibration", risk, label) for risk, label in outcomes]
    return create_literal_df(
        spark, rows, f"model_name string, split string, risk double, {LABEL} int"
    )


def test_platt_matches_brute_force_and_reloaded_model(spark, folder, tmp_path):
    scores = queries.scored_outcomes(spark, folder)
    calibrated = queries.platt_calibration(spark, folder, str(tmp_path))
    scores_pdf = calibrated.toPandas().merge(scores.toPandas())

    for _, model_scores in scores_pdf.groupby("model_name"):
        calibration_set = model_scores[model_scores.split == "calibration"]
        expected = brute_force.fit_platt_scaling(
            calibration_set.risk, calibration_set[LABEL]
        )(model_scores.risk)
        assert model_scores.calibrated_risk.to_numpy() == pytest.approx(
            expected, abs=1e-8, nan_ok=True
        )
    assert_same_rows(
        Platt.load(spark, str(tmp_path)).apply(scores).select(*calibrated.columns),
        calibrated,
    )


def test_platt_converges_to_smoothed_targets_on_separable_binary_risks(spark):
    scores = make_calibration_df(spark, [(0.0, 0)] * 998 + [(1.0, 1)] * 8)
    calibrated = Platt.fit(calibration_counts(scores)).apply(scores).distinct()
    assert collect_by_key(calibrated, "risk", "calibrated_risk") == pytest.approx(
        {0.0: 0.001, 1.0: 0.9}, abs=1e-8
    )


def test_platt_scales_to_many_models(spark):
    scores = spark.range(10_001 * 3).selectExpr(
        "string(id div 3) AS model_name",
        "'calibration' AS split",
        "if(id % 3 = 0, 0.5 + id / 1e5, 0.1D) AS risk",
        f"int(id % 3 = 0) AS {LABEL}",
    )
    calibrated = Platt.fit(calibration_counts(scores)).apply(scores)
    counts = calibrated.groupBy(F.round("calibrated_risk", 7).alias("risk")).count()
    assert collect_by_key(counts, "risk", "count") == {0.6666667: 10_001, 0.25: 20_002}


def test_isotonic_pools_interpolates_and_clips_out_of_range_risks(spark, tmp_path):
    calibration_df = make_calibration_df(
        spark, [(0.1, 0), (0.2, 1), (0.3, 0), (0.5, 1)]
    )
    Isotonic.fit(calibration_counts(calibration_df)).save(spark, str(tmp_path))
    expected = {
        0.0: 0,
        0.1: 0,
        0.15: 0.25,
        0.2: 0.5,
        0.25: 0.5,
        0.4: 0.75,
        0.5: 1,
        1.0: 1,
    }
    calibrated = Isotonic.load(spark, str(tmp_path)).apply(
        make_calibration_df(spark, [(risk, 0) for risk in expected])
    )
    assert collect_by_key(calibrated, "risk", "calibrated_risk") == pytest.approx(
        expected
    )


def test_isotonic_is_independent_of_partitioning_and_batch_size(spark, data_dir):
    counts = calibration_counts(queries.scored_outcomes(spark, data_dir))
    with temporary_settings(spark, SMALL_BATCH_SETTINGS):
        small_batch_model = Isotonic.fit(counts)
    assert_same_rows(small_batch_model.blocks, Isotonic.fit(counts).blocks)


def test_calibration_comparison_evaluates_test_split(spark, folder):
    scores_pdf = (
        queries.scored_outcomes(spark, folder)
        .toPandas()
        .assign(none=lambda pdf: pdf.risk)
    )
    for method, query in {
        "platt": queries.platt_calibration,
        "isotonic": queries.isotonic_calibration,
    }.items():
        scores_pdf = scores_pdf.merge(
            query(spark, folder).withColumnRenamed("calibrated_risk", method).toPandas()
        )
    actual = (
        queries.calibration_comparison(spark, folder)
        .toPandas()
        .set_index(["model_name", "method"])
    )

    for model_name, model_scores in scores_pdf[scores_pdf.split == "test"].groupby(
        "model_name"
    ):
        brier_scores = (
            model_scores[["none", "platt", "isotonic"]].sub(model_scores[LABEL], axis=0)
            ** 2
        ).mean()
        assert actual.brier[model_name].to_dict() == pytest.approx(
            brier_scores.to_dict(), nan_ok=True
        )
        assert actual.is_best[model_name].to_dict() == {
            method: method == brier_scores.idxmin() for method in brier_scores.index
        }
        assert set(actual.n_stays[model_name]) == {len(model_scores)}


def test_resampled_metrics_are_exact_when_ties_span_batches(
    spark, awkward_dir, either_size
):
    scores = materialize(queries.scored_outcomes(spark, awkward_dir), "scores")
    with temporary_settings(spark, SMALL_BATCH_SETTINGS):
        actual = {
            (row.model_name, row.resample): row
            for row in resampled_metrics(scores, 5, seed=3).collect()
        }

    for model_name, model_scores in (
        scores.withColumn("seed", xxhash64("subject_id", lit(3)))
        .toPandas()
        .groupby("model_name")
    ):
        for resample, weight in enumerate(
            patient_weights(model_scores.seed.to_numpy(), 5).T
        ):
            brier = (
                np.average(
                    (model_scores.risk - model_scores[LABEL]) ** 2, weights=weight
                )
                if weight.any()
                else None
            )
            assert actual[model_name, resample].brier == pytest.approx(brier)
            assert actual[model_name, resample].auc == pytest.approx(
                brute_force.auc(model_scores.risk, model_scores[LABEL], weight)
            )


def test_confidence_intervals_match_classical_patient_bootstrap(spark, data_dir):
    actual = {
        (row.model_name, row.metric): row
        for row in queries.metric_intervals(spark, data_dir).collect()
    }
    rng = np.random.default_rng(0)
    for model_name, model_scores in (
        queries.scored_outcomes(spark, data_dir).toPandas().groupby("model_name")
    ):
        risk, label = model_scores.risk.to_numpy(), model_scores[LABEL].to_numpy()
        patients, patient_indices = np.unique(
            model_scores.subject_id, return_inverse=True
        )
        draws = rng.multinomial(
            len(patients), np.full(len(patients), 1 / len(patients)), 1000
        )[:, patient_indices]
        weights = [np.ones(len(model_scores)), *draws]
        metrics = {
            "brier": [
                np.average((risk - label) ** 2, weights=weight) for weight in weights
            ],
            "auc": [brute_force.auc(risk, label, weight) for weight in weights],
        }
        for metric, (estimate, *resampled) in metrics.items():
            low, high = np.quantile(resampled, [0.025, 0.975])
            row = actual[model_name, metric]
            assert (row.n_patients, row.estimate) == (
                len(patients),
                pytest.approx(estimate),
            )
            assert (row.ci_low, row.ci_high) == pytest.approx(
                (low, high), abs=(high - low) / 4
            )


def test_save_worklists_overwrites_only_affected_week(spark, awkward_dir, tmp_path):
    worklists = queries.outreach_worklist(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*worklists.columns), worklists
    )

    is_target_week = col("week_start") == worklists.first().week_start
    updated = worklists.withColumn(
        "risk", when(is_target_week, 0.5).otherwise(col("risk"))
    )
    save_worklists(updated.where(is_target_week), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*worklists.columns), updated
    )


@pytest.mark.parametrize(
    "name", ["platt_calibration", "calibration_comparison", "metric_intervals"]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
