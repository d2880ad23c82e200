"""Audits of the logged risk scores, computed from a directory of Parquet tables.

Queries that save output write it to `output_dir`, or by default to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from bounceback.concepts import SUBGROUP_DIMENSIONS
from bounceback.evaluation import bootstrap, calibration, fairness, metrics, outreach
from bounceback.evaluation.outcomes import join_outcomes
from bounceback.plans.comorbidities import score_comorbidities
from bounceback.plans.demographics import get_subgroup, with_subgroups
from bounceback.plans.features import join_feature_blocks, comorbidity_features
from bounceback.plans.medications import summarize_medications
from bounceback.plans.splits import TEST, filter_by_split
from bounceback.plans.study_data import StudyData
from bounceback.storage.scratch import generate_scratch_path, materialize


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    data = StudyData.from_parquet(spark, data_dir)
    return join_outcomes(data.risk_scores, data.cohort)


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's final risk for each cohort stay, with the outcome, split and subgroups."""
    data = StudyData.from_parquet(spark, data_dir)
    return join_outcomes(
        data.risk_scores,
        with_subgroups(data.cohort, data.patients),
        SUBGROUP_DIMENSIONS,
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the observed readmission rate, in ten bins per model."""
    return metrics.reliability(_outcomes(spark, data_dir))


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score, log loss, calibration error and AUC, per split and overall."""
    return metrics.metrics_by_split(_outcomes(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC and precision-recall table."""
    return metrics.operating_points(_outcomes(spark, data_dir))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for each model's Brier score and AUC."""
    return bootstrap.confidence_intervals(
        materialize(_outcomes(spark, data_dir), "scores")
    )


def _calibrate(
    scores: DataFrame, kind: type[calibration.Calibration], output_dir: str | None
) -> DataFrame:
    spark = scores.sparkSession
    scores = materialize(scores, "scores")
    calibrator = kind.fit(calibration.calibration_counts(scores))
    calibrator.save(spark, output_dir or generate_scratch_path(spark, kind.method))
    return calibrator.apply(scores.select("model_name", "hadm_id", "split", "risk"))


def platt_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate all logged risks with Platt scaling and save each model's slope and intercept."""
    return _calibrate(_outcomes(spark, data_dir), calibration.Platt, output_dir)


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate all logged risks with isotonic regression and save each model's curve."""
    return _calibrate(_outcomes(spark, data_dir), calibration.Isotonic, output_dir)


def calibration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw, Platt and isotonic risks on the test split."""
    scores = materialize(_outcomes(spark, data_dir), "scores")
    calibrated = calibration.apply_calibrations(
        filter_by_split(scores, TEST), calibration.fit_calibrations(scores)
    )
    return calibration.compare_methods(calibrated)


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error, discrimination and calibration metrics by race, gender and age."""
    return fairness.performance_by_subgroup(scored_outcomes(spark, data_dir))


def subgroup_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's reliability curves by race, gender and age, with confidence intervals."""
    return fairness.reliability_by_subgroup(scored_outcomes(spark, data_dir))


def illness_at_equal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readmissions and comorbidities by race within each decile of predicted risk."""
    data = StudyData.from_parquet(spark, data_dir)
    comorbidities = score_comorbidities(
        comorbidity_features(data.cohort, data), data.comorbidity_rules
    )
    return fairness.comorbidity_by_decile(
        join_outcomes(data.risk_scores, data.cohort, [get_subgroup("race")]),
        comorbidities,
    )


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error on stays sliced by each condition or medication flag, and by each pair of flags."""
    data = StudyData.from_parquet(spark, data_dir)
    flags = [
        comorbidity_features(data.cohort, data),
        summarize_medications(data.cohort, data.prescriptions),
    ]
    return fairness.errors_by_slice(
        join_feature_blocks(join_outcomes(data.risk_scores, data.cohort), flags)
    )


def outreach_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 10% of each week's discharged patients by risk, and save the worklists by week."""
    worklists = materialize(
        outreach.build_weekly_worklists(_outcomes(spark, data_dir)), "worklists"
    )
    outreach.save_worklists(
        worklists, output_dir or generate_scratch_path(spark, "outreach")
    )
    return worklists
