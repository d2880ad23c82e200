"""Train a deployable model on a saved feature table and use it to score discharges."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bounceback.models.logistic import LogisticModel
from bounceback.models.risk_model import RiskModel
from bounceback.plans.matching import Matching
from bounceback.storage.tables import save_table

log = logging.getLogger(__name__)


def run_training_job(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    classifier: str = LogisticModel.name,
    calibration: str = "platt",
) -> None:
    """Fit and calibrate a model, then save it with its encoding and the `Matching` used to build the features."""
    model = RiskModel.fit(spark.read.parquet(features_path), classifier, calibration)
    replace(model, matching=Matching.load(spark, features_path)).save(spark, model_path)
    log.info("%s: %s with calibration %s", model_path, classifier, calibration)


def run_scoring_job(
    spark: SparkSession, model_path: str, features_path: str, output_path: str
) -> DataFrame:
    """Save and return raw and calibrated risk scores for every stay, overwriting any existing output."""
    scored = RiskModel.load(spark, model_path).score(spark.read.parquet(features_path))
    return save_table(
        scored.select("hadm_id", "subject_id", "dischtime", "raw_risk", "risk"),
        output_path,
    )
