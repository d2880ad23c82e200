"""A deployable model: encoding, classifier and calibration, saved and loaded together."""

import uuid
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bounceback.evaluation.calibration import (
    CALIBRATIONS,
    Calibration,
    Uncalibrated,
    calibration_counts,
)
from bounceback.models.classifier import Classifier, UntrainedClassifier
from bounceback.models.encoding import Encoding, TrainingSet
from bounceback.models.logistic import LogisticModel
from bounceback.models.trees import BoostedModel, ForestModel
from bounceback.plans.matching import Matching
from bounceback.plans.splits import TRAIN, filter_by_split, with_split
from bounceback.session import run_concurrently
from bounceback.storage import files

# Listed in order of preference, which breaks ties in model selection.
CLASSIFIERS = {cls.name: cls for cls in (LogisticModel, ForestModel, BoostedModel)}


def fit_classifier(name: str, training: TrainingSet) -> Classifier:
    """Fit one of `CLASSIFIERS` with its default settings."""
    return (
        CLASSIFIERS[name].fit(training)
        if training.has_both_labels
        else UntrainedClassifier(name, training.encoding)
    )


def fit_all_classifiers(training: TrainingSet) -> list[Classifier]:
    """Fit each of `CLASSIFIERS` on the same rows."""
    fit_tasks = [partial(fit_classifier, name, training) for name in CLASSIFIERS]
    return run_concurrently(training.rows.sparkSession, fit_tasks)


def score_with_model_name(classifier: Classifier, features: DataFrame) -> DataFrame:
    """Add the `risk` and `model_name` columns that `bounceback.evaluation` expects."""
    return classifier.score(features).withColumn("model_name", lit(classifier.name))


@dataclass(frozen=True)
class RiskModel:
    """A classifier, its calibration, and the matching config used to build its features."""

    classifier: Classifier
    calibration: Calibration = Uncalibrated()
    matching: Matching = Matching()

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        classifier_name: str = LogisticModel.name,
        method: str = "platt",
    ) -> Self:
        """Fit on the training split of the modelling table and calibrate on its calibration split."""
        stays = with_split(features)
        classifier = fit_classifier(
            classifier_name, TrainingSet.prepare(filter_by_split(stays, TRAIN))
        )
        if method == Uncalibrated.method:
            return cls(classifier)
        return cls(
            classifier,
            CALIBRATIONS[method].fit(
                calibration_counts(score_with_model_name(classifier, stays))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        metadata = files.read_json(spark, f"{path}/model.json")
        name = metadata["classifier"]
        parts_dir = f"{path}/{metadata['parts']}"
        encoding = Encoding.load(spark, parts_dir)
        if metadata["parameters"]:
            classifier = CLASSIFIERS[name].load_parts(
                spark, f"{parts_dir}/{name}", encoding, metadata["parameters"]
            )
        else:
            classifier = UntrainedClassifier(name, encoding)
        calibration = CALIBRATIONS[metadata["calibration"]].load(
            spark, f"{parts_dir}/calibration"
        )
        return cls(classifier, calibration, Matching.load(spark, parts_dir))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the artifacts to a new directory, then `model.json`, so files from two models are never mixed."""
        name = self.classifier.name
        parts_dir = f"parts-{uuid.uuid4().hex}"
        write_tasks = [
            partial(self.classifier.save_parts, spark, f"{path}/{parts_dir}/{name}"),
            partial(self.classifier.encoding.save, f"{path}/{parts_dir}"),
            partial(self.calibration.save, spark, f"{path}/{parts_dir}/calibration"),
            partial(self.matching.save, spark, f"{path}/{parts_dir}"),
        ]
        parameters, *_ = run_concurrently(spark, write_tasks)
        metadata = {
            "classifier": name,
            "calibration": self.calibration.method,
            "parts": parts_dir,
            "parameters": parameters,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    def score(self, features: DataFrame) -> DataFrame:
        """Add `raw_risk` and the calibrated `risk`. Inference only; the label column is not read."""
        return self.calibration.apply(
            score_with_model_name(self.classifier, features)
        ).select(
            *features.columns,
            col("risk").alias("raw_risk"),
            col("calibrated_risk").alias("risk"),
        )
