"""The common interface for fitted classifiers."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bounceback.models.encoding import Encoding

LOG_ODDS, PROBABILITY = "log_odds", "probability"


class Classifier(Protocol):
    """A fitted model together with the encoding that it was fitted with."""

    name: str
    encoding: Encoding
    explanation_scale: str

    def score(self, features: DataFrame) -> DataFrame:
        """Add `risk`, the uncalibrated readmission probability, to each row."""

    def explain(self, features: DataFrame) -> DataFrame:
        """Add SHAP `contributions`, one per encoded feature, and their `base_value`.

        Together they sum to the stay's risk on the `explanation_scale`.
        """

    def save_parts(self, spark: SparkSession, path: str) -> dict:
        """Write large artifacts to a new directory and return the remaining parameters for the JSON metadata."""


@dataclass(frozen=True)
class UntrainedClassifier:
    """Fallback for training data that lacks one of the classes. Produces null risks and no explanations."""

    name: str
    encoding: Encoding
    explanation_scale: str = LOG_ODDS

    def score(self, features: DataFrame) -> DataFrame:
        return features.withColumn("risk", lit(None).cast("double"))

    def explain(self, features: DataFrame) -> DataFrame:
        null_cols = {
            "contributions": lit(None).cast("array<double>"),
            "base_value": lit(None).cast("double"),
        }
        return features.withColumns(null_cols).where(lit(False))

    def save_parts(self, spark: SparkSession, path: str) -> dict:
        return {}
