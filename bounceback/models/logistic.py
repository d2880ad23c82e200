"""Class-weighted logistic regression. Scoring and SHAP values use only joins and column expressions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, lit

from bounceback.functions.numeric import sigmoid
from bounceback.models.classifier import LOG_ODDS
from bounceback.models.encoding import Encoding, TrainingSet
from bounceback.operators.newton import fit_logistic
from bounceback.operators.skew import join_code_list
from bounceback.storage.tables import save_table

L2_PENALTY = 1.0

_COEFFICIENT_SCHEMA = "position int, input_name string, coefficient double, mean double"


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A fitted model: the intercept, plus each input's coefficient and unweighted training mean in encoding order."""

    name: ClassVar[str] = "logistic_regression"
    explanation_scale: ClassVar[str] = LOG_ODDS

    encoding: Encoding
    coefficients: np.ndarray
    intercept: float
    input_means: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet) -> Self:
        """Fit on all features."""
        return cls.fit_without(training, [()])[0]

    @classmethod
    def fit_without(
        cls, training: TrainingSet, exclusions: Sequence[Collection[str]]
    ) -> list[Self]:
        """Fit one model per set of excluded features, sharing the passes over the training data."""
        encoding = training.encoding
        means = training.input_means()
        input_masks = [
            encoding.inputs_without(excluded_features)
            for excluded_features in exclusions
        ]
        fits = fit_logistic(
            training.rows,
            encoding.n_numbers,
            means[encoding.n_numbers :],
            input_masks,
            L2_PENALTY,
        )
        return [
            cls(encoding, coefficients, intercept, means)
            for coefficients, intercept in fits
        ]

    @classmethod
    def load_parts(
        cls, spark: SparkSession, path: str, encoding: Encoding, parameters: dict
    ) -> Self:
        """Load a model written by `save_parts`."""
        table = (
            spark.read.schema(_COEFFICIENT_SCHEMA)
            .parquet(path)
            .drop("input_name")
            .toArrow()
            .sort_by("position")
        )
        return cls(
            encoding,
            table["coefficient"].to_numpy(),
            parameters["intercept"],
            table["mean"].to_numpy(),
        )

    def save_parts(self, spark: SparkSession, path: str) -> dict:
        save_table(self.named_coefficients(), path)
        return {"intercept": self.intercept}

    def named_coefficients(self) -> DataFrame:
        """Return each input's `position`, `input_name`, `coefficient` and training `mean`."""
        return self._with_parameters(self.encoding.inputs())

    def _with_parameters(self, inputs: DataFrame) -> DataFrame:
        positions = np.arange(len(self.coefficients), dtype=np.int32)
        parameters = pa.table(
            {
                "position": positions,
                "coefficient": self.coefficients,
                "mean": self.input_means,
            }
        )
        return join_code_list(
            inputs, inputs.sparkSession.createDataFrame(parameters), ["position"]
        )

    @cached_property
    def _number_terms(self) -> list[Column]:
        return self.encoding.weighted_numbers(self.coefficients)

    def _with_terms(self, features: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return the stays joined to their category coefficients, and each feature's log-odds term."""
        stays, coefs = self.encoding.look_up(
            features, self._with_parameters(self.encoding.categories), "coefficient"
        )
        return stays, self._number_terms + [coalesce(coef, lit(0.0)) for coef in coefs]

    def score(self, features: DataFrame) -> DataFrame:
        stays, terms = self._with_terms(features)
        return stays.select(
            *features.drop("risk").columns,
            sigmoid(sum(terms, lit(self.intercept))).alias("risk")
        )

    def explain(self, features: DataFrame) -> DataFrame:
        """Add exact SHAP values: each feature's term minus that term's mean over the training stays."""
        stays, terms = self._with_terms(features)
        means = np.bincount(
            self.encoding.owners, self.coefficients * self.input_means, len(terms)
        ).tolist()
        contributions = array(
            *[term - mean for term, mean in zip(terms, means, strict=True)]
        )
        base_value = lit(self.intercept + sum(means))
        return stays.select(
            *features.columns,
            contributions.alias("contributions"),
            base_value.alias("base_value")
        )
