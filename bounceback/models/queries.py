"""Queries that fit models on the modelling table built from a directory of Parquet tables.

Artifacts are written to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bounceback.concepts import LABEL
from bounceback.models import attributions, selection, study, wide_study
from bounceback.models.encoding import Encoding, TrainingSet
from bounceback.models.logistic import LogisticModel
from bounceback.models.risk_model import RiskModel, fit_classifier
from bounceback.models.trees import BoostedModel, ForestModel
from bounceback.operators.stacking import union_by_name
from bounceback.plans.splits import TEST, TRAIN, filter_by_split, with_split
from bounceback.plans.study_data import StudyData
from bounceback.session import run_concurrently
from bounceback.storage.scratch import generate_scratch_path


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(StudyData.from_parquet(spark, data_dir).features)


def encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each stay's numeric model inputs and save the fitted medians, interquartile ranges and categories."""
    features = _features(spark, data_dir)
    encoding = Encoding.fit(filter_by_split(features, TRAIN))
    encoding.save(output_dir or generate_scratch_path(spark, "encoding"))
    return encoding.long_inputs(features)


def _train(features: DataFrame, classifier: str, output_dir: str | None) -> DataFrame:
    model = RiskModel.fit(features, classifier, method="none")
    model.save(
        features.sparkSession,
        output_dir or generate_scratch_path(features.sparkSession, classifier),
    )
    return model.score(features).select("hadm_id", "split", LABEL, "risk")


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a logistic regression model, and return each stay's uncalibrated risk."""
    return _train(_features(spark, data_dir), LogisticModel.name, output_dir)


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, and return each stay's uncalibrated risk."""
    return _train(_features(spark, data_dir), ForestModel.name, output_dir)


def train_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save gradient-boosted trees, and return each stay's uncalibrated risk."""
    return _train(_features(spark, data_dir), BoostedModel.name, output_dir)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the three classifiers on the same five folds of training patients."""
    return selection.cross_validate(_features(spark, data_dir))


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return test metrics for each classifier and calibration pair. Saves the test risks and the best model."""
    path = output_dir or generate_scratch_path(spark, "comparison")
    return selection.compare_candidates(_features(spark, data_dir), path).table


def feature_block_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the logistic model's performance with each feature block removed."""
    return selection.run_ablation(_features(spark, data_dir))


def planned_feature_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the gain from lab trends, diagnosis groups and medication changes. Saves the wide table and model."""
    data = StudyData.from_parquet(spark, data_dir)
    return wide_study.study_wide_features(
        data.features, data, output_dir or generate_scratch_path(spark, "wide-study")
    )


def risk_model_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the model card of the best-calibrated model. Saves the model and the card's tables."""
    return study.run_study(
        _features(spark, data_dir), output_dir or generate_scratch_path(spark, "study")
    )


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to each stay's log-odds under the logistic model."""
    features = _features(spark, data_dir)
    classifier = RiskModel.fit(features, method="none").classifier
    return attributions.compute_attributions(classifier, features).withColumnRenamed(
        "base_value", "base_log_odds"
    )


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact SHAP values per stay and feature for the random forest and the gradient-boosted trees."""
    features = _features(spark, data_dir)
    training = TrainingSet.prepare(filter_by_split(features, TRAIN))

    def fit_and_explain(name: str) -> DataFrame:
        classifier = fit_classifier(name, training)
        return attributions.compute_attributions(classifier, features).select(
            lit(name).alias("model_name"),
            "*",
            lit(classifier.explanation_scale).alias("scale"),
        )

    return union_by_name(
        run_concurrently(
            spark,
            [partial(fit_and_explain, cls.name) for cls in (ForestModel, BoostedModel)],
        )
    )


def attribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logistic model's features by mean absolute SHAP value on the test patients."""
    features = _features(spark, data_dir)
    classifier = RiskModel.fit(features, method="none").classifier
    return attributions.rank_features(
        attributions.compute_attributions(classifier, filter_by_split(features, TEST))
    )


def top_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's calibrated risk and the three features that increase it most."""
    features = _features(spark, data_dir)
    return attributions.get_top_risk_factors(RiskModel.fit(features), features)
