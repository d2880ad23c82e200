"""Evaluate whether the wide modelling table's added features improve the logistic model, and rank feature importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, map_from_arrays

from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import finite
from bounceback.models.attributions import compute_attributions, rank_features
from bounceback.models.encoding import Encoding, TrainingSet
from bounceback.models.risk_model import RiskModel
from bounceback.models.selection import fit_variants, evaluate_variants
from bounceback.plans.features import NUMERIC_FEATURES, CATEGORICAL_FEATURES
from bounceback.plans.splits import TEST, TRAIN, filter_by_split, with_split
from bounceback.plans.wide_features import (
    ADDED_FEATURES,
    ADDED_FLAG_FEATURES,
    ADDED_NUMERIC_FEATURES,
    ADDED_CATEGORICAL_FEATURES,
    with_wide_features,
)
from bounceback.session import run_concurrently
from bounceback.sources.records import SourceTables
from bounceback.storage.tables import save_table


def _count_missing(stays: DataFrame, encoding: Encoding) -> Sequence[int]:
    """Count the null or non-finite values of each encoded feature."""
    feature_cols = [
        finite(name) if name in encoding.scales else col(name)
        for name in encoding.features
    ]
    return list(
        stays.agg(*[count("*") - count(column) for column in feature_cols]).first()
    )


def study_wide_features(
    features: DataFrame, sources: SourceTables, output_dir: str
) -> DataFrame:
    """Add the wide features to a saved modelling table, fit the logistic model, and save `features` and `model`.

    Returns one row per feature with its missing-value count and its rank by mean absolute SHAP value on the test
    patients, plus the test AUC with (`wide_auc`) and without (`base_auc`) the added features. Both models are
    fitted in the same passes. The result is empty if the training set lacks a class or the test set is empty.
    """
    spark = features.sparkSession
    stays = with_split(
        save_table(with_wide_features(features, sources), f"{output_dir}/features")
    )
    training = TrainingSet.prepare(
        filter_by_split(stays, TRAIN),
        NUMERIC_FEATURES + ADDED_NUMERIC_FEATURES,
        CATEGORICAL_FEATURES + ADDED_CATEGORICAL_FEATURES,
        ADDED_FLAG_FEATURES,
    )
    models = fit_variants(training, {"wide": (), "base": ADDED_FEATURES})
    test_stays = filter_by_split(stays, TEST)
    metrics, missing_counts, _ = run_concurrently(
        spark,
        [
            lambda: evaluate_variants(models, test_stays),
            lambda: _count_missing(stays, training.encoding),
            lambda: RiskModel(models["wide"]).save(spark, f"{output_dir}/model"),
        ],
    )
    n_missing = map_from_arrays(lit(training.encoding.features), lit(missing_counts))[
        col("feature")
    ]
    aucs = {f"{name}_auc": lit(metrics[name].auc).cast("double") for name in models}
    return rank_features(compute_attributions(models["wide"], test_stays)).select(
        "feature",
        n_missing.cast("long").alias("n_missing"),
        "mean_abs_contribution",
        "rank",
        *alias_columns(**aucs),
    )
