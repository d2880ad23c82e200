"""SHAP value reports: attributions per stay and feature, global feature importance and top risk factors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from bounceback.functions.logic import alias_columns
from bounceback.models.classifier import Classifier
from bounceback.models.risk_model import RiskModel


def _feature_names(classifier: Classifier) -> Column:
    return lit(classifier.encoding.features)


def compute_attributions(classifier: Classifier, features: DataFrame) -> DataFrame:
    """Return one row per stay and feature. `base_value` plus the contributions is `risk` on the explanation scale."""
    # A plain explode would make Spark filter out empty arrays first, computing all contributions twice.
    return (
        classifier.explain(classifier.score(features))
        .select(
            "hadm_id",
            posexplode_outer("contributions").alias("feature", "contribution"),
            "base_value",
            "risk",
        )
        .withColumn("feature", _feature_names(classifier)[col("feature")])
    )


def rank_features(attributions: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution and compute each one's share of the total."""
    importance = col("mean_abs_contribution")
    # Unpartitioned windows are safe here: there is only one row per feature.
    rank_window = Window.orderBy(importance.desc(), "feature")
    total = F.sum(importance).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        attributions.groupBy("feature")
        .agg(
            *alias_columns(
                n_stays=count("*"), mean_abs_contribution=avg(F.abs("contribution"))
            )
        )
        .withColumns(
            {
                "share": try_divide(importance, total),
                "rank": row_number().over(rank_window),
            }
        )
    )


def get_top_risk_factors(
    model: RiskModel, features: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each stay's calibrated risk and the `top_n` features that increase it most, without a shuffle."""
    risk_factors = zip_with(
        "contributions",
        _feature_names(model.classifier),
        lambda contribution, feature: struct(
            *alias_columns(negated=-contribution, feature=feature)
        ),
    )
    rank_cols = alias_columns(
        rank=col("pos") + 1,
        feature=col("col.feature"),
        contribution=-col("col.negated"),
    )
    return (
        model.classifier.explain(model.score(features))
        .select(
            "hadm_id",
            "risk",
            F.slice(sort_array(risk_factors), 1, top_n).alias("reasons"),
        )
        .select("hadm_id", "risk", posexplode_outer("reasons"))
        .select("hadm_id", *rank_cols, "risk")
    )
