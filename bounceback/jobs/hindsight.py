"""Measure temporal leakage in risk scores from records that were not yet available at discharge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from bounceback.models.risk_model import RiskModel
from bounceback.operators.bloom import join_selective
from bounceback.plans.features import join_feature_blocks, compare_features
from bounceback.plans.labs import aggregate_last_values, get_results_as_of_discharge
from bounceback.plans.medications import count_medications
from bounceback.session import run_concurrently
from bounceback.sources.records import SourceTables
from bounceback.storage.tables import save_table


def _is_known_at_discharge(time_col: str) -> Column:
    """Check whether a record existed at discharge. Returns true if either timestamp is null."""
    return ~(col(time_col) > col("dischtime")).eqNullSafe(True)


def features_at_discharge(features: DataFrame, sources: SourceTables) -> DataFrame:
    """Rebuild a saved feature table as of each stay's discharge, excluding results stored and orders started later.

    Only the lab and medication blocks depend on those records, so the other columns are passed through unchanged.
    """
    discharges = features.select("hadm_id", "dischtime")
    lab_results = get_results_as_of_discharge(
        discharges, sources.labevents, keep=["storetime"]
    )
    orders = join_selective(
        sources.prescriptions.select("hadm_id", "drug", "starttime"),
        discharges,
        ["hadm_id"],
    )
    blocks = [
        aggregate_last_values(lab_results.where(_is_known_at_discharge("storetime"))),
        count_medications(
            orders.where(_is_known_at_discharge("starttime"))
            .select("hadm_id", "drug")
            .distinct()
        ),
    ]
    rebuilt_cols = {name for block in blocks for name in block.columns} - {"hadm_id"}
    return join_feature_blocks(features.drop(*rebuilt_cols), blocks).select(
        *features.columns
    )


def audit_hindsight(
    spark: SparkSession,
    sources: SourceTables,
    features_path: str,
    model_path: str,
    rebuilt_path: str,
) -> DataFrame:
    """Save the output of `features_at_discharge`, then score it and the original table with the same saved model.

    Returns each stay's `changed_columns`, its `hindsight_risk` from all records and its `discharge_risk`.
    """
    features = spark.read.parquet(features_path)
    rebuilt, model = run_concurrently(
        spark,
        [
            lambda: save_table(features_at_discharge(features, sources), rebuilt_path),
            lambda: RiskModel.load(spark, model_path),
        ],
    )
    changes = compare_features(
        model.score(features), model.score(rebuilt), features.columns
    )
    risk_cols = col("old.risk").alias("hindsight_risk"), col("new.risk").alias(
        "discharge_risk"
    )
    return changes.select("hadm_id", "changed_columns", *risk_cols)
