"""Streaming job that monitors each model's calibration as its scores are logged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, struct

from bounceback.concepts import LABEL
from bounceback.evaluation.metrics import squared_error
from bounceback.evaluation.outcomes import get_latest_entries
from bounceback.functions.logic import alias_columns
from bounceback.functions.times import period_start
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import materialize
from bounceback.storage.sizes import prefilter_by_batch_keys
from bounceback.streaming.feeds import StreamJob, materialize_lookup_table

_QUARTER_KEY_SCHEMA = {"model_name": "string", "quarter_start": "date"}
_SCORE_ENTRY_SCHEMA = {
    "scored_at": "timestamp_ntz",
    "score_id": "bigint",
    "risk": "double",
}
_SCORES_SCHEMA = (
    {"hadm_id": "bigint"} | _QUARTER_KEY_SCHEMA | _SCORE_ENTRY_SCHEMA | {LABEL: "int"}
)
_METRICS_SCHEMA = _QUARTER_KEY_SCHEMA | {
    "n_stays": "bigint",
    "mean_risk": "double",
    "observed_rate": "double",
    "brier": "double",
}


def build_calibration_job(
    risk_scores: DataFrame, cohort: DataFrame, path: str
) -> StreamJob:
    """Build a job that maintains mean risk, observed rate and Brier score per model and discharge quarter.

    The only state is the `_scores` table, which holds the latest score per model and cohort stay, sorted by quarter.
    Each micro-batch recomputes only its affected quarters from that table, because a replayed batch would corrupt
    running totals.
    """
    spark = risk_scores.sparkSession
    keys = ["quarter_start", "model_name", "hadm_id"]
    metrics_table = KeyedTable(spark, path, _METRICS_SCHEMA, list(_QUARTER_KEY_SCHEMA))
    scores_table = KeyedTable(spark, f"{path}/_scores", _SCORES_SCHEMA, keys)
    outcomes_df = cohort.where(col("dischtime").isNotNull()).select(
        "hadm_id",
        *alias_columns(
            outcome=col(LABEL), quarter_start=period_start("dischtime", "quarter")
        ),
    )
    outcomes_df = materialize_lookup_table(outcomes_df, "hadm_id")
    aggregations = alias_columns(
        n_stays=count("*"),
        mean_risk=avg("risk"),
        observed_rate=avg(LABEL),
        brier=avg(squared_error()),
    )

    def apply_batch(batch_df: DataFrame) -> None:
        latest_df = materialize(get_latest_entries(batch_df), "final-entries")
        incoming_df = materialize(
            latest_df.join(
                prefilter_by_batch_keys(outcomes_df, latest_df, ["hadm_id"]), "hadm_id"
            ),
            "cohort-entries",
        )
        updates_df = incoming_df.join(
            scores_table.matching(incoming_df), keys, "left"
        ).where(col("entry") > struct(*_SCORE_ENTRY_SCHEMA))
        scores_table.upsert(
            updates_df.select(*keys, "entry.*", col("outcome").alias(LABEL))
        )
        affected_keys_df = materialize(
            incoming_df.select(*keys[:2]).distinct(), "touched-quarters"
        )
        metrics_df = (
            scores_table.matching(affected_keys_df, affected_keys_df.columns)
            .groupBy(*_QUARTER_KEY_SCHEMA)
            .agg(*aggregations)
        )
        metrics_table.upsert(
            metrics_df.join(affected_keys_df, affected_keys_df.columns, "left_semi")
        )

    return StreamJob(risk_scores, metrics_table, apply_batch)
