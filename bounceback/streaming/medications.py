"""Streaming job that updates medication features as orders arrive."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from bounceback.plans.medications import count_medications
from bounceback.plans.misspellings import build_annotated_drug_column
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import materialize
from bounceback.storage.sizes import prefilter_by_batch_keys
from bounceback.streaming.feeds import (
    StreamJob,
    materialize_lookup_table,
    deduplicate_within_batches,
)


def build_medication_job(
    orders: DataFrame,
    stays: DataFrame,
    path: str,
    drug_edits: int = 0,
    real_words: Collection[str] = (),
) -> StreamJob:
    """Build a job that maintains the drug count and drug class flags for each stay.

    State is keyed by stay and drug name to avoid one unbounded set per stay. Names are counted within their
    partitions, so only one row per stay reaches the cohort join, however many names the stay has.

    See `Matching` for `drug_edits` and `real_words`. Orders are classified only once, so changing either
    requires a new table.
    """
    drug_names_df = deduplicate_within_batches(
        orders.select("hadm_id", "drug")
    ).dropDuplicates()
    if drug_edits:
        drug_names_df = drug_names_df.withColumn(
            "drug",
            build_annotated_drug_column(max_edits=drug_edits, real_words=real_words),
        )
    features_df = count_medications(drug_names_df)
    table = KeyedTable(orders.sparkSession, path, dict(features_df.dtypes), ["hadm_id"])
    stays = materialize_lookup_table(stays.select("hadm_id"), "hadm_id")

    def apply_batch(batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df, "changed-features")
        table.upsert(
            updates_df.join(
                prefilter_by_batch_keys(stays, updates_df, ["hadm_id"]),
                "hadm_id",
                "left_semi",
            )
        )

    return StreamJob(features_df, table, apply_batch)
