"""Streaming job that updates readmission labels as new admissions arrive."""

from pyspark.sql import DataFrame

from bounceback.jobs.refresh import CohortStore
from bounceback.plans.cohort import filter_eligible, qualifying_stays
from bounceback.storage.scratch import materialize
from bounceback.storage.sizes import prefilter_by_batch_keys
from bounceback.streaming.feeds import StreamJob, materialize_lookup_table


def build_label_job(
    admissions: DataFrame, diagnoses: DataFrame, path: str
) -> StreamJob:
    """Build a job that updates the cohort from a stream of admissions, which may arrive out of order.

    The cohort table is the only state. A state store would hold a patient's entire history as a single value.
    """
    store = CohortStore(admissions.sparkSession, path)
    qualifying_df = materialize_lookup_table(qualifying_stays(diagnoses), "hadm_id")

    def apply_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df, "admissions")
        eligible_df = filter_eligible(
            incoming_df,
            prefilter_by_batch_keys(qualifying_df, incoming_df, ["hadm_id"]),
        )
        store.refresh(incoming_df, eligible_df.dropDuplicates(["hadm_id"]))

    return StreamJob(admissions, store.table, apply_batch)
