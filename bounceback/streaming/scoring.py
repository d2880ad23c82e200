"""Streaming job that scores discharges for readmission risk."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bounceback.functions.logic import first_match
from bounceback.models.risk_model import RiskModel
from bounceback.operators.bloom import join_selective
from bounceback.operators.stacking import union_by_name
from bounceback.plans.cohort import (
    STAY_COLUMNS,
    can_return,
    mark_qualifying,
    qualifying_stays,
)
from bounceback.plans.demographics import demographic_features
from bounceback.plans.features import join_feature_blocks, comorbidity_features
from bounceback.plans.history import compute_utilization_features
from bounceback.plans.labs import get_last_lab_values, stay_results
from bounceback.plans.medications import summarize_medications
from bounceback.session import run_concurrently
from bounceback.sources.records import SourceTables
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import materialize, materialize_if_large
from bounceback.storage.sizes import prefilter_by_batch_keys
from bounceback.streaming.feeds import StreamJob, materialize_lookup_table

_OUTPUT_SCHEMA = {
    "hadm_id": "bigint",
    "subject_id": "bigint",
    "status": "string",
    "risk": "double",
}
_LOOKUP_KEYS = {
    "comorbidities": "hadm_id",
    "medications": "hadm_id",
    "results": "hadm_id",
    "admissions": "subject_id",
    "patients": "subject_id",
}


def _save_lookups(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    def materialize_lookup(name: str) -> DataFrame:
        return materialize_lookup_table(builders[name](), _LOOKUP_KEYS[name])

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(materialize_lookup, name) for name in builders]
            ),
            strict=True,
        )
    )


def build_stay_lookups(sources: SourceTables) -> dict[str, DataFrame]:
    """Materialize the model-independent lookup tables for `build_scoring_job`. Can run while a model is training."""
    qualifying_df = materialize_lookup_table(
        qualifying_stays(sources.diagnoses_icd), "hadm_id"
    )
    stay_ids_df = qualifying_df.select("hadm_id")
    builders = {
        "results": lambda: join_selective(
            stay_results(sources.labevents), stay_ids_df, ["hadm_id"], "left_semi"
        ),
        "admissions": lambda: sources.admissions.select(
            "subject_id", "hadm_id", "dischtime"
        ),
        "patients": lambda: sources.patients.select(
            "subject_id", "gender", "anchor_age"
        ),
    }
    return {"qualifying": qualifying_df} | _save_lookups(
        qualifying_df.sparkSession, builders
    )


class _FeatureSource:
    """Provides features for incoming stays. Those independent of the discharge are computed once, not per batch."""

    def __init__(
        self,
        sources: SourceTables,
        lookups: Mapping[str, DataFrame],
        categories: Sequence[str],
    ):
        stay_ids_df = lookups["qualifying"].select("hadm_id")
        # Sorting samples its input first, so unmaterialized aggregates would be computed twice.
        builders = {
            "comorbidities": lambda: materialize_if_large(
                comorbidity_features(stay_ids_df, sources, categories), "flags"
            ),
            "medications": lambda: materialize_if_large(
                summarize_medications(stay_ids_df, sources.prescriptions), "drugs"
            ),
        }
        self._tables = {**lookups, **_save_lookups(stay_ids_df.sparkSession, builders)}

    def attach(self, stays: DataFrame) -> DataFrame:
        """Return the stays with the same feature columns that `with_features` adds."""

        def prefilter_lookup(name: str) -> DataFrame:
            return prefilter_by_batch_keys(
                self._tables[name], stays, [_LOOKUP_KEYS[name]]
            )

        block_builders = [
            lambda: prefilter_lookup("comorbidities"),
            lambda: get_last_lab_values(stays, prefilter_lookup("results")),
            lambda: prefilter_lookup("medications"),
            # The history must use the incoming stays, which may be missing or stale in the admissions table.
            lambda: compute_utilization_features(
                stays,
                union_by_name(
                    [
                        prefilter_lookup("admissions").join(
                            stays, "hadm_id", "left_anti"
                        ),
                        stays,
                    ]
                ),
            ),
            lambda: demographic_features(stays, prefilter_lookup("patients")),
        ]
        return join_feature_blocks(
            stays, run_concurrently(stays.sparkSession, block_builders)
        )


def build_scoring_job(
    discharges: DataFrame,
    sources: SourceTables,
    model_path: str,
    path: str,
    lookups: Mapping[str, DataFrame] | None = None,
) -> StreamJob:
    """Build a job that upserts each discharge's `status` and, if eligible, its calibrated risk from a saved model.

    `sources` provides the stays' diagnosis codes, lab results and orders, plus the full admission history. Features
    never use future data, so each stay is scored in the micro-batch it arrives in. Drug names and codes use the same
    matching config as in training. Pass `lookups` to reuse the output of `build_stay_lookups` for these sources.
    """
    spark = discharges.sparkSession
    model = RiskModel.load(spark, model_path)
    lookups = lookups or build_stay_lookups(sources)
    feature_source = _FeatureSource(
        model.matching.apply(sources), lookups, model.classifier.encoding.comorbidities
    )
    table = KeyedTable(spark, path, _OUTPUT_SCHEMA, ["hadm_id"])
    status = first_match(
        {"not_diabetic": ~col("qualifies"), "eligible": can_return()}
    ).otherwise("excluded")
    is_eligible = col("status") == "eligible"

    def apply_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df.dropDuplicates(["hadm_id"]), "discharges")
        flagged_df = mark_qualifying(
            incoming_df,
            prefilter_by_batch_keys(lookups["qualifying"], incoming_df, ["hadm_id"]),
        )
        stays_df = materialize(
            flagged_df.select(*STAY_COLUMNS, status.alias("status")), "statuses"
        )
        scored_df = model.score(feature_source.attach(stays_df.where(is_eligible)))
        table.upsert(
            union_by_name(
                [scored_df.select(*_OUTPUT_SCHEMA), stays_df.where(~is_eligible)]
            )
        )

    return StreamJob(discharges, table, apply_batch)
