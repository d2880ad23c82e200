"""Incrementally refresh cohort and feature tables, matching a full rebuild while recomputing only affected patients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, struct, when

from bounceback.concepts import COMORBIDITIES, LABEL
from bounceback.functions.logic import all_matches, first_match, alias_columns
from bounceback.operators.skew import join_skewed
from bounceback.operators.stacking import union_by_name
from bounceback.plans.cohort import STAY_COLUMNS, get_eligible_stays, label_stays
from bounceback.plans.demographics import demographic_features
from bounceback.plans.features import (
    join_feature_blocks,
    comorbidity_features,
    build_feature_schema,
)
from bounceback.plans.history import compute_utilization_features
from bounceback.plans.labs import get_last_lab_values
from bounceback.plans.medications import summarize_medications
from bounceback.session import run_concurrently
from bounceback.sources.records import SourceTables
from bounceback.sources.schemas import COHORT_SCHEMA
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import materialize
from bounceback.storage.sizes import prefilter_by_batch_keys
from bounceback.storage.tables import TableSchema

_PATIENT_INDEX_SCHEMA = {"hadm_id": "bigint", "subject_id": "bigint"}


def _change_type() -> Column:
    return first_match(
        {"inserted": col("old").isNull(), "deleted": col("new").isNull()}
    ).otherwise("updated")


def _is_patient_changed() -> Column:
    return ~col("old.subject_id").eqNullSafe(col("new.subject_id"))


class _StayStore:
    """Base class for tables with one row per stay, where each row depends on the patient's other stays.

    The table is sorted by patient. A secondary index under `_owners`, sorted by stay, maps each stay to every patient
    it has ever been assigned to. The index is written first, so it may have extra entries but never missing ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: TableSchema):
        self.table = KeyedTable(spark, path, schema, ["subject_id", "hadm_id"])
        self._owners = KeyedTable(
            spark, f"{path}/_owners", _PATIENT_INDEX_SCHEMA, list(_PATIENT_INDEX_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Return the table as of the last completed refresh."""
        return self.table.read()

    def _create(self, df: DataFrame, owners: DataFrame) -> None:
        if not self.table.exists():
            self._owners.replace(owners)
            self.table.replace(df)

    def _patients_of(self, changed_stays: DataFrame) -> DataFrame:
        """Return the current and previous patient IDs for `changed_stays`, which must be materialized."""
        index_entries = self._owners.matching(changed_stays, ["hadm_id"]).join(
            changed_stays, "hadm_id", "left_semi"
        )
        patients = index_entries.select("subject_id").union(
            changed_stays.select("subject_id")
        )
        return materialize(patients.distinct(), "changed-patients")

    def _rows_of(self, patients: DataFrame) -> DataFrame:
        stored = join_skewed(
            self.table.matching(patients, ["subject_id"]),
            patients,
            ["subject_id"],
            "left_semi",
        )
        return materialize(stored, "stored-timelines")

    def _compare(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Return the changed stays with `old` and `new` row structs, either of which may be null."""
        row = struct(*self.table.layout)
        old = before.select("hadm_id", row.alias("old"))
        new = after.select("hadm_id", row.alias("new"))
        return materialize(
            old.join(new, "hadm_id", "full").where(~col("old").eqNullSafe(col("new"))),
            "changes",
        )

    def _apply(self, diff: DataFrame) -> None:
        """Apply the diff from `_compare` in a single commit."""
        deletes = diff.where(_is_patient_changed() & col("old").isNotNull()).select(
            "old.*"
        )
        upserts = diff.where(col("new").isNotNull()).select("new.*")
        self.table.upsert(
            union_by_name([upserts, deletes.withColumn("gone", lit(True))]), col("gone")
        )


class CohortStore(_StayStore):
    """Labelled cohort table, incrementally updated with new, corrected and late-arriving stays."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, COHORT_SCHEMA)

    def initialize(self, cohort: DataFrame) -> None:
        """Write the initial cohort if the table does not exist."""
        self._create(cohort, owners=cohort)

    def refresh(self, changed_stays: DataFrame, eligible_stays: DataFrame) -> DataFrame:
        """Apply new or updated admissions. `eligible_stays` is the result of `get_eligible_stays` on `changed_stays`.

        A stay also determines the previous stay's label, and a correction may reassign it to another patient, so
        both the old and new patients are relabelled. Only changed rows are written, in a single commit.
        Returns those rows with their `change` type and their old and new labels.
        """
        changed_stays = materialize(
            changed_stays.select(*_PATIENT_INDEX_SCHEMA).distinct(), "changed-stays"
        )
        before = self._rows_of(self._patients_of(changed_stays))
        unchanged_stays = before.join(changed_stays, "hadm_id", "left_anti").select(
            *STAY_COLUMNS
        )
        diff = self._compare(
            before, label_stays(unchanged_stays.unionByName(eligible_stays))
        )

        old, new = col("old"), col("new")
        self._owners.upsert(
            diff.where(_is_patient_changed() & new.isNotNull()).select("new.*")
        )
        self._apply(diff)
        row = coalesce(new, old)
        report_columns = {
            name: row[name]
            for name in ("subject_id", "next_admittime", "days_to_next_admission")
        }
        return diff.select(
            "hadm_id",
            *alias_columns(
                change=_change_type(),
                **report_columns,
                old_label=old[LABEL],
                new_label=new[LABEL],
            ),
        )


class FeatureStore(_StayStore):
    """Feature table, incrementally updated with new, corrected and late-arriving stays.

    The index covers all admissions, since a stay outside the cohort still counts towards the patient's history.
    """

    def __init__(
        self, spark: SparkSession, path: str, categories: Sequence[str] = COMORBIDITIES
    ):
        super().__init__(spark, path, build_feature_schema(categories))
        self._categories = categories

    def initialize(self, features: DataFrame, admissions: DataFrame) -> None:
        """Write the initial features, built from `admissions`, if the table does not exist."""
        self._create(features, owners=admissions)

    def refresh(self, changed_stays: DataFrame, sources: SourceTables) -> DataFrame:
        """Apply new or updated admissions, one row per stay. `sources` must already include `changed_stays`.

        Diagnoses, lab results and prescriptions are read only for the changed stays. The same patients' other stays
        keep those features, but their labels and history are recomputed. Returns the stays to rescore, with the
        `change` type, `changed_columns` for updates, and the new row (or the old row if the stay left the cohort).
        """
        changed_stays = materialize(changed_stays, "changed-stays")
        patients = self._patients_of(changed_stays)
        stays = prefilter_by_batch_keys(
            sources.admissions.select("subject_id", "dischtime"),
            patients,
            ["subject_id"],
        )
        before, incoming, history, _ = run_concurrently(
            changed_stays.sparkSession,
            [
                lambda: self._rows_of(patients),
                lambda: materialize(
                    self._with_own_features(changed_stays, sources), "arrived-stays"
                ),
                lambda: materialize(
                    join_skewed(stays, patients, ["subject_id"], "left_semi"),
                    "histories",
                ),
                lambda: self._owners.upsert(changed_stays),
            ],
        )
        current_stays = (
            before.join(changed_stays, "hadm_id", "left_anti")
            .select(*incoming.columns)
            .union(incoming)
        )
        after = join_feature_blocks(
            label_stays(current_stays),
            [compute_utilization_features(current_stays, history)],
        )
        diff = self._compare(before, after)
        self._apply(diff)

        old, new = col("old"), col("new")
        columns = [name for name in self.table.layout if name != "hadm_id"]
        changed_columns = array_join(
            all_matches({name: ~old[name].eqNullSafe(new[name]) for name in columns}),
            ",",
        )
        report_columns = alias_columns(
            change=_change_type(),
            changed_columns=when(old.isNotNull() & new.isNotNull(), changed_columns),
        )
        return diff.select(
            "hadm_id",
            *report_columns,
            *[coalesce(new, old)[name].alias(name) for name in columns],
        )

    def _with_own_features(
        self, admissions: DataFrame, sources: SourceTables
    ) -> DataFrame:
        """Filter `admissions` to eligible stays and add the features that do not depend on other stays."""
        fact_tables = ("diagnoses_icd", "labevents", "prescriptions")
        sources = sources.replacing(
            **{
                name: prefilter_by_batch_keys(sources[name], admissions, ["hadm_id"])
                for name in fact_tables
            }
        )
        stays = materialize(
            get_eligible_stays(admissions, sources.diagnoses_icd), "stays"
        )
        blocks = [
            comorbidity_features(stays, sources, self._categories),
            get_last_lab_values(stays, sources.labevents),
            summarize_medications(stays, sources.prescriptions),
            demographic_features(
                stays, prefilter_by_batch_keys(sources.patients, stays, ["subject_id"])
            ),
        ]
        return join_feature_blocks(stays, blocks)
