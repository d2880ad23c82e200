"""Catalog schema for repeatedly rebuilding the feature table without shuffling the large fact tables.

Diagnoses, lab results, prescriptions, the cohort and all feature blocks are co-bucketed by stay. Each task computes a
block from one bucket of each input, and the blocks are combined with bucketed joins. Only patient-level steps shuffle,
and they shuffle stays rather than fact rows. Every table is a `Publication`, so readers never see a partial write.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bounceback.concepts import COMORBIDITIES, DIABETES, CohortRules
from bounceback.jobs.cohort import check_cohort
from bounceback.operators.bloom import Join
from bounceback.operators.buckets import (
    Bucketing,
    get_bucket_count,
    overflow_table_name,
)
from bounceback.operators.skew import join_skewed, get_shuffle_partitions
from bounceback.plans.cohort import build_cohort
from bounceback.plans.comorbidities import flag_comorbidities
from bounceback.plans.demographics import demographic_features
from bounceback.plans.features import join_feature_blocks, get_translated_diagnoses
from bounceback.plans.history import compute_utilization_features
from bounceback.plans.labs import get_last_lab_values
from bounceback.plans.medications import summarize_medications
from bounceback.session import run_concurrently
from bounceback.sources.records import SourceTables
from bounceback.sources.schemas import CLUSTERINGS, HOSPITAL_TABLES
from bounceback.storage.releases import Publication, create_schema, write_plain
from bounceback.storage.scratch import materialize

SOURCES = (*HOSPITAL_TABLES, "gem", "code_map", "comorbidity_rules")
FACTS = ("diagnoses_icd", "labevents", "prescriptions")


@dataclass(frozen=True)
class Block:
    """Feature block definition: its input tables (primary table first), build function and `settings`."""

    inputs: tuple[str, ...]
    build: Callable[[DataFrame, SourceTables, Join], DataFrame]
    settings: Sequence[str] = ()


def feature_blocks(categories: Sequence[str] = COMORBIDITIES) -> dict[str, Block]:
    """Return the feature block definitions in the feature table's column order."""

    def build_comorbidities(
        stays: DataFrame, sources: SourceTables, join: Join
    ) -> DataFrame:
        codes = get_translated_diagnoses(sources).select("hadm_id", "icd10_code")
        stay_codes = join(codes, stays.select("hadm_id"), ["hadm_id"], "left_semi")
        return flag_comorbidities(
            stay_codes, sources.code_map, sources.comorbidity_rules, categories
        )

    return {
        "comorbidities": Block(
            ("diagnoses_icd", "gem", "code_map", "comorbidity_rules"),
            build_comorbidities,
            categories,
        ),
        "labs": Block(
            ("labevents",),
            lambda stays, sources, join: get_last_lab_values(
                stays, sources.labevents, join=join
            ),
        ),
        "medications": Block(
            ("prescriptions",),
            lambda stays, sources, join: summarize_medications(
                stays, sources.prescriptions, join=join
            ),
        ),
        "history": Block(
            ("admissions",),
            lambda stays, sources, _: compute_utilization_features(
                stays, sources.admissions
            ),
        ),
        "demographics": Block(
            ("patients",),
            lambda stays, sources, _: demographic_features(stays, sources.patients),
        ),
    }


class Warehouse:
    """Manage the source tables, `cohort`, `block_<name>` and `features` as views in one schema, created if missing.

    Choose `n_buckets` so that one bucket of lab results is a suitable size for a single task. It defaults to the
    bucket count of the existing tables or, if there are none, the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        location: str | None = None,
        n_buckets: int | None = None,
    ):
        self.spark, self.schema = spark, schema
        create_schema(spark, schema, location)
        bucket_counts = (
            get_bucket_count(spark, self[table].table_name())
            for table in FACTS
            if self[table].current()
        )
        self._buckets = Bucketing(
            "hadm_id", n_buckets or next(bucket_counts, get_shuffle_partitions(spark))
        )

    def __getitem__(self, table: str) -> Publication:
        return Publication(self.spark, f"{self.schema}.{table}")

    def load(self, sources: SourceTables, tables: Iterable[str] = SOURCES) -> None:
        """Replace the given source tables. This is the only step that shuffles the fact tables."""

        def load_table(table: str) -> None:
            bucketing = Bucketing(
                "hadm_id", self._buckets.n_buckets, CLUSTERINGS.get(table)
            )
            self[table].publish(
                sources[table], bucketing.write_split if table in FACTS else write_plain
            )

        run_concurrently(self.spark, [partial(load_table, table) for table in tables])

    def build_cohort(self, rules: CohortRules = DIABETES) -> DataFrame:
        """Publish the cohort, reusing the current release if the rules and source tables are unchanged."""
        view = self["cohort"]
        lineage = self._origin(["admissions", "diagnoses_icd"], rules)
        if view.note() == lineage:
            return view.read()
        sources = SourceTables.from_catalog(self.spark, self.schema)
        stays = self._buckets.deal(
            build_cohort(sources.admissions, sources.diagnoses_icd, rules)
        )
        return view.publish(
            stays, self._buckets.write, partial(check_cohort, max_loss=1.0), lineage
        )

    def plan_block(self, block: Block) -> tuple[DataFrame, DataFrame | None]:
        """Return a block's bucketed rows and its rows for hot stays in the overflow table (None if there are none)."""
        sources = SourceTables.from_catalog(self.spark, self.schema)
        cohort = self["cohort"].read()
        if (primary_input := block.inputs[0]) not in FACTS:
            return self._buckets.deal(block.build(cohort, sources, join_skewed)), None
        table = self[primary_input].table_name()
        bucketed = self.spark.table(table)
        overflow = self.spark.table(overflow_table_name(table)).dropna(subset="hadm_id")
        rows = block.build(
            cohort,
            sources.replacing(**{primary_input: bucketed}),
            lambda left, *args: left.join(*args),
        )
        if overflow.isEmpty():
            return rows, None
        hot_stays = materialize(
            cohort.join(overflow.select("hadm_id").distinct(), "hadm_id", "left_semi"),
            "hot-stays",
        )
        return rows, block.build(
            hot_stays, sources.replacing(**{primary_input: overflow}), join_skewed
        )

    def build_features(
        self, rules: CohortRules = DIABETES, categories: Sequence[str] = COMORBIDITIES
    ) -> DataFrame:
        """Publish the feature table, rerunning only the steps whose inputs or settings changed since the last build."""
        cohort = self.build_cohort(rules)
        blocks = {
            f"block_{name}": block for name, block in feature_blocks(categories).items()
        }
        block_dfs = run_concurrently(
            self.spark, [partial(self._build_block, *entry) for entry in blocks.items()]
        )
        view = self["features"]
        lineage = self._origin(["cohort", *blocks])
        if view.note() == lineage:
            return view.read()
        return view.publish(
            join_feature_blocks(cohort, block_dfs), self._buckets.write, note=lineage
        )

    def _build_block(self, table: str, block: Block) -> DataFrame:
        view = self[table]
        lineage = self._origin(["cohort", *block.inputs], list(block.settings))
        if view.note() == lineage:
            return view.read()
        rows, hot_rows = self.plan_block(block)
        return view.publish(
            rows, partial(self._buckets.write, extra=hot_rows), note=lineage
        )

    def _origin(self, tables: Iterable[str], settings: object = None) -> str:
        """Return a lineage string identifying the current input releases and the build settings."""
        return ", ".join(
            [*(self[table].table_name() for table in tables), repr(settings)]
        )
