"""End-to-end jobs that run on a directory of Parquet tables.

Output tables are written to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bounceback.concepts import COMORBIDITIES, LIVER_DISEASE, MAX_DRUG_EDITS
from bounceback.jobs.admissions import AdmissionsStore, ingest_deliveries
from bounceback.jobs.cohort import publish_cohort
from bounceback.jobs.hindsight import audit_hindsight
from bounceback.jobs.lab_cleaning import clean_results
from bounceback.jobs.late_labs import LastValueStore, split_by_storetime
from bounceback.jobs.recovery import recover_misspelt_drugs
from bounceback.jobs.refresh import CohortStore, FeatureStore
from bounceback.jobs.scoring import run_scoring_job, run_training_job
from bounceback.jobs.staging import write_sample_export
from bounceback.jobs.warehouse import Warehouse
from bounceback.operators.stacking import union_by_name
from bounceback.plans.cohort import get_eligible_stays, summarize_cohort
from bounceback.plans.features import (
    join_feature_blocks,
    comorbidity_features,
    compare_features,
)
from bounceback.plans.matching import Matching
from bounceback.plans.medications import summarize_medications
from bounceback.plans.prefix_rules import build_rules_from_code_map
from bounceback.plans.study_data import StudyData
from bounceback.session import run_concurrently
from bounceback.sources.deliveries import get_accepted_stays, parse_deliveries
from bounceback.sources.records import SourceTables
from bounceback.storage.releases import Publication, create_schema
from bounceback.storage.scratch import generate_scratch_path, materialize
from bounceback.storage.tables import save_table


def _create_schema(spark: SparkSession, output_dir: str | None) -> str:
    schema = f"bounceback_{uuid.uuid4().hex}"
    create_schema(spark, schema, output_dir or generate_scratch_path(spark, "schema"))
    return schema


def demo_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all records for a sample of 100 patients to CSV and return row counts per patient."""
    export_dir = output_dir or generate_scratch_path(spark, "demo")
    return write_sample_export(
        spark, StudyData.from_parquet(spark, data_dir), export_dir
    )


def ingest_admission_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered admissions files, save accepted and rejected lines, and return each line's status."""
    lines = StudyData.from_parquet(spark, data_dir).admission_lines
    return ingest_deliveries(
        lines, output_dir or generate_scratch_path(spark, "ingest")
    )


def upsert_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the `admissions` table and return the updated table."""
    data = StudyData.from_parquet(spark, data_dir)
    store = AdmissionsStore(
        spark, f"{output_dir or generate_scratch_path(spark, 'upsert')}/admissions"
    )
    parsed, _ = run_concurrently(
        spark,
        [
            lambda: parse_deliveries(data.admission_lines),
            lambda: store.initialize(data.admissions),
        ],
    )
    store.merge(get_accepted_stays(parsed))
    return store.read()


def refresh_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the `cohort` table from the deliveries and return the changed rows."""
    data = StudyData.from_parquet(spark, data_dir)
    base_dir = output_dir or generate_scratch_path(spark, "refresh")
    store = CohortStore(spark, f"{base_dir}/cohort")
    merged, _ = run_concurrently(
        spark,
        [
            lambda: upsert_admissions(spark, data_dir, base_dir),
            lambda: store.initialize(data.cohort),
        ],
    )
    delivered = materialize(
        merged.where(col("source_line_id").isNotNull()), "delivered-stays"
    )
    return store.refresh(delivered, get_eligible_stays(delivered, data.diagnoses_icd))


def refresh_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the `features` table from the deliveries and return the changed stays and columns."""
    data = StudyData.from_parquet(spark, data_dir)
    base_dir = output_dir or generate_scratch_path(spark, "refresh")
    store = FeatureStore(spark, f"{base_dir}/features")

    def initialize_store() -> None:
        if not store.table.exists():
            store.initialize(data.build_features(), data.admissions)

    merged, _ = run_concurrently(
        spark, [lambda: upsert_admissions(spark, data_dir, base_dir), initialize_store]
    )
    return store.refresh(
        merged.where(col("source_line_id").isNotNull()),
        data.replacing(admissions=merged),
    )


def clean_lab_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save deduplicated, unit-normalised lab results, quarantine invalid ones, and return their statuses."""
    labevents = StudyData.from_parquet(spark, data_dir).labevents
    return clean_results(
        labevents, output_dir or generate_scratch_path(spark, "clean-labs")
    )


def merge_late_labs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest lab values as of discharge, merge in late-arriving results, and return the table."""
    data = StudyData.from_parquet(spark, data_dir)
    on_time_labs, late_labs = split_by_storetime(data.stays, data.labevents)
    store = LastValueStore(
        spark, output_dir or generate_scratch_path(spark, "last-values")
    )
    store.initialize(on_time_labs)
    store.merge(late_labs)
    return store.read()


def batch_risk_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the feature table and a calibrated logistic model, then reload both to score every stay."""
    base_dir = output_dir or generate_scratch_path(spark, "scoring")
    features_path, model_path, risks_path = (
        f"{base_dir}/{name}" for name in ("features", "model", "risks")
    )
    save_table(StudyData.from_parquet(spark, data_dir).build_features(), features_path)
    run_training_job(spark, features_path, model_path)
    return run_scoring_job(spark, model_path, features_path, risks_path)


def hindsight_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the features as of discharge and report how much leakage from later records shifts each risk score."""
    data = StudyData.from_parquet(spark, data_dir)
    base_dir = output_dir or generate_scratch_path(spark, "hindsight")
    features_path, model_path, as_of_path = (
        f"{base_dir}/{name}" for name in ("features", "model", "features_at_discharge")
    )
    save_table(data.build_features(), features_path)
    run_training_job(spark, features_path, model_path)
    return audit_hindsight(spark, data, features_path, model_path, as_of_path)


def misspelt_drug_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save misspelt diabetes drug names for review and return corrected medication flags for each cohort stay."""
    data = StudyData.from_parquet(spark, data_dir)
    base_dir = output_dir or generate_scratch_path(spark, "misspellings")
    return recover_misspelt_drugs(
        data.stays, data.prescriptions, f"{base_dir}/misspelt_names"
    )


def recovered_feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays whose features change with fuzzy drug matching and prefix-based categories, including liver disease."""
    data = StudyData.from_parquet(spark, data_dir)
    stays = materialize(data.stays.select("hadm_id"), "stays")

    def build_features(sources: SourceTables) -> DataFrame:
        flags = comorbidity_features(
            stays, sources, sorted([*COMORBIDITIES, *LIVER_DISEASE])
        )
        return join_feature_blocks(
            stays, [flags, summarize_medications(stays, sources.prescriptions)]
        )

    recovered_sources = Matching(
        build_rules_from_code_map(data.code_map, LIVER_DISEASE), MAX_DRUG_EDITS
    ).apply(data)
    exact_features = build_features(data)
    changes = compare_features(
        exact_features, build_features(recovered_sources), exact_features.columns
    )
    return changes.where(col("changed_columns") != "").select(
        "hadm_id", "changed_columns"
    )


def warehouse_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the source tables into a new schema, bucketed by stay, then build and publish the feature table."""
    warehouse = Warehouse(spark, _create_schema(spark, output_dir))
    warehouse.load(SourceTables.from_parquet(spark, data_dir))
    return warehouse.build_features()


def republish_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohort as a view, republish it after upserting the deliveries, and summarise both releases."""
    data = SourceTables.from_parquet(spark, data_dir)
    base_dir = output_dir or generate_scratch_path(spark, "releases")
    view = Publication(spark, f"{_create_schema(spark, base_dir)}.cohort")
    merged, _ = run_concurrently(
        spark,
        [
            lambda: upsert_admissions(spark, data_dir, base_dir),
            lambda: publish_cohort(data, view.name),
        ],
    )
    publish_cohort(data.replacing(admissions=merged), view.name)
    current_release = view.current()
    return union_by_name(
        summarize_cohort(spark.table(view.table_name(release))).select(
            lit(number).alias("release_number"),
            lit(release == current_release).alias("is_current"),
            "*",
        )
        for number, release in enumerate(view.releases(), 1)
    )
