"""The feature job: build the feature table from the export, the crosswalk and the saved cohort."""

import logging
import posixpath
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.audits.features import top_null_rates
from bounceback.concepts import COMORBIDITIES
from bounceback.plans.comorbidities import list_categories
from bounceback.plans.diagnoses import report_unmapped
from bounceback.plans.features import (
    join_feature_blocks,
    summarize_diagnosis_codes,
    build_non_diagnosis_blocks,
)
from bounceback.plans.labs import stay_results
from bounceback.plans.matching import Matching
from bounceback.session import run_concurrently
from bounceback.sources.export import get_export_path, open_csv_tables
from bounceback.sources.records import SourceTables
from bounceback.storage import files
from bounceback.storage.scratch import materialize, materialize_if_large
from bounceback.storage.tables import save_table

log = logging.getLogger(__name__)

# Required columns for each export table.
FEATURE_INPUTS = {
    "patients": ("subject_id", "gender", "anchor_age"),
    "admissions": ("subject_id", "dischtime"),
    "diagnoses_icd": ("hadm_id", "icd_code", "icd_version"),
    "labevents": ("hadm_id", "itemid", "charttime", "valuenum"),
    "prescriptions": ("hadm_id", "drug"),
}


def code_list_path(spark: SparkSession, crosswalk_path: str, table: str) -> str:
    """Return the path of a code list in the crosswalk's directory, preferring gzipped over plain CSV."""
    csv_path = posixpath.join(
        posixpath.dirname(crosswalk_path.rstrip("/")), f"{table}.csv"
    )
    return f"{csv_path}.gz" if files.exists(spark, f"{csv_path}.gz") else csv_path


def feature_input_paths(
    spark: SparkSession,
    export_dir: str,
    crosswalk_path: str,
    prefix_rules_path: str | None = None,
) -> dict[str, str]:
    """Return each input table's path. The two category tables are plain or gzipped CSVs next to the crosswalk."""
    paths = {table: get_export_path(export_dir, table) for table in FEATURE_INPUTS} | {
        "gem": crosswalk_path
    }
    paths |= {
        table: code_list_path(spark, crosswalk_path, table)
        for table in ("code_map", "comorbidity_rules")
    }
    if prefix_rules_path:
        del paths["code_map"]
        paths["prefix_rules"] = prefix_rules_path
    return paths


def load_inputs(
    spark: SparkSession,
    paths: Mapping[str, str],
    required_columns: Mapping[str, Sequence[str]] = FEATURE_INPUTS,
) -> SourceTables:
    """Load the required rows and columns of each input. Large CSVs are materialized to avoid repeated parsing."""
    sources = open_csv_tables(spark, paths, required_columns)
    sources.register_views(required_columns)
    pruned = {
        name: sources[name].select(*required_columns.get(name, ["*"])) for name in paths
    }
    pruned["labevents"] = stay_results(pruned["labevents"])
    parsed = run_concurrently(
        spark, [partial(materialize_if_large, pruned[name], name) for name in pruned]
    )
    return SourceTables.from_frames(**dict(zip(pruned, parsed, strict=True)))


def _log_profile(features: DataFrame, path: str) -> None:
    profile = top_null_rates(features).collect()
    log.info(
        "%s: %d rows, %d columns. Most often missing:",
        path,
        profile[0].n_rows,
        profile[0].n_columns,
    )
    for row in profile:
        log.info("  %-28s %.3f", row.column_name, row.null_rate or 0.0)


def run_feature_job(
    spark: SparkSession,
    export_dir: str,
    cohort_path: str,
    crosswalk_path: str,
    output_path: str,
    categories: Sequence[str] | None = COMORBIDITIES,
    prefix_rules_path: str | None = None,
    drug_edits: int = 0,
    real_words: Sequence[str] = (),
) -> DataFrame:
    """Join all features to a saved cohort, save the table and return the saved rows.

    `categories=None` flags every category in the rules table. Logs the unmapped diagnoses and the columns with
    the highest null rates. The inputs and `cohort` are registered as temporary views.

    A CSV file of `prefix` and `category` at `prefix_rules_path` replaces the code map, and `categories=None` includes
    its categories. `drug_edits` is the maximum edit distance for fuzzy matching drug names to a class's keywords;
    `real_words` are excluded from fuzzy matching. These three are saved with the table as its `Matching`.
    """
    sources = load_inputs(
        spark, feature_input_paths(spark, export_dir, crosswalk_path, prefix_rules_path)
    )
    matching_config = Matching(
        sources.prefix_rules if prefix_rules_path else None,
        drug_edits,
        tuple(real_words),
    )
    known_categories = sources.comorbidity_rules.select("category")
    if prefix_rules_path:
        known_categories = known_categories.union(
            sources.prefix_rules.select("category")
        )
    categories = categories or list_categories(known_categories)
    cohort = spark.read.parquet(cohort_path)
    cohort.createOrReplaceTempView("cohort")
    features = save_features(
        cohort, matching_config.apply(sources), output_path, categories
    )
    matching_config.save(spark, output_path)
    return features


def save_features(
    cohort: DataFrame,
    sources: SourceTables,
    output_path: str,
    categories: Sequence[str],
) -> DataFrame:
    """Build, save and profile the feature table as in `run_feature_job`, given a saved cohort and loaded inputs."""
    spark = cohort.sparkSession
    code_summary, other_blocks = run_concurrently(
        spark,
        [
            lambda: materialize(
                summarize_diagnosis_codes(cohort, sources, categories), "code-summaries"
            ),
            lambda: build_non_diagnosis_blocks(cohort, sources),
        ],
    )
    features, _ = run_concurrently(
        spark,
        [
            lambda: save_table(
                join_feature_blocks(
                    cohort, [code_summary.drop("n_unmapped"), *other_blocks]
                ),
                output_path,
            ),
            lambda: report_unmapped(code_summary, F.sum("n_unmapped")),
        ],
    )
    _log_profile(features, output_path)
    return features
