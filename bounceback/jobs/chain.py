"""Run the cohort and feature jobs as a single resumable pipeline."""

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from bounceback.concepts import COMORBIDITIES, LABEL
from bounceback.jobs.cohort import COHORT_INPUTS, run_cohort_job
from bounceback.jobs.features import feature_input_paths, run_feature_job
from bounceback.sources.export import get_export_path
from bounceback.storage import files
from bounceback.storage.tables import create_literal_df

_REPORT_SCHEMA = (
    "stage string, action string, n_rows bigint, n_columns int, n_patients bigint, n_readmitted bigint,"
    " n_null_cells bigint"
)


def _run_stage(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    build: Callable[[], DataFrame],
    settings: object = None,
) -> tuple:
    """Build the output unless it was already completed from the same inputs. Return the action and summary stats.

    The success marker is written last and fingerprints the inputs and settings, so partial or stale output is rebuilt.
    """
    settings_hash = hashlib.sha256(json.dumps(settings).encode()).hexdigest()[:16]
    marker = (
        f"{output}/_FINISHED-{files.fingerprint_files(spark, inputs)}-{settings_hash}"
    )
    if files.exists(spark, marker):
        action, df = "reused", spark.read.parquet(output)
    else:
        action, df = "built", build()
        files.create_marker(spark, marker)
    stats = df.agg(
        count("*"),
        lit(len(df.columns)),
        count_distinct("subject_id"),
        count_if(col(LABEL) == 1),
        count("*") * len(df.columns) - sum(count(name) for name in df.columns),
    )
    return action, *stats.first()


def run_chain(
    spark: SparkSession,
    export_dir: str,
    crosswalk_path: str,
    output_dir: str,
    stop_after_cohort: bool = False,
    categories: Sequence[str] | None = COMORBIDITIES,
    prefix_rules_path: str | None = None,
    drug_edits: int = 0,
    real_words: Sequence[str] = (),
) -> DataFrame:
    """Write `cohort` and then `features` under `output_dir`, skipping stages completed by a previous run.

    Returns one row per stage: whether it was `built`, `reused` or `stopped`, and a summary of its table.
    The last four arguments are passed to `run_feature_job`. Changing any of them, or the rules, rebuilds the features.
    """
    cohort_path = f"{output_dir}/cohort"
    features_path = f"{output_dir}/features"
    cohort_report = _run_stage(
        spark,
        [get_export_path(export_dir, table) for table in COHORT_INPUTS],
        cohort_path,
        lambda: run_cohort_job(spark, export_dir, cohort_path),
    )
    feature_report = ("stopped", None, None, None, None, None)
    if not stop_after_cohort:
        settings = categories, prefix_rules_path, drug_edits, real_words
        feature_report = _run_stage(
            spark,
            [
                cohort_path,
                *feature_input_paths(
                    spark, export_dir, crosswalk_path, prefix_rules_path
                ).values(),
            ],
            features_path,
            lambda: run_feature_job(
                spark, export_dir, cohort_path, crosswalk_path, features_path, *settings
            ),
            settings,
        )
    return create_literal_df(
        spark,
        [("cohort", *cohort_report), ("features", *feature_report)],
        _REPORT_SCHEMA,
    )
