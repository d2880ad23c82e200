"""End-to-end pipeline from a hospital export to risk scores, with both batch and streaming scoring of discharges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, when

from bounceback.functions.logic import any_of
from bounceback.jobs.cohort import COHORT_INPUTS
from bounceback.jobs.features import (
    FEATURE_INPUTS,
    code_list_path,
    feature_input_paths,
    load_inputs,
    save_features,
)
from bounceback.jobs.scoring import run_scoring_job, run_training_job
from bounceback.plans.cohort import build_cohort, sort_by_patient_timeline
from bounceback.plans.comorbidities import (
    extend_code_map,
    flag_names,
    flagged_categories,
    list_categories,
)
from bounceback.plans.features import join_feature_blocks
from bounceback.session import run_concurrently
from bounceback.sources.export import read_csv
from bounceback.sources.records import SourceTables
from bounceback.storage.scratch import materialize, create_scratch_folder
from bounceback.storage.tables import save_table
from bounceback.streaming.feeds import read_feed
from bounceback.streaming.scoring import build_scoring_job, build_stay_lookups


def _load_records(
    spark: SparkSession,
    export_dir: str,
    crosswalk_path: str,
    extra_categories: Mapping[str, Sequence[str]],
) -> SourceTables:
    """Load the cohort, feature and streaming inputs together, so each large file is parsed only once."""
    sources = load_inputs(
        spark,
        feature_input_paths(spark, export_dir, crosswalk_path),
        FEATURE_INPUTS | COHORT_INPUTS,
    )
    if not extra_categories:
        return sources
    path = code_list_path(spark, crosswalk_path, "d_icd_diagnoses")
    icd_codes = read_csv(spark, path, "d_icd_diagnoses", ["icd_code", "icd_version"])
    return sources.replacing(
        code_map=materialize(
            extend_code_map(sources.code_map, icd_codes, extra_categories), "code-map"
        )
    )


def _replay_as_stream(admissions: DataFrame, n_batches: int) -> DataFrame:
    """Replay all admissions as an out-of-order stream, with one file per core in each micro-batch."""
    spark = admissions.sparkSession
    files_per_batch = spark.sparkContext.defaultParallelism
    feed_dir = create_scratch_folder(
        spark,
        "feed",
        admissions.repartition(n_batches * files_per_batch, "hadm_id").write.parquet,
    )
    return read_feed(spark, "admissions", feed_dir, files_per_batch)


def _score_as_stream(
    discharges: DataFrame,
    sources: SourceTables,
    lookups: Mapping[str, DataFrame],
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Run the streaming scoring job on the discharges and save its final table."""
    spark = discharges.sparkSession

    def replay(scratch_dir: str) -> None:
        job = build_scoring_job(
            discharges, sources, model_path, f"{scratch_dir}/risks", lookups
        )
        save_table(job.catch_up(), output_path)

    create_scratch_folder(spark, "replay", replay)
    return spark.read.parquet(output_path)


def _category_list(categories: Sequence[str]) -> Column:
    """Return a stay's flagged categories, comma-separated, or null if all flags are null (no translated diagnosis)."""
    has_codes = any_of(
        col(flag).isNotNull() for flag in flag_names(categories).values()
    )
    return when(
        has_codes, array_join(flagged_categories(categories).cast("array<string>"), ",")
    )


def run_export_to_risks(
    spark: SparkSession,
    export_dir: str,
    crosswalk_path: str,
    output_dir: str,
    extra_categories: Mapping[str, Sequence[str]] | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Train and calibrate a model on all comorbidity categories, then score each stay in batch and streaming mode.

    Categories come from the rules table and from `extra_categories`, which maps names to ICD-10 code prefixes. The
    code lists must be in the same directory as the crosswalk; `d_icd_diagnoses` is only needed for extra categories.
    Both scorers load the saved model, and the streaming job reads its categories from it, so matching scores confirm
    that the model is ready for a live feed.

    Saves `cohort`, `features`, `model`, `batch_risks`, `stream_risks` and `risks` under `output_dir`. Returns
    `risks`, which holds each cohort stay's `categories`, `batch_risk` and `stream_risk`.
    """
    extra_categories = extra_categories or {}
    sources = _load_records(spark, export_dir, crosswalk_path, extra_categories)
    categories = sorted(
        {*list_categories(sources.comorbidity_rules), *extra_categories}
    )
    cohort_path, features_path, model_path = (
        f"{output_dir}/{name}" for name in ("cohort", "features", "model")
    )
    cohort = save_table(
        sort_by_patient_timeline(
            build_cohort(sources.admissions, sources.diagnoses_icd)
        ),
        cohort_path,
    )
    features = save_features(cohort, sources, features_path, categories)
    # Training is a sequence of short jobs that leave executors idle, so prepare the streaming inputs concurrently.
    _, discharges, lookups = run_concurrently(
        spark,
        [
            lambda: run_training_job(spark, features_path, model_path),
            lambda: _replay_as_stream(sources.admissions, n_batches),
            lambda: build_stay_lookups(sources),
        ],
    )
    batch_scores, stream_scores = run_concurrently(
        spark,
        [
            lambda: run_scoring_job(
                spark, model_path, features_path, f"{output_dir}/batch_risks"
            ),
            lambda: _score_as_stream(
                discharges, sources, lookups, model_path, f"{output_dir}/stream_risks"
            ),
        ],
    )
    risks = [
        scores.select("hadm_id", col("risk").alias(name))
        for name, scores in {
            "batch_risk": batch_scores,
            "stream_risk": stream_scores,
        }.items()
    ]
    stays = features.select("hadm_id", _category_list(categories).alias("categories"))
    return save_table(join_feature_blocks(stays, risks), f"{output_dir}/risks")
