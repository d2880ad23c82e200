"""The cohort job: build labelled stays from the hospital's export or warehouse."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from bounceback.audits.cohort import value_counts
from bounceback.concepts import DIABETES, DIABETES_STRICT, CohortRules
from bounceback.plans.cohort import (
    STAY_COLUMNS,
    build_cohort,
    sort_by_patient_timeline,
    summarize_cohort,
)
from bounceback.sources.export import open_export
from bounceback.sources.records import SourceTables
from bounceback.storage.releases import Publication
from bounceback.storage.tables import save_table

log = logging.getLogger(__name__)

# Required columns for each export table.
COHORT_INPUTS = {
    "admissions": (
        *STAY_COLUMNS,
        "deathtime",
        "hospital_expire_flag",
        "discharge_location",
    ),
    "diagnoses_icd": ("subject_id", "hadm_id", "icd_code", "icd_version"),
}

# If the stay count drops by more than this fraction of the published cohort, the export is probably truncated.
MAX_LOSS = 0.2


def run_cohort_job(
    spark: SparkSession,
    export_dir: str,
    output_path: str,
    rules: CohortRules = DIABETES,
) -> DataFrame:
    """Build the cohort from a CSV export, save it in timeline order, log its size and return the saved rows.

    Both input tables are registered as temporary views.
    """
    sources = open_export(spark, export_dir, COHORT_INPUTS)
    sources.register_views(COHORT_INPUTS)
    cohort = build_cohort(sources.admissions, sources.diagnoses_icd, rules)
    saved = save_table(sort_by_patient_timeline(cohort), output_path)
    n_stays, n_patients, _, rate = summarize_cohort(saved, rules.label).first()
    formatted_rate = "undefined" if rate is None else f"{rate:.3f}"
    log.info(
        "%s: %d stays of %d patients, readmission rate %s",
        output_path,
        n_stays,
        n_patients,
        formatted_rate,
    )
    return saved


def check_cohort(
    written: DataFrame, published: DataFrame | None, max_loss: float = MAX_LOSS
) -> str | None:
    """Validate a cohort before it replaces the published one. Return an error message, or None if it is valid."""
    n_rows, n_stays = written.agg(count("*"), count_distinct("hadm_id")).first()
    if n_rows > n_stays:
        return f"{n_rows - n_stays} rows repeat a stay or lack its id"
    if published is not None and n_stays < (1 - max_loss) * (
        n_published := published.count()
    ):
        return f"it would shrink from {n_published} to {n_stays} stays"
    return None


def publish_cohort(
    sources: SourceTables,
    name: str,
    rules: CohortRules = DIABETES,
    max_loss: float = MAX_LOSS,
) -> DataFrame:
    """Build the cohort and, if it passes `check_cohort`, publish it as the catalog view `name`. Return its rows.

    Unlike an overwritten path, the view keeps serving the previous cohort while this runs and if it fails.
    """
    cohort = sort_by_patient_timeline(
        build_cohort(sources.admissions, sources.diagnoses_icd, rules)
    )
    return Publication(cohort.sparkSession, name).publish(
        cohort, check=partial(check_cohort, max_loss=max_loss)
    )


def warehouse_cohort(
    spark: SparkSession, schema: str, rules: CohortRules = DIABETES_STRICT
) -> DataFrame:
    """Build the cohort from catalog tables, in timeline order. By default, stays must have a discharge location."""
    sources = SourceTables.from_catalog(spark, schema)
    return sort_by_patient_timeline(
        build_cohort(sources.admissions, sources.diagnoses_icd, rules)
    )


def discharge_locations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the export's admissions by discharge location, for checking the death and hospice patterns."""
    sources = open_export(spark, export_dir, {"admissions": ["discharge_location"]})
    return value_counts(sources.admissions, "discharge_location")
