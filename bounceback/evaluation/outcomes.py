"""Join logged risk scores to observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from bounceback.concepts import LABEL
from bounceback.plans.splits import with_split


def get_latest_entries(risk_scores: DataFrame) -> DataFrame:
    """Return the latest valid log `entry` per model and stay, as a struct that sorts by scoring time.

    Risks outside [0, 1], such as percentages, are dropped rather than corrected and never supersede a valid entry.
    """
    return (
        risk_scores.where(col("risk").between(0.0, 1.0))
        .groupBy("model_name", "hadm_id")
        .agg(F.max(struct("scored_at", "score_id", "risk")).alias("entry"))
    )


def get_latest_scores(risk_scores: DataFrame) -> DataFrame:
    """Return the `risk` of each entry from `get_latest_entries`."""
    return get_latest_entries(risk_scores).select("model_name", "hadm_id", "entry.risk")


def join_outcomes(
    risk_scores: DataFrame,
    cohort: DataFrame,
    extra_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Join the latest scores to the cohort, adding the patient ID, discharge time, label, split and `extra_columns`."""
    return with_split(get_latest_scores(risk_scores).join(cohort, "hadm_id")).select(
        "model_name",
        "hadm_id",
        "subject_id",
        "dischtime",
        "risk",
        LABEL,
        "split",
        *extra_columns
    )
