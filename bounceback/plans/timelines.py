"""Temporal relationships between a patient's stays: overlaps, episodes and readmission chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct

from bounceback.concepts import LABEL
from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.operators.intervals import merge_intervals, find_overlapping_pairs
from bounceback.operators.ordered import WindowFrame, ordered_groups, sum_of


def _as_intervals(admissions: DataFrame, end: Column) -> DataFrame:
    return admissions.select(
        "subject_id", *alias_columns(id=col("hadm_id"), start=col("admittime"), end=end)
    )


def find_overlaps(admissions: DataFrame) -> DataFrame:
    """Find overlapping stay pairs per patient. The label counts them as readmissions; history features skip them."""
    first, second = col("first"), col("second")
    return find_overlapping_pairs(
        _as_intervals(admissions, col("dischtime")), ["subject_id"]
    ).select(
        *alias_columns(
            first_hadm_id=first["id"],
            second_hadm_id=second["id"],
            subject_id=col("subject_id"),
            overlap_start=second["start"],
            overlap_end=least(first["end"], second["end"]),
            contained=second["end"] <= first["end"],
        )
    )


def assign_episodes(admissions: DataFrame) -> DataFrame:
    """Assign each stay to an episode of overlapping or adjacent stays, so that transfers can be identified.

    A stay whose discharge time is null or precedes its admission is treated as ending at admission.
    """
    stay_intervals = _as_intervals(admissions, greatest("admittime", "dischtime"))
    return merge_intervals(stay_intervals, ["subject_id"]).select(
        *alias_columns(
            hadm_id=col("id"),
            subject_id=col("subject_id"),
            episode_id=col("run_id"),
            episode_start=col("run_start"),
            episode_end=col("run_end"),
            n_stays=col("run_size"),
        )
    )


def find_readmission_chains(cohort: DataFrame) -> DataFrame:
    """Return one row per chain of consecutive readmissions.

    A stay not followed by a readmission ends its chain, so the running count of earlier such stays is the chain ID.
    """
    timelines = ordered_groups(
        cohort.select("subject_id", "hadm_id", "admittime", LABEL),
        ["subject_id"],
        ["admittime", "hadm_id"],
    )
    sort_key = struct("admittime", "hadm_id")
    return (
        timelines.fold(chains_ended=sum_of(1 - col(LABEL), WindowFrame.BEFORE))
        .rows()
        .groupBy("subject_id", zero_if_null("chains_ended"))
        .agg(
            *alias_columns(
                first=F.min(sort_key),
                last=F.max(sort_key),
                n_readmissions=count("*") - 1,
            )
        )
        .where(col("n_readmissions") > 0)
        .select(
            col("first.hadm_id").alias("index_hadm_id"),
            "subject_id",
            col("last.hadm_id").alias("last_hadm_id"),
            col("first.admittime").alias("first_admittime"),
            col("last.admittime").alias("last_admittime"),
            "n_readmissions",
        )
    )
