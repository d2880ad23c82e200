"""Weekly worklists that prioritize discharged patients for follow-up calls from the care team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, struct

from bounceback.functions.logic import alias_columns
from bounceback.functions.times import period_start
from bounceback.operators.ordered import WindowFrame, count_over, ordered_groups
from bounceback.operators.skew import spread
from bounceback.storage.scratch import materialize_if_large


def build_weekly_worklists(scores: DataFrame, patients_per_call: int = 10) -> DataFrame:
    """Select the top 1/`patients_per_call` of patients per model and week, ranked by their highest-risk stay."""
    priority = struct((-col("risk")).alias("negated_risk"), "hadm_id")
    patients = (
        scores.where(col("dischtime").isNotNull())
        .groupBy(
            "model_name",
            period_start("dischtime", "week").alias("week_start"),
            "subject_id",
        )
        .agg(F.min(priority).alias("priority"))
    )
    ranked = ordered_groups(
        materialize_if_large(patients, "weeks"),
        ["model_name", "week_start"],
        ["priority"],
    )
    return (
        ranked.fold(rank=count_over(), n_discharged=count_over(WindowFrame.ALL))
        .rows()
        .where(col("rank") <= ceil(col("n_discharged") / patients_per_call))
        .select(
            *["model_name", "week_start", "subject_id", "priority.hadm_id"],
            *alias_columns(
                risk=-col("priority.negated_risk"), rank=col("rank").cast("int")
            ),
            "n_discharged",
        )
    )


def save_worklists(worklists: DataFrame, path: str) -> None:
    """Write Parquet partitioned by week, overwriting only the partitions present in `worklists`."""
    # Salt by rank to distribute large worklists across write tasks; a small worklist produces a single file.
    salt = floor(col("rank") / 1_000_000)
    (
        spread(worklists, "week_start", salt)
        .write.partitionBy("week_start")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )
