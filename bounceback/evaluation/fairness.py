"""Fairness and error analysis by demographic subgroup, risk decile, comorbidity and medication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    posexplode,
    try_divide,
)

from bounceback.concepts import (
    FLAG_THRESHOLD,
    LABEL,
    SMALL_GROUP_STAYS,
    SUBGROUP_DIMENSIONS,
)
from bounceback.evaluation.metrics import compute_metrics, reliability, squared_error
from bounceback.functions.logic import all_matches, explode_rows, alias_columns
from bounceback.functions.numeric import wilson_interval
from bounceback.operators.ordered import WindowFrame, ordered_groups, sum_of
from bounceback.plans.features import get_flag_columns
from bounceback.storage.scratch import materialize_if_large

_GROUP = ["model_name", "dimension", "subgroup"]


def _explode_subgroups(scores: DataFrame, with_overall: bool) -> DataFrame:
    groups = {dimension: col(dimension) for dimension in SUBGROUP_DIMENSIONS}
    if with_overall:
        groups["all"] = lit("all")
    memberships = explode_rows(
        {"dimension": lit(name), "subgroup": value} for name, value in groups.items()
    )
    return scores.select("model_name", "subject_id", "risk", LABEL, memberships)


def performance_by_subgroup(
    scores: DataFrame, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Compute each model's error rates, discrimination and calibration per subgroup and overall."""
    subgroup_scores = _explode_subgroups(
        materialize_if_large(scores, "scores"), with_overall=True
    )
    patient_counts = subgroup_scores.groupBy(*_GROUP).agg(
        count_distinct("subject_id").alias("n_patients")
    )
    return (
        compute_metrics(subgroup_scores, _GROUP, threshold)
        .join(patient_counts, _GROUP)
        .select(
            *_GROUP,
            *["n_stays", "n_patients", "n_readmitted", "mean_risk", "brier", "auc"],
            *["false_negative_rate", "false_positive_rate"],
            (col("n_stays") < SMALL_GROUP_STAYS).alias("small_group"),
        )
    )


def reliability_by_subgroup(scores: DataFrame) -> DataFrame:
    """Build reliability tables per subgroup, with 95% Wilson intervals to show the uncertainty in small bins."""
    low, high = wilson_interval(col("n_readmitted"), col("n_stays"))
    bins = reliability(_explode_subgroups(scores, with_overall=False), _GROUP)
    return bins.withColumns({"rate_low": low, "rate_high": high}).drop("n_readmitted")


def comorbidity_by_decile(
    scores: DataFrame, comorbidity_counts: DataFrame
) -> DataFrame:
    """Summarize outcomes and comorbidities by race within each model's risk deciles.

    If one group is sicker at the same risk, the score understates its need. Tied risks share a decile.
    """
    aggregations = {
        "n_stays": count("*"),
        "risks": F.sum("risk"),
        "readmissions": F.sum(LABEL),
        "n_coded": count("n_comorbidities"),
        "comorbidities": F.sum("n_comorbidities"),
    }
    group_totals = (
        scores.join(comorbidity_counts, "hadm_id", "left")
        .groupBy("model_name", "risk", "race")
        .agg(*alias_columns(**aggregations))
    )
    cumulative = ordered_groups(
        materialize_if_large(group_totals, "risk-cells"),
        ["model_name"],
        ["risk", "race"],
    ).fold(stays_so_far=sum_of("n_stays"), all_stays=sum_of("n_stays", WindowFrame.ALL))
    n_lower = F.min(col("stays_so_far") - col("n_stays")).over(
        Window.partitionBy("model_name", "risk")
    )
    return (
        cumulative.rows()
        .withColumn("decile", (1 + floor(10 * n_lower / col("all_stays"))).cast("int"))
        .groupBy("model_name", "decile", "race")
        .agg(
            *alias_columns(
                n_stays=F.sum("n_stays"),
                mean_risk=F.sum("risks") / F.sum("n_stays"),
                observed_rate=F.sum("readmissions") / F.sum("n_stays"),
                n_coded=F.sum("n_coded"),
                mean_comorbidities=try_divide(F.sum("comorbidities"), F.sum("n_coded")),
            )
        )
    )


def errors_by_slice(scores: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Compute each model's error metrics for every comorbidity or drug flag in `scores` and every pair of flags.

    Stays are pre-aggregated to one row per flag combination, at most 2**len(flags) per model. Only those rows
    are exploded into slices.
    """
    aggregations = {
        "n_stays": count("*"),
        "risks": F.sum("risk"),
        "readmissions": F.sum(LABEL),
        "errors": F.sum(squared_error()),
        "n_missed": count_if((col(LABEL) == 1) & (col("risk") < threshold)),
    }
    flags = get_flag_columns(scores)
    model_window = Window.partitionBy("model_name")
    active_flags = all_matches({flag: col(flag) for flag in sorted(flags)})
    remaining_flags_with_null = array_append(
        F.slice("pattern", col("position") + 2, len(flags)), None
    )
    brier = F.sum("errors") / F.sum("n_stays")
    return (
        scores.groupBy("model_name", active_flags.alias("pattern"))
        .agg(*alias_columns(**aggregations))
        .withColumn(
            "model_brier",
            F.sum("errors").over(model_window) / F.sum("n_stays").over(model_window),
        )
        .select("*", posexplode("pattern").alias("position", "flag_a"))
        .withColumn("flag_b", explode(remaining_flags_with_null))
        .groupBy("model_name", "flag_a", "flag_b")
        .agg(
            *alias_columns(
                n_stays=F.sum("n_stays"),
                mean_risk=F.sum("risks") / F.sum("n_stays"),
                observed_rate=F.sum("readmissions") / F.sum("n_stays"),
                brier=brier,
                brier_ratio=try_divide(brier, F.max("model_brier")),
                n_missed=F.sum("n_missed"),
                small_group=F.sum("n_stays") < SMALL_GROUP_STAYS,
            )
        )
    )
