"""Audits of how the eligibility rules and label definition affect the study cohort."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    product,
    try_divide,
    when,
)

from bounceback.concepts import (
    DIABETES,
    DIABETES_STRICT,
    LABEL,
    SMALL_GROUP_STAYS,
    SUBGROUP_DIMENSIONS,
    CohortRules,
)
from bounceback.functions.clinical import (
    discharge_conditions,
    is_qualifying_code,
    normalised_code,
    returned_within,
)
from bounceback.functions.logic import any_of, explode_rows, first_match, alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.functions.times import calendar_days
from bounceback.operators.ordered import WindowFrame, min_of, ordered_groups
from bounceback.operators.skew import join_skewed
from bounceback.plans.cohort import can_return, mark_qualifying, qualifying_stays
from bounceback.plans.demographics import with_subgroups
from bounceback.storage.scratch import materialize_if_large


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort value counts by `n` descending, breaking ties on the remaining columns."""
    return counts.orderBy(desc("n"), *counts.drop("n").columns)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count `n` for each value of a column, including null, most frequent first."""
    return sort_by_frequency(df.groupBy(column).agg(count("*").alias("n")))


def evaluate_eligibility(
    admissions: DataFrame, diagnoses: DataFrame, rules: CohortRules = DIABETES
) -> DataFrame:
    """Evaluate each cohort rule per admission. `excluded_by` is the first failed rule, or null if eligible."""
    checks = {"diabetic": col("qualifies"), **discharge_conditions(rules)}
    rule_results = {
        rule: condition.eqNullSafe(True) for rule, condition in checks.items()
    }
    return (
        mark_qualifying(admissions, qualifying_stays(diagnoses, rules))
        .select("hadm_id", "subject_id", *alias_columns(**rule_results))
        .withColumn(
            "excluded_by", first_match({rule: ~col(rule) for rule in rule_results})
        )
    )


def qualifying_codes(diagnoses: DataFrame, rules: CohortRules = DIABETES) -> DataFrame:
    """List the billed codes that qualify a stay for the cohort, or would with the correct format or ICD version.

    The cohort rules match codes without normalising them. `n_stays_missed` counts the stays lost as a result:
    those that have this code but no qualifying code.
    """
    code = col("icd_code")
    version = col("icd_version")
    normalised = col("normalised_code")
    match_status = first_match(
        {
            "qualifies": is_qualifying_code(rules, code, version),
            "misspelt": is_qualifying_code(rules, normalised, version),
            "wrong_version": any_of(
                is_qualifying_code(rules, normalised, lit(v)) for v in (9, 10)
            ),
        }
    )
    selected_stays = (
        qualifying_stays(diagnoses, rules)
        .groupBy("hadm_id")
        .agg(lit(True).alias("selected"))
    )
    candidate_codes = (
        diagnoses.withColumn("normalised_code", normalised_code(code))
        .select("hadm_id", version, code, match_status.alias("verdict"))
        .dropna(subset="verdict")
        .distinct()
    )
    return (
        join_skewed(
            materialize_if_large(candidate_codes, "near-codes"),
            selected_stays,
            ["hadm_id"],
            "left",
        )
        .groupBy(version, code, "verdict")
        .agg(
            *alias_columns(
                n_stays=count("*"), n_stays_missed=count_if(col("selected").isNull())
            )
        )
    )


def attrition(
    admissions: DataFrame, diagnoses: DataFrame, rules: CohortRules = DIABETES
) -> DataFrame:
    """Count the stays and patients remaining after each successive cohort rule, in one pass over the admissions."""
    steps = {
        "all": lit(True),
        "diabetic": col("qualifies"),
        **discharge_conditions(rules),
    }
    cumulative_conditions = accumulate(
        steps.values(), lambda acc, condition: acc & condition
    )
    totals = (
        mark_qualifying(admissions, qualifying_stays(diagnoses, rules))
        .groupBy("subject_id")
        .agg(
            *[
                count_if(condition).alias(rule)
                for rule, condition in zip(steps, cumulative_conditions, strict=True)
            ]
        )
        .agg(
            array(*[zero_if_null(F.sum(rule)) for rule in steps]).alias("stays"),
            array(*[count_if(col(rule) > 0) for rule in steps]).alias("patients"),
        )
    )
    stay_counts = col("stays")
    patient_counts = col("patients")
    return totals.select(
        explode_rows(
            {
                "step": lit(index + 1),
                "rule": lit(rule),
                "n_stays": stay_counts[index],
                "n_patients": patient_counts[index],
                "n_dropped": stay_counts[max(index - 1, 0)] - stay_counts[index],
            }
            for index, rule in enumerate(steps)
        )
    )


def compare_label_rules(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Cross-tabulate four definitions of readmission over the cohort's stays.

    They differ in which later stay counts as a readmission, so all four share one sort of each patient's stays.
    """
    stays = mark_qualifying(admissions, qualifying_stays(diagnoses)).select(
        "subject_id",
        "hadm_id",
        "admittime",
        "dischtime",
        (col("qualifies") & can_return(DIABETES)).alias("in_cohort"),
        (col("qualifies") & can_return(DIABETES_STRICT)).alias("in_strict"),
    )
    timelines = ordered_groups(
        materialize_if_large(stays, "stays"), ["subject_id"], ["admittime", "hadm_id"]
    )
    with_next_admissions = timelines.fold(
        next_in_cohort=min_of(
            when(col("in_cohort"), col("admittime")), WindowFrame.AFTER
        ),
        next_in_strict=min_of(
            when(col("in_strict"), col("admittime")), WindowFrame.AFTER
        ),
        next_of_any_kind=min_of("admittime", WindowFrame.AFTER),
    )

    def build_label(
        next_admittime: str, horizon_days: int = DIABETES.horizon_days
    ) -> Column:
        return returned_within(calendar_days("dischtime", next_admittime), horizon_days)

    labels = alias_columns(
        cohort_label=build_label("next_in_cohort"),
        strict_label=when(col("in_strict"), build_label("next_in_strict")),
        all_cause_label=build_label("next_of_any_kind"),
        under_30_label=build_label("next_of_any_kind", DIABETES.horizon_days - 1),
    )
    return (
        with_next_admissions.rows()
        .where("in_cohort")
        .groupBy(*labels)
        .agg(
            *alias_columns(n_stays=count("*"), n_patients=count_distinct("subject_id"))
        )
    )


def rates_by_subgroup(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute the size and readmission rate of every subgroup combination. A null dimension means all values."""
    return (
        with_subgroups(cohort.select("subject_id", "hadm_id", "race", LABEL), patients)
        .cube(*SUBGROUP_DIMENSIONS)
        .agg(
            *alias_columns(
                n_stays=count("*"),
                n_patients=count_distinct("subject_id"),
                n_readmitted=F.sum(LABEL),
                readmission_rate=avg(LABEL),
                small_group=count("*") < SMALL_GROUP_STAYS,
            )
        )
    )


def readmission_curve(
    cohort: DataFrame, admissions: DataFrame, max_days: int = 365
) -> DataFrame:
    """Compute the crude and Kaplan-Meier (censoring-adjusted) readmission rates at every horizon.

    A patient's last stay is right-censored at the latest admission time in the data.
    """
    is_readmitted = col("next_admittime").isNotNull()
    censor_time = admissions.select(F.max("admittime")).scalar()
    follow_up_days = calendar_days("dischtime", coalesce("next_admittime", censor_time))
    exit_day = least(greatest(follow_up_days, lit(0)), lit(max_days + 1))
    exits = cohort.where(col("dischtime").isNotNull()).select(
        *alias_columns(day=exit_day, returned=is_readmitted)
    )
    day_spine = cohort.sparkSession.range(max_days + 1, numPartitions=1).toDF("day")
    daily_counts = (
        exits.unionByName(day_spine, allowMissingColumns=True)
        .groupBy(col("day").cast("int").alias("horizon_days"))
        .agg(*alias_columns(n_exits=count("returned"), n_events=count_if("returned")))
    )
    # Unpartitioned windows are safe here: the input has one row per day, at most max_days + 2 rows.
    running_window = Window.orderBy("horizon_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_stays = F.sum("n_exits").over(
        running_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_at_risk = n_stays - F.sum("n_exits").over(running_window) + col("n_exits")
    hazard = coalesce(try_divide("n_events", "n_at_risk"), lit(0.0))
    return (
        daily_counts.withColumns({"n_stays": n_stays, "n_at_risk": n_at_risk})
        .select(
            "horizon_days",
            "n_at_risk",
            "n_events",
            try_divide(F.sum("n_events").over(running_window), col("n_stays")).alias(
                "plain_rate"
            ),
            when(
                col("n_stays") > 0, 1 - product(1 - hazard).over(running_window)
            ).alias("adjusted_rate"),
        )
        .where(col("horizon_days") <= max_days)
    )
