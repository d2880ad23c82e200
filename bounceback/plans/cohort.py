"""Cohort selection and readmission labelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, struct

from bounceback.concepts import DIABETES, LABEL, CohortRules
from bounceback.functions.clinical import (
    discharge_conditions,
    is_qualifying_code,
    returned_within,
)
from bounceback.functions.logic import all_of, alias_columns
from bounceback.functions.times import calendar_days
from bounceback.operators.ordered import WindowFrame, min_of, ordered_groups
from bounceback.operators.skew import HotKeys
from bounceback.storage.scratch import materialize_if_large

STAY_COLUMNS = (
    "subject_id",
    "hadm_id",
    "admittime",
    "dischtime",
    "admission_type",
    "race",
    "insurance",
)

_STAY_KEYS = ["subject_id", "hadm_id"]


def qualifying_stays(diagnoses: DataFrame, rules: CohortRules = DIABETES) -> DataFrame:
    """Return the distinct (`subject_id`, `hadm_id`) pairs that have a qualifying diagnosis code."""
    is_qualifying = is_qualifying_code(rules, col("icd_code"), col("icd_version"))
    return diagnoses.where(is_qualifying).select(*_STAY_KEYS).distinct()


def mark_qualifying(admissions: DataFrame, qualifying_keys: DataFrame) -> DataFrame:
    """Add a `qualifies` flag that is true for admissions in the output of `qualifying_stays`."""
    flagged_df = admissions.join(
        qualifying_keys.withColumn("qualifies", lit(True)), _STAY_KEYS, "left"
    )
    return flagged_df.withColumn("qualifies", col("qualifies").isNotNull())


def can_return(rules: CohortRules = DIABETES) -> Column:
    """Check whether a stay's discharge outcome allows a readmission. The result is null if unknown."""
    return all_of(discharge_conditions(rules).values())


def filter_eligible(
    admissions: DataFrame, qualifying_keys: DataFrame, rules: CohortRules = DIABETES
) -> DataFrame:
    """Keep the admissions in the output of `qualifying_stays` whose discharge outcome allows a readmission."""
    return (
        admissions.where(can_return(rules))
        .join(qualifying_keys, _STAY_KEYS, "left_semi")
        .select(*STAY_COLUMNS)
    )


def get_eligible_stays(
    admissions: DataFrame, diagnoses: DataFrame, rules: CohortRules = DIABETES
) -> DataFrame:
    """Return the unlabelled cohort stays, which are sufficient for most features."""
    return filter_eligible(admissions, qualifying_stays(diagnoses, rules), rules)


def _with_outcome(stays: DataFrame, rules: CohortRules) -> DataFrame:
    gap_days = calendar_days("dischtime", "next_admittime")
    label = returned_within(gap_days, rules.horizon_days)
    return stays.withColumns({"days_to_next_admission": gap_days, rules.label: label})


def label_stays(
    stays: DataFrame, rules: CohortRules = DIABETES, hot_patients: HotKeys | None = None
) -> DataFrame:
    """Label each stay based on the patient's next stay in `stays`.

    An admission outside `stays`, such as one that ended in death, does not count as a readmission. A patient's last
    stay is labelled 0 regardless of follow-up length. Large inputs are materialized first, unless `hot_patients` is
    known to be empty, in which case they are scanned only once.
    """
    if hot_patients is None or hot_patients:
        stays = materialize_if_large(stays, "stays")
    timelines = ordered_groups(
        stays, ["subject_id"], ["admittime", "hadm_id"], hot_patients
    )
    return _with_outcome(
        timelines.fold(next_admittime=min_of("admittime", WindowFrame.AFTER)).rows(),
        rules,
    )


def build_cohort(
    admissions: DataFrame,
    diagnoses: DataFrame,
    rules: CohortRules = DIABETES,
    hot_patients: HotKeys | None = None,
) -> DataFrame:
    """Return one labelled row per eligible stay. Row order is not guaranteed."""
    return label_stays(
        get_eligible_stays(admissions, diagnoses, rules), rules, hot_patients
    )


def sort_by_patient_timeline(cohort: DataFrame) -> DataFrame:
    """Sort by patient and admission time. This requires a shuffle, so it is deferred to the final output."""
    return cohort.orderBy("subject_id", "admittime", "hadm_id")


def label_all_cause_readmissions(
    stays: DataFrame, admissions: DataFrame, rules: CohortRules = DIABETES
) -> DataFrame:
    """Label each stay based on the patient's next admission, regardless of its diagnoses or discharge outcome."""
    timelines = ordered_groups(
        admissions.select("hadm_id", "subject_id", "admittime", "dischtime"),
        ["subject_id"],
        ["admittime", "hadm_id"],
    )
    next_admission_df = (
        timelines.fold(next=min_of(struct("admittime", "hadm_id"), WindowFrame.AFTER))
        .rows()
        .join(stays, "hadm_id", "left_semi")
        .withColumns(
            {
                "next_hadm_id": col("next.hadm_id"),
                "next_admittime": col("next.admittime"),
            }
        )
    )
    return _with_outcome(next_admission_df, rules).drop(
        "admittime", "dischtime", "next"
    )


def summarize_cohort(cohort: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return a single row with the stay, patient and readmission counts and the readmission rate."""
    return cohort.agg(
        *alias_columns(
            n_stays=count("*"),
            n_patients=count_distinct("subject_id"),
            n_readmitted=count_if(col(label_col) == 1),
            readmission_rate=avg(label_col),
        )
    )
