"""Referential integrity, duplicate and timestamp checks for the source tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from bounceback.functions.logic import explode_rows, alias_columns
from bounceback.functions.numeric import zero_if_null
from bounceback.operators.skew import join_skewed
from bounceback.operators.stacking import union_by_name
from bounceback.sources.records import SourceTables
from bounceback.sources.schemas import TABLE_SCHEMAS
from bounceback.storage.scratch import materialize_if_large

_STAY_DETAIL_CHECKS = (
    "unknown_patient",
    "unknown_stay",
    "wrong_patient",
    "repeated_row",
)

CHECKS = {
    "admissions": (
        "unknown_patient",
        "no_discharge",
        "discharge_before_admission",
        "death_mismatch",
    ),
    "diagnoses_icd": _STAY_DETAIL_CHECKS,
    "labevents": _STAY_DETAIL_CHECKS,
    "prescriptions": (*_STAY_DETAIL_CHECKS, "stop_before_start"),
}

_JOIN_KEYS = ("subject_id", "hadm_id")


def _count_by_join_keys(
    df: DataFrame, dedup_keys: Sequence[str], **violations: Column
) -> DataFrame:
    """Count rows, excess duplicates on `dedup_keys`, and rows with each violation, per patient and stay."""
    row_count = col("count")
    return (
        df.groupBy(*dedup_keys)
        .count()
        .groupBy(*_JOIN_KEYS)
        .agg(
            *alias_columns(n_rows=F.sum(row_count), repeated_row=F.sum(row_count - 1)),
            *[
                F.sum(when(failed, row_count)).alias(name)
                for name, failed in violations.items()
            ],
        )
    )


def _flag_admission_violations(admissions: DataFrame) -> DataFrame:
    death_mismatch = col("hospital_expire_flag") == col("deathtime").isNull().cast(
        "int"
    )
    violations = {
        "no_discharge": col("dischtime").isNull(),
        "discharge_before_admission": col("dischtime") < col("admittime"),
        "death_mismatch": death_mismatch,
    }
    return admissions.select(
        *_JOIN_KEYS,
        lit(1).alias("n_rows"),
        *[failed.cast("long").alias(name) for name, failed in violations.items()],
    )


def integrity_report(sources: SourceTables) -> DataFrame:
    """Return the total and failed row counts for each table and check in `CHECKS`.

    Each table is pre-aggregated by patient and stay, so the foreign keys of all four are validated with one
    join to patients and one to admissions.
    """
    counts_by_table = {
        "admissions": _flag_admission_violations(sources.admissions),
        "diagnoses_icd": _count_by_join_keys(
            sources.diagnoses_icd, list(TABLE_SCHEMAS["diagnoses_icd"])
        ),
        # Results with the same id are duplicates, so the wide text columns can be pruned from the scan.
        "labevents": _count_by_join_keys(
            sources.labevents, ["labevent_id", *_JOIN_KEYS]
        ),
        "prescriptions": _count_by_join_keys(
            sources.prescriptions,
            list(TABLE_SCHEMAS["prescriptions"]),
            stop_before_start=col("stoptime") < col("starttime"),
        ),
    }
    key_counts = union_by_name(
        df.withColumn("table_name", lit(name)) for name, df in counts_by_table.items()
    )
    patients = sources.patients.select("subject_id", lit(True).alias("is_patient"))
    stay_patients = sources.admissions.select(
        "hadm_id", col("subject_id").alias("owner")
    )
    key_counts = join_skewed(
        materialize_if_large(key_counts, "links"), patients, ["subject_id"], "left"
    )
    key_counts = join_skewed(
        materialize_if_large(key_counts, "links"), stay_patients, ["hadm_id"], "left"
    )
    violations = {
        "unknown_patient": col("is_patient").isNull(),
        "unknown_stay": col("hadm_id").isNotNull() & col("owner").isNull(),
        "wrong_patient": col("owner") != col("subject_id"),
    }
    key_counts = key_counts.withColumns(
        {name: when(failed, col("n_rows")) for name, failed in violations.items()}
    )
    totals = key_counts.agg(
        *[
            zero_if_null(F.sum(when(col("table_name") == table, col(name)))).alias(
                f"{table}_{name}"
            )
            for table, checks in CHECKS.items()
            for name in ("n_rows", *checks)
        ]
    )
    return totals.select(
        explode_rows(
            {
                "table_name": lit(table),
                "check_name": lit(check),
                "n_rows": col(f"{table}_n_rows"),
                "n_failed": col(f"{table}_{check}"),
            }
            for table, checks in CHECKS.items()
            for check in checks
        )
    )
