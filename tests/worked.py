"""Synthetic row builders and a query runner for tests with hand-computed results."""

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import Row, SparkSession

from bounceback.cli import QUERIES
from bounceback.sources.schemas import TABLE_SCHEMAS
from tests import hospital
from tests.support import day

NAN, INFINITY = float("nan"), float("inf")
HBA1C, GLUCOSE, CREATININE = 50852, 50931, 50912


def make_rows(table_name: str, *rows: tuple) -> list[dict]:
    """Build source table rows from tuples containing every column in schema order."""
    return [dict(zip(TABLE_SCHEMAS[table_name], row, strict=True)) for row in rows]


CODE_LISTS = {
    "gem": make_rows("gem", ("4280", "I509", "0", "0"), ("4280", "N19", "1", "0")),
    "code_map": make_rows(
        "code_map",
        ("I509", "CHF"),
        ("N19", "RENLFAIL"),
        ("C80", "METS"),
        ("C50", "TUMOR"),
        ("I10", "HTN_C"),
    ),
    "comorbidity_rules": make_rows(
        "comorbidity_rules",
        ("CHF", 13, None),
        ("METS", 21, None),
        ("TUMOR", 15, "METS"),
        ("HTN_C", -1, None),
    ),
}


def _day_or_none(days: float | None):
    return None if days is None else day(days)


def stay(
    hadm_id: int,
    admitted: float = 0,
    discharged: float | None = 1,
    patient: int = 0,
    **others
) -> dict:
    """Build a cohort-eligible stay with one diagnosis code. The patient ID defaults to `hadm_id`."""
    times = {"admittime": day(admitted), "dischtime": _day_or_none(discharged)}
    defaults = {
        "hospital_expire_flag": 0,
        "discharge_location": "HOME",
        "icd_version": 10,
        "icd_code": "E119",
    }
    return {
        "hadm_id": hadm_id,
        "subject_id": patient or hadm_id,
        "seq_num": 9,
        **times,
        **defaults,
        **others,
    }


def make_diagnoses(
    hadm_id: int, *codes: str | None, version: int | None = 10, **others
) -> list[dict]:
    """Build additional diagnosis rows for a stay."""
    return [
        {
            "hadm_id": hadm_id,
            "seq_num": 1,
            "icd_code": code,
            "icd_version": version,
            **others,
        }
        for code in codes
    ]


def result(
    event_id: int,
    hadm_id: int | None,
    item_id: int,
    chart_day: float | None,
    value: float | None,
    **others
) -> dict:
    """Build a lab result row."""
    keys = {
        "labevent_id": event_id,
        "hadm_id": hadm_id,
        "subject_id": 1,
        "itemid": item_id,
    }
    return {**keys, "charttime": _day_or_none(chart_day), "valuenum": value, **others}


def make_prescriptions(hadm_id: int, *drugs: str | None, **others) -> list[dict]:
    """Build prescription rows for a stay."""
    return [
        {"hadm_id": hadm_id, "subject_id": 1, "drug": drug, **others} for drug in drugs
    ]


def find_patients_in_split(buckets: range) -> list[int]:
    """Return the first 60 patient IDs that hash into a split's buckets."""
    digests = (
        (n, int.from_bytes(hashlib.sha256(str(n).encode()).digest()[:4]))
        for n in itertools.count(1)
    )
    return list(
        itertools.islice((n for n, digest in digests if digest % 100 in buckets), 60)
    )


TRAINING_PATIENTS = find_patients_in_split(range(60))
TEST_PATIENTS = find_patients_in_split(range(80, 100))


def run_query(
    spark: SparkSession,
    folder: Path,
    name: str,
    stays: Sequence[dict],
    codes: Iterable[dict] = (),
    **tables
) -> list[Row]:
    """Write the stays, additional diagnoses and other tables to Parquet, then collect the named query's rows."""
    hospital.write_parquet(
        {
            "admissions": stays,
            "diagnoses_icd": [*stays, *codes],
            **CODE_LISTS,
            **tables,
        },
        folder,
    )
    return QUERIES[name](spark, str(folder)).collect()


def assert_rows(actual: Iterable[tuple], *expected: tuple) -> None:
    """Assert that actual and expected rows match, ignoring order and rounding floats to six decimal places."""

    def count_rounded_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert count_rounded_rows(actual) == count_rounded_rows(expected)
