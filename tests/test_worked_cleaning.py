"""Tests for lab cleaning, delivery layouts and treatment courses, using synthetic rows and hand-computed results."""

from bounceback.jobs.lab_cleaning import clean_results
from bounceback.sources.schemas import TABLE_SCHEMAS
from tests.support import collect_by_key, day, make_source_df
from tests.worked import (
    CREATININE,
    GLUCOSE,
    INFINITY,
    NAN,
    assert_rows,
    make_prescriptions,
    result,
    stay,
)


def make_lab_results(item_id, *readings, first=1):
    return [
        result(n, 1, item_id, 0, value, valueuom=unit)
        for n, (value, unit) in enumerate(readings, first)
    ]


def test_plausible_range_includes_factor_of_100_from_positive_median(run):
    readings = [
        (value, "u")
        for value in (0, 0.49, 0.5, 40, 60, 5000, 5001, 9999, NAN, INFINITY, None)
    ]
    labevents = make_lab_results(1, *readings, (1e6, "v")) + make_lab_results(
        2, (-1, None), (0, None), (1e9, " "), first=13
    )
    actual = {
        row.labevent_id: row.status
        for row in run("clean_lab_results", [], labevents=labevents)
    }
    first_item_statuses = (
        ["implausible"] * 2
        + ["ok"] * 4
        + ["implausible"] * 2
        + ["no_number"] * 3
        + ["other_unit"]
    )
    assert actual == dict(enumerate(first_item_statuses + ["ok"] * 3, 1))


def test_converts_units_and_deduplicates_before_selecting_most_common_unit(
    spark, tmp_path
):
    glucose = make_lab_results(
        GLUCOSE,
        (5, "\N{EM SPACE}MMOL/L"),
        (None, "mg/dL"),
        (1, "g/L"),
        (80, ""),
        (1e308, "mmol/l"),
    )
    creatinine = make_lab_results(CREATININE, (2, "mmol/L"), (1, "mg/dL"), first=6)
    status_df = clean_results(
        make_source_df(spark, "labevents", glucose + creatinine + creatinine[:1]),
        str(tmp_path),
    )
    assert collect_by_key(
        status_df, "labevent_id", "item_unit", "status", "clean_value"
    ) == {
        1: ("mg/dl", "ok", 90),
        2: ("mg/dl", "no_number", None),
        3: ("mg/dl", "other_unit", None),
        4: ("mg/dl", "ok", 80),
        5: ("mg/dl", "no_number", None),
        6: ("mg/dl", "other_unit", None),
        7: ("mg/dl", "ok", 1),
    }
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    assert accepted_df.dtypes == list(TABLE_SCHEMAS["labevents"].items())
    saved = [
        collect_by_key(df, "labevent_id", "valuenum", "valueuom")
        for df in (accepted_df, quarantine_df)
    ]
    assert saved[0] == {1: (90, "mg/dl"), 4: (80, "mg/dl"), 7: (1, "mg/dl")}
    assert saved[1] == {
        2: (None, "mg/dL"),
        3: (1, "g/L"),
        5: (1e308, "mmol/l"),
        6: (2, "mmol/L"),
    }


def test_type_inference_requires_majority_of_values_in_well_formed_lines(run):
    csv_lines = [
        ',hadm_id,"hadm_id",Race, admittime,""',
        "0,1,1,x,2150-01-31 23:59:00,",
        '1,-2,x,"",2150-01-31 23:59:00,',
        '2,+3,,"a,b",2150-02-30 00:00:00,""',
        "3,cut short",
    ]
    file_lines = [("a", text) for text in csv_lines] + [("b", "")]
    rows = [
        {"line_id": n, "file_name": name, "line_text": text}
        for n, (name, text) in enumerate(file_lines)
    ]
    missing_columns = [
        (file, name)
        for file in "ab"
        for name in TABLE_SCHEMAS["admissions"]
        if (file, name) != ("a", "hadm_id")
    ]
    assert_rows(
        run("delivery_layout_audit", [], admission_lines=rows),
        ("a", 1, "", "unnamed", 3, "bigint", 0),
        ("a", 2, "hadm_id", "bound", 3, "bigint", 1),
        ("a", 3, "hadm_id", "repeated", 2, "string", 0),
        ("a", 4, "Race", "extra", 2, "string", 0),
        ("a", 5, " admittime", "extra", 3, "timestamp", 1),
        ("a", 6, "", "unnamed", 0, None, 0),
        ("b", 1, "", "unnamed", 0, None, 0),
        *[(file, None, name, "missing", 0, None, 0) for file, name in missing_columns],
    )


def test_adjacent_orders_merge_into_one_course_without_double_counting_hours(run):
    def make_order(hadm_id, drug, start_day, stop_day):
        times = [None if days is None else day(days) for days in (start_day, stop_day)]
        return make_prescriptions(hadm_id, drug, starttime=times[0], stoptime=times[1])[
            0
        ]

    intervals = [
        (-1, 3),
        (-1, 3),
        (1, 1.5),
        (2, 2.5),
        (3, 4),
        (5, 6),
        (7, 7),
        (9, 8),
        (None, 9),
        (10, 11),
    ]
    orders = [make_order(1, "Insulin", *interval) for interval in intervals] + [
        make_order(1, "glyburide-metformin", 8, None)
    ]
    orders += [
        make_order(1, "insulin (hyperkalemia)", 0, 10),
        make_order(2, "Insulin", 0, 1),
    ]
    assert_rows(
        run(
            "medication_exposure",
            [stay(1, 0, 10), stay(2, 0, None)],
            prescriptions=orders,
        ),
        (1, "insulin", 2, day(0), day(6), 120.0, 0.5, False),
        (1, "metformin", 1, day(8), day(10), 48.0, 0.2, True),
        (1, "sulfonylurea", 1, day(8), day(10), 48.0, 0.2, True),
    )
