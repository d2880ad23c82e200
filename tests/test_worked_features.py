"""Boundary and tie-breaking tests for feature queries, using synthetic rows and hand-computed results."""

from tests.support import day
from tests.worked import (
    CREATININE,
    GLUCOSE,
    HBA1C,
    INFINITY,
    NAN,
    TEST_PATIENTS,
    TRAINING_PATIENTS,
    assert_rows,
    make_diagnoses,
    make_prescriptions,
    result,
    make_rows,
    stay,
)


def test_demographics_adjust_age_by_calendar_years(run):
    stays = [
        stay(1, 364.9, 365),
        stay(2, 365, 366, patient=1),
        stay(3),
        stay(4),
        stay(5),
        stay(6),
    ]
    patients = make_rows(
        "patients",
        (1, "F", 89, 2150),
        (3, None, 91, 2155),
        (4, "M", None, 2150),
        (6, "M", 90, None),
    )
    assert_rows(
        run("demographics", stays, patients=patients),
        (1, "F", 89, 89, False),
        (2, "F", 89, 90, False),
        (3, None, 91, 86, True),
        (4, "M", None, None, None),
        (6, "M", 90, None, True),
    )


def test_cohort_summary_counts_readmission_on_day_30(run):
    stays = [
        stay(1),
        stay(2, 31, 32, 1),
        stay(3, 63, 64, 1),
        stay(4),
        stay(5, hospital_expire_flag=1),
    ]
    assert_rows(run("cohort_summary", stays), (4, 2, 1, 0.25))


def test_diagnosis_groups_use_inclusive_ranges_and_break_ties_alphabetically(run):
    codes = make_diagnoses(
        1, "460", "459.9", "4599", "V10", version=9
    ) + make_diagnoses(1, "428", version=None)
    codes += (
        make_diagnoses(1, "k95.0", "K96", "T88", "T89", "D49", "C7A")
        + make_diagnoses(1, None, seq_num=0)
        + make_diagnoses(2, "N00")
    )
    assert_rows(
        run("diagnosis_groups", [stay(1), stay(2)], codes),
        (1, "circulatory", 1, 1, 1, 1, 1, 0, 0, 1, 5),
        (2, "genitourinary", 0, 0, 0, 1, 0, 0, 1, 0, 0),
    )


def test_lab_summaries_cover_admission_to_discharge_and_break_ties_by_max_value(run):
    readings = [(0, 1), (0, 3), (2, 2), (-0.001, 9), (2.001, 9), (1, NAN), (None, 9)]
    labs = [
        result(n, 1, CREATININE, *reading) for n, reading in enumerate(readings)
    ] * 2
    labs += [
        result(10, 1, 52546, 2, 0),
        result(11, 1, 7, 1, 130),
        result(12, 1, 7, 1, 140),
        result(13, 1, 8, 1, 5),
    ]
    items = (
        (7, " SODIUM\t", "Blood ", None),
        (8, "Sodium", "Urine", None),
        (CREATININE, "Potassium", "Blood", None),
    )
    assert_rows(
        run(
            "lab_summaries",
            [stay(1, 0, 2)],
            labevents=labs,
            d_labitems=make_rows("d_labitems", *items),
        ),
        (1, "creatinine", 4, 3, 2, 0, 3, 1.5, 3, -1),
        (1, "sodium", 2, 140, 140, 130, 140, 135, 130, None),
    )


def test_lab_summaries_handle_large_lab_item_dictionary(run):
    items = make_rows(
        "d_labitems", *[(100_000 + n, "Sodium", "Blood", None) for n in range(100_001)]
    )
    actual = run(
        "lab_summaries",
        [stay(1)],
        labevents=[result(1, 1, 200_000, 1, 140)],
        d_labitems=items,
    )
    assert [row[:3] for row in actual] == [(1, "sodium", 1)]


def test_flags_only_steady_dose_with_rising_creatinine(run):
    def make_order(hadm_id, start_day, dose, unit="UNIT", drug="Insulin"):
        return make_prescriptions(
            hadm_id, drug, starttime=day(start_day), dose_val_rx=dose, dose_unit_rx=unit
        )[0]

    orders = [
        make_order(1, 0, "4"),
        make_order(1, 0, "10"),
        make_order(1, 0.5, "7"),
        make_order(1, 1, " 10.0 ", " unit"),
        make_order(1, 1.001, "20"),
    ]
    orders += [make_order(1, 1, dose) for dose in ("2", "20-30", "1,000", "50.", None)]
    orders += [
        make_order(1, 1, "30", "mL"),
        make_order(1, 1, "40", drug="Insulin for Hyperkalemia"),
    ]
    orders += [
        make_order(2, 0, "4"),
        make_order(2, 1, "6"),
        make_order(4, 0, "6"),
        make_order(4, 1, "4"),
    ]
    orders += [make_order(n, 0, "4") for n in (3, 5, 6)]
    labs = [result(n, n, CREATININE, 0, 1) for n in (1, 2, 3)]
    labs += [
        result(10 + n, n, CREATININE, 1, value)
        for n, value in ((1, 1.5), (2, 2), (3, 1))
    ]
    stays = [*map(stay, range(1, 6)), stay(6, 0, None)]
    assert_rows(
        run("insulin_dose_vs_creatinine", stays, prescriptions=orders, labevents=labs),
        (1, 10, 10, "steady", 0.5, True),
        (2, 4, 6, "up", 1, False),
        (3, 4, 4, "steady", 0, False),
        (4, 6, 4, "down", None, False),
        (5, 4, 4, "steady", None, False),
    )


def test_latest_hba1c_breaks_ties_by_max_value_then_lowest_event_id(run):
    stays = [stay(1, 0, 10), stay(2, 20, 30, 1), stay(3), stay(4, 40, None, 1)]
    readings = [(5, None, -1.5, 7), (4, 99, -1.5, 7), (3, 1, -1.5, 6)]
    readings += [(6, 2, 30, 8), (7, 2, 30.1, 9), (8, 1, 9, INFINITY)]
    labs = [
        result(event_id, hadm_id, HBA1C, chart_day, value)
        for event_id, hadm_id, chart_day, value in readings
    ]
    assert_rows(
        run("latest_patient_hba1c", stays, labevents=labs),
        (1, 4, day(-1.5), 7, 11, False),
        (2, 6, day(30), 8, 0, True),
        (3, None, None, None, None, None),
        (4, None, None, None, None, None),
    )


def test_medication_changes_ignore_case_padding_and_blank_names(run):
    stays = [stay(2, patient=1), stay(1), stay(3, 90, 91, 1)]
    orders = make_prescriptions(
        1, "Aspirin", " ASPIRIN\t", "heparin", "", None
    ) + make_prescriptions(2, "aspirin", "insulin", "zinc", " ")
    assert_rows(
        run("medication_changes", stays, prescriptions=orders),
        (2, 1, 2, 1, 1),
        (3, 2, 0, 3, 0),
    )


def test_comorbidity_index_skips_suppressed_and_unweighted_categories(run):
    codes = (
        make_diagnoses(1, "4280", version=9)
        + make_diagnoses(1, "I509", "C50", "C80")
        + make_diagnoses(2, "I10", "N19")
    )
    assert_rows(
        run("comorbidity_index", [stay(1), stay(2), stay(3)], codes),
        (1, 2, 34),
        (2, 2, -1),
        (3, 0, 0),
    )


def test_condition_is_preexisting_if_coded_in_prior_completed_stay(run):
    stays = [
        stay(1, icd_code="I509"),
        stay(2, 2, 5, 1),
        stay(3, 5, 6, 1),
        stay(4, 4, 5.001, 1, icd_code="I509"),
    ]
    codes = (
        make_diagnoses(2, "I509", "I509", "C50", "C80")
        + make_diagnoses(3, "4280", version=9)
        + make_diagnoses(3, "C50")
    )
    assert_rows(
        run("preexisting_comorbidities", stays, codes),
        (2, "CHF", True, 1, day(1)),
        (2, "TUMOR", False, 0, None),
        (2, "METS", False, 0, None),
        (3, "CHF", True, 2, day(1)),
        (3, "TUMOR", True, 1, day(5)),
    )


def test_readmission_chain_ends_at_31_day_gap(run):
    stays = [
        stay(n, start, start + 1, 1)
        for n, start in enumerate([0, 31, 40, 72, 80, 200], start=1)
    ]
    assert_rows(
        run("readmission_chains", stays),
        (1, 1, 3, day(0), day(40), 2),
        (4, 1, 5, day(72), day(80), 1),
    )


def test_encoding_fits_quartiles_and_categories_on_training_stays_only(run):
    patient_by_stay = dict(
        enumerate([*TRAINING_PATIENTS[:4], *TEST_PATIENTS[:2]], start=1)
    )
    races = ["A", "A ", None, "A", "B", "A"]
    ages = [10, 20, 30, 60, 200, None]
    stays = [
        stay(n, patient=patient, race=races[n - 1])
        for n, patient in patient_by_stay.items()
    ]
    patients = make_rows(
        "patients",
        *[(patient, None, ages[n - 1], 2150) for n, patient in patient_by_stay.items()],
    )
    labs = [
        result(1, 1, CREATININE, 0, 2),
        result(2, 2, CREATININE, 0, INFINITY),
        result(3, 5, CREATININE, 0, 4.5),
    ]
    labs.append(result(4, 5, GLUCOSE, 0, 99))
    actual = run(
        "encode_features",
        stays,
        make_diagnoses(2, "I509"),
        patients=patients,
        labevents=labs,
    )

    def get_values(input_name):
        return [row.value for row in sorted(actual) if row.input_name == input_name]

    assert get_values("anchor_age") == [-0.75, -0.25, 0.25, 1.75, 5, 0]
    assert get_values("anchor_age_missing") == [0, 0, 0, 0, 0, 1]
    assert get_values("creatinine_last") == [0, 0, 0, 0, 2.5, 0]
    assert get_values("creatinine_last_missing") == [0, 1, 1, 1, 0, 1]
    assert get_values("glucose_last") == get_values("on_insulin") == [0] * 6
    assert get_values("elix_chf") == [0, 1, 0, 0, 0, 0]
    one_hot_rows = [row for row in actual if "=" in row.input_name]
    assert_rows(
        one_hot_rows,
        (1, "race=A", 1),
        (2, "race=A ", 1),
        (4, "race=A", 1),
        (6, "race=A", 1),
    )
    assert len(actual) == 6 * 26 + 4
