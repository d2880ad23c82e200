"""Boundary and tie-breaking tests for data and cohort audits, using synthetic rows and hand-computed results."""

from itertools import product
from math import sqrt

from bounceback.concepts import COMORBIDITIES
from tests.support import day
from tests.worked import (
    CREATININE,
    GLUCOSE,
    INFINITY,
    NAN,
    assert_rows,
    make_diagnoses,
    make_prescriptions,
    result,
    make_rows,
    stay,
)

ICD9_DIAGNOSIS = {"icd_version": 9, "icd_code": "25000"}
DISCHARGE_CASES = [
    stay(1),
    stay(2, patient=1, discharge_location=None),
    stay(3, icd_code="I10", hospital_expire_flag=1),
    stay(4, deathtime=day(1)),
    stay(5, patient=1, hospital_expire_flag=None),
    stay(6, discharge_location="Hospice"),
]
READMISSION_DATA = {
    "stays": [stay(1), stay(2, 5, 6, 1), stay(3), stay(4, 5, 6, 3), stay(5)],
    "patients": make_rows(
        "patients", (1, "F", 10, 2150), (3, "F", 30, 2150), (5, "F", 50, 2150)
    ),
    "labevents": [result(1, 1, GLUCOSE, 0, 5), result(2, 3, GLUCOSE, 0, INFINITY)],
}


def test_integrity_checks_count_duplicates_and_ignore_null_keys(run):
    stays = [stay(1, 0, 0), stay(2, 1, 0, hospital_expire_flag=1)]
    stays += [stay(3, 0, None, 1, deathtime=day(1), hospital_expire_flag=None)]
    labs = [result(1, None, 1, 0, 1)] + [result(2, 9, 1, None, None)] * 3
    orders = make_prescriptions(1, "a", "A", starttime=day(1), stoptime=day(1))
    orders += make_prescriptions(1, "a", starttime=day(1), stoptime=day(0))
    tables = {
        "labevents": labs,
        "prescriptions": orders,
        "patients": make_rows("patients", (1, "F", 50, 2150)),
    }
    child_checks = ("unknown_patient", "unknown_stay", "wrong_patient", "repeated_row")
    admission_checks = (
        "unknown_patient",
        "no_discharge",
        "discharge_before_admission",
        "death_mismatch",
    )
    assert_rows(
        run(
            "source_integrity_report",
            stays,
            make_diagnoses(1, "I10", "I10", subject_id=2),
            **tables,
        ),
        *[("admissions", check, 3, 1) for check in admission_checks],
        *[
            ("diagnoses_icd", check, 5, failed)
            for check, failed in zip(child_checks, (3, 0, 2, 1), strict=True)
        ],
        *[
            ("labevents", check, 4, failed)
            for check, failed in zip(child_checks, (0, 3, 0, 2), strict=True)
        ],
        *[("prescriptions", check, 3, 0) for check in child_checks],
        ("prescriptions", "stop_before_start", 3, 1),
    )


def test_attrition_attributes_each_stay_to_first_failed_rule(run):
    assert_rows(
        run("cohort_attrition", DISCHARGE_CASES),
        (1, "all", 6, 4, 0),
        (2, "diabetic", 5, 3, 1),
        (3, "no_death_time", 4, 2, 1),
        (4, "expire_flag_zero", 3, 2, 1),
        (5, "not_hospice_or_died", 2, 1, 1),
    )


def test_eligibility_reports_result_of_every_rule(run):
    assert_rows(
        run("stay_eligibility", DISCHARGE_CASES),
        (1, 1, True, True, True, True, None),
        (2, 1, True, True, True, True, None),
        (3, 3, False, True, False, True, "diabetic"),
        (4, 4, True, False, True, True, "no_death_time"),
        (5, 1, True, True, False, True, "expire_flag_zero"),
        (6, 6, True, True, True, False, "not_hospice_or_died"),
    )


def test_code_audit_counts_stay_as_missed_only_without_qualifying_code(run):
    stays = [stay(1), stay(2, icd_code="e11.9"), stay(3, icd_version=9)]
    assert_rows(
        run("qualifying_code_audit", stays, make_diagnoses(1, "e11.9", "e11.9", "I10")),
        (10, "E119", "qualifies", 1, 0),
        (10, "e11.9", "misspelt", 2, 1),
        (9, "E119", "wrong_version", 1, 1),
    )


def test_label_rules_differ_on_day_30_null_locations_and_other_causes(run):
    stays = [
        stay(1),
        stay(2, 31, 32, 1),
        stay(3),
        stay(4, 30, 31, 3, discharge_location=None),
    ]
    stays += [stay(5), stay(6, 10, 11, 5, icd_code="I10"), stay(7, 99, 100, 1)]
    assert_rows(
        run("label_rule_comparison", stays),
        (1, 1, 1, 0, 1, 1),
        (0, 0, 0, 0, 2, 1),
        (1, 0, 1, 1, 1, 1),
        (0, None, 0, 0, 1, 1),
        (0, 0, 1, 1, 1, 1),
    )


def test_subgroup_rates_distinguish_missing_values_from_totals(run):
    by_race = {"A": (1, 1, 1, 1), "(missing)": (1, 1, 0, 0), None: (2, 1, 1, 0.5)}
    stays = [stay(1, race="A"), stay(2, 5, 6, 1)]
    patients = make_rows("patients", (1, "F", 49, 2150))
    assert_rows(
        run("readmission_rates_by_subgroup", stays, patients=patients),
        *[
            (*group, *by_race[group[0]], True)
            for group in product(by_race, ("F", None), ("under 50", None))
        ],
    )


def test_age_bands_include_lower_bounds(run):
    ages = [49, 50, 64, 65, 79, 80]
    patients = make_rows("patients", *[(age, None, age, 2150) for age in ages])
    actual = run(
        "readmission_rates_by_subgroup", list(map(stay, ages)), patients=patients
    )
    bands = [
        (row.age_band, row.n_stays) for row in actual if row.race is row.gender is None
    ]
    assert_rows(
        bands, ("under 50", 1), ("50-64", 2), ("65-79", 2), ("80+", 1), (None, 6)
    )


def test_stay_remains_at_risk_on_censoring_day(run):
    stays = [
        stay(1, 0, 5),
        stay(2, 3, 4.9, 1),
        stay(3, 6.1, 9, 1),
        stay(4, 0, 8),
        stay(5, 0, 20),
        stay(6, 0, None),
    ]
    assert_rows(
        run("time_to_readmission", [*stays, stay(9, 10, 11, icd_code="I10")]),
        (0, 5, 1, 0.2, 0.2),
        (1, 3, 0, 0.2, 0.2),
        (2, 2, 1, 0.4, 0.6),
        *[(horizon, 0, 0, 0.4, 0.6) for horizon in range(3, 366)],
    )


def test_unmapped_codes_count_rows_stays_and_fully_unmapped_stays(run):
    stays = [
        stay(1),
        stay(2, **ICD9_DIAGNOSIS),
        stay(3, **ICD9_DIAGNOSIS, hospital_expire_flag=1),
    ]
    codes = make_diagnoses(1, " 250.00", " 250.00", "4280", version=9) + make_diagnoses(
        1, None, version=None
    )
    assert_rows(
        run("unmapped_codes", stays, codes),
        (9, "25000", 3, 2, 1),
        (None, None, 1, 1, 0),
    )


def test_crosswalk_drops_second_candidate_category_unless_another_code_maps_to_it(run):
    codes = make_diagnoses(1, "4280", version=9) + make_diagnoses(
        1, "428.0", version=None
    )
    codes += (
        make_diagnoses(2, "4280", version=9)
        + make_diagnoses(2, "N19")
        + make_diagnoses(3, "4280")
    )
    counts = {"CHF": (2, 2, 0, 0), "RENLFAIL": (1, 2, 1, 1)}
    assert_rows(
        run("crosswalk_loss_audit", [stay(1), stay(2), stay(3)], codes),
        *[
            (category, *counts.get(category, (0, 0, 0, 0)))
            for category in COMORBIDITIES
        ],
    )


def test_unmapped_code_with_null_version_makes_coding_era_mixed(run):
    codes = (
        make_diagnoses(1, "4280", version=9)
        + make_diagnoses(2, "C50", "C80")
        + make_diagnoses(4, "unknown", version=None)
    )
    era_sizes = {"icd9": 1, "icd10": 2, "mixed": 1}
    prevalence = {("icd9", "CHF"): (1, 1), ("icd10", "METS"): (1, 0.5)}
    assert_rows(
        run(
            "coding_era_prevalence",
            [
                stay(1, **ICD9_DIAGNOSIS),
                stay(2),
                stay(3),
                stay(4),
                stay(5, **ICD9_DIAGNOSIS),
            ],
            codes,
        ),
        *[
            (*key, era_sizes[key[0]], *prevalence.get(key, (0, 0)))
            for key in product(era_sizes, COMORBIDITIES)
        ],
    )


def test_top_diagnoses_are_limited_to_25_with_ties_broken_by_code(run):
    codes = (
        make_diagnoses(1, *[f"A{n:02}" for n in range(26)])
        + make_diagnoses(2, "a.25", "A25")
        + make_diagnoses(2, "A24", version=None)
    )
    titles = make_rows(
        "d_icd_diagnoses", ("A25", 10, "Named"), ("A00", 9, "Of the other version")
    )
    assert_rows(
        run(
            "top_diagnoses", [stay(1), stay(2, 5, 6, 1)], codes, d_icd_diagnoses=titles
        ),
        (10, "A25", 1, "Named", 2, 0.5),
        (10, "E119", 2, None, 2, 0.5),
        *[(10, f"A{n:02}", n + 3, None, 1, 1) for n in range(23)],
    )


def test_drug_name_can_match_multiple_classes(run):
    combination = "Glipizide-METFORMIN"
    excluded = "Insulin (Hyperkalemia)"
    orders = make_prescriptions(
        1, combination, combination, "insulin ", "aspirin", None
    ) + make_prescriptions(9, combination, excluded)
    assert_rows(
        run("drug_name_audit", [stay(1)], prescriptions=orders),
        ("metformin", combination, 3, 2, 1),
        ("sulfonylurea", combination, 3, 2, 1),
        ("insulin", "insulin ", 1, 1, 1),
        ("insulin_excluded", excluded, 1, 1, 0),
    )


def test_lab_item_audit_groups_by_unit_with_exact_median(run):
    ratio_label = "Glucose/Creatinine"
    items = make_rows(
        "d_labitems",
        (GLUCOSE, "Sugar", "Blood", None),
        (1, ratio_label, "Urine", None),
        (2, None, None, None),
    )
    labs = [
        result(n, None, GLUCOSE, 0, value, valueuom="mg")
        for n, value in enumerate([9, 1, 2, 4, INFINITY])
    ]
    assert_rows(
        run(
            "lab_item_audit",
            [],
            d_labitems=items,
            labevents=[*labs, labs[0], result(9, None, GLUCOSE, 0, None)],
        ),
        ("glucose", GLUCOSE, "mg", "Sugar", "Blood", True, 5, 4, 1, 3, 9),
        ("glucose", GLUCOSE, None, "Sugar", "Blood", True, 1, 0, None, None, None),
        ("glucose", 1, None, ratio_label, "Urine", False, 0, 0, None, None, None),
        ("creatinine", 1, None, ratio_label, "Urine", False, 0, 0, None, None, None),
    )


def test_lab_timing_audit_assigns_first_matching_status(run):
    excluded = [
        (None, None, None),
        (9, None, None),
        (1, None, None),
        (1, None, 1),
        (2, 1, 1),
        (1, 2.001, 1),
    ]
    included = [(1, -0.001, 1), (1, 0, 1), (1, 1, NAN), (1, 2, 1)]
    labs = [
        result(n, hadm_id, GLUCOSE, chart_day, value)
        for n, (hadm_id, chart_day, value) in enumerate(excluded + included)
    ]
    single_result_statuses = (
        "outside_cohort",
        "no_number",
        "after_discharge",
        "before_admission",
    )
    assert_rows(
        run(
            "lab_timing_audit",
            [stay(1, 0, 2), stay(2, 0, None)],
            labevents=labs + labs[-2:],
        ),
        ("glucose", "no_stay", 1, 0, 0.1),
        *[("glucose", status, 1, 1, 0.1) for status in single_result_statuses],
        ("glucose", "no_time", 2, 2, 0.2),
        ("glucose", "during_stay", 3, 1, 0.3),
    )


def test_last_lab_origin_is_max_value_at_latest_charttime(run):
    labs = [
        result(1, 1, 52569, 0.5, 7, valueuom="mg"),
        result(2, 1, GLUCOSE, 0.5, 6),
        result(3, 1, GLUCOSE, 3.1, 8),
    ]
    actual = run("last_lab_origins", [stay(1, 0, 3)], labevents=labs)
    assert_rows(actual, (1, "glucose", day(0.5), 7, 1, 52569, "mg", 2))


def test_nan_is_missing_but_zero_and_empty_string_are_not(run):
    stays = [
        stay(n, 5 * n, 5 * n + 1, 1, admission_type="", insurance="x") for n in (1, 2)
    ]
    labs = [result(1, 1, GLUCOSE, 0, NAN), result(2, 1, CREATININE, 0, 0)]
    always_missing = "glucose_last hba1c_last n_distinct_medications on_insulin on_metformin on_sulfonylurea race".split()
    missing_once = [
        "creatinine_last",
        "days_since_last_discharge",
        "days_to_next_admission",
    ]
    assert_rows(
        run(
            "null_profile", stays, labevents=labs, patients=READMISSION_DATA["patients"]
        ),
        *[
            (name, rank, 2, 1, 2, 30)
            for rank, name in enumerate(always_missing, start=1)
        ],
        *[
            (name, rank, 1, 0.5, 2, 30)
            for rank, name in enumerate(missing_once, start=8)
        ],
    )


def test_contrasts_use_sample_stddev_of_finite_values(run):
    actual = run("feature_contrast", **READMISSION_DATA)
    assert len(actual) == 19
    assert_rows(
        [
            row
            for row in actual
            if row.feature in ("anchor_age", "glucose_last", "elix_chf")
        ],
        ("anchor_age", 2, 20, sqrt(200), 3, 30, 20, -10 / sqrt(300)),
        ("glucose_last", 1, 5, None, 0, None, None, None),
        ("elix_chf", 2, 0, 0, 3, 0, 0, None),
    )


def test_correlations_require_two_stays_and_nonzero_variance(run):
    actual = run("feature_correlations", **READMISSION_DATA)
    assert len(actual) == 190
    paired_features = ("readmitted_30d", "glucose_last", "hba1c_last", "elix_chf")
    assert_rows(
        [
            row[1:]
            for row in actual
            if row.feature_a == "anchor_age" and row.feature_b in paired_features
        ],
        ("readmitted_30d", 5, -12 / sqrt(1120 * 1.2)),
        ("glucose_last", 1, None),
        ("hba1c_last", 0, None),
        ("elix_chf", 5, None),
    )
