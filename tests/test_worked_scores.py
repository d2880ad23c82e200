"""Boundary and tie-breaking tests for score audits, using synthetic rows and hand-computed results."""

from datetime import date
from math import log

from tests.support import day
from tests.worked import (
    NAN,
    TEST_PATIENTS,
    TRAINING_PATIENTS,
    assert_rows,
    make_diagnoses,
    make_prescriptions,
    make_rows,
    stay,
)

MISSING = "(missing)"
FIVE_OUTCOMES = [
    (0.0, 1, {}),
    (0.5, 1, {}),
    (0.5, 0, {}),
    (0.25, 0, {}),
    (0.55, 0, {"patient": TEST_PATIENTS[0]}),
]


def make_scored_stays(outcomes):
    """Build stays and risk scores for model `m` from (risk, label, overrides) tuples.

    Stay IDs start at 1, and patients default to the training split.
    """
    stays, scores = [], []
    for n, (risk, label, overrides) in enumerate(outcomes, start=1):
        stays.append(stay(n, **{"patient": TRAINING_PATIENTS[n]} | overrides))
        stays += [stay(100 + n, 5, 6, stays[-1]["subject_id"])] * label
        scores += make_rows("risk_scores", (n, n, "m", day(1), risk))
    return {"stays": stays, "risk_scores": scores}


def test_selects_latest_valid_score_and_breaks_ties_by_highest_id(run):
    train_patient = TRAINING_PATIENTS[0]
    test_patient = TEST_PATIENTS[0]
    entries = [
        (9, 1, 0.1),
        (2, 2, 0.3),
        (3, 2, 0.2),
        (4, 3, -1),
        (5, 3, NAN),
        (6, 3, 1.001),
        (7, 3, None),
    ]
    scores = [
        (score_id, 1, "m", day(score_day), risk)
        for score_id, score_day, risk in entries
    ]
    scores += [
        (10, 1, "M", day(0), 1.0),
        (11, 2, "m", day(0), 0.0),
        (12, 99, "m", day(0), 0.5),
    ]
    tables = {
        "risk_scores": make_rows("risk_scores", *scores),
        "patients": make_rows("patients", (train_patient, "F", 50, 2150)),
    }
    assert_rows(
        run(
            "scored_outcomes",
            [stay(1, patient=train_patient, race=" a"), stay(2, patient=test_patient)],
            **tables
        ),
        ("m", 1, train_patient, day(1), 0.2, 0, "train", " a", "F", "50-64"),
        ("M", 1, train_patient, day(1), 1, 0, "train", " a", "F", "50-64"),
        ("m", 2, test_patient, day(1), 0, 0, "test", MISSING, MISSING, MISSING),
    )


def test_bins_include_lower_bound_and_last_bin_includes_one(run):
    assert_rows(
        run(
            "reliability_table",
            **make_scored_stays(
                [(0, 0, {}), (0.099, 1, {}), (0.1, 0, {}), (0.9, 0, {}), (1, 1, {})]
            )
        ),
        ("m", 0, 2, 1, 0.0495, 0.5),
        ("m", 1, 1, 0, 0.1, 0),
        ("m", 9, 2, 1, 0.95, 0.5),
    )


def test_metrics_count_auc_ties_as_half_clip_log_loss_and_bin_calibration_error(run):
    training_loss = -log(0.000001 * 0.5 * 0.5 * 0.75)
    test_loss = -log(0.45)
    assert_rows(
        run("score_metrics", **make_scored_stays(FIVE_OUTCOMES)),
        ("m", "train", 4, 2, 0.3125, 0.390625, training_loss / 4, 0.3125, 0.375),
        ("m", "test", 1, 0, 0.55, 0.3025, test_loss, 0.55, None),
        ("m", "all", 5, 2, 0.36, 0.373, (training_loss + test_loss) / 5, 0.36, 0.25),
    )


def test_tied_risks_share_one_threshold(run):
    assert_rows(
        run("threshold_curve", **make_scored_stays(FIVE_OUTCOMES)),
        ("m", 0.55, 0, 1, 0, 1 / 3, 0),
        ("m", 0.5, 1, 2, 0.5, 2 / 3, 1 / 3),
        ("m", 0.25, 1, 3, 0.5, 1, 0.25),
        ("m", 0, 2, 3, 1, 1, 0.4),
    )


def test_risk_threshold_and_minimum_group_size_are_inclusive(run):
    race_a, race_b = {"race": "A"}, {"race": "B"}
    outcomes = (
        [(0.2, 1, race_a), (0.19, 1, race_a)]
        + [(0.2, 0, race_a)] * 28
        + [(0.1, 0, race_b)] * 29
    )
    overall_metrics = (59, 59, 2, 8.89 / 59, 2.7061 / 59, 72 / 114, 0.5, 28 / 57, False)
    assert_rows(
        run("subgroup_performance", **make_scored_stays(outcomes)),
        ("m", "race", "A", 30, 30, 2, 5.99 / 30, 2.4161 / 30, 0.25, 0.5, 1, False),
        ("m", "race", "B", 29, 29, 0, 0.1, 0.01, None, None, 0, True),
        ("m", "gender", MISSING, *overall_metrics),
        ("m", "age_band", MISSING, *overall_metrics),
        ("m", "all", "all", *overall_metrics),
    )


def test_wilson_interval_bounds_reach_exactly_zero_and_one(run):
    outcomes = [
        (0.1, 0, {"race": "A"}),
        (1, 1, {"race": "B"}),
        (0.5, 1, {}),
        (0.55, 0, {}),
    ]
    actual = run("subgroup_reliability", **make_scored_stays(outcomes))
    assert_rows(
        [row[2:] for row in actual if row.dimension == "race"],
        ("A", 1, 1, 0.1, 0, 0, 0.793457),
        ("B", 9, 1, 1, 1, 0.206543, 1),
        (MISSING, 5, 2, 0.525, 0.5, 0.094529, 0.905471),
    )
    assert (
        len(actual),
        min(row.rate_low for row in actual),
        max(row.rate_high for row in actual),
    ) == (9, 0, 1)


def test_tied_risks_share_decile_and_comorbidity_mean_excludes_unmapped_stays(run):
    unmapped_diagnosis = {"icd_version": 9, "icd_code": "25000"}
    outcomes = [
        (0.0, 1, {}),
        (0.5, 1, {}),
        (0.5, 0, unmapped_diagnosis),
        (0.25, 0, {}),
        (0.55, 0, unmapped_diagnosis),
    ]
    assert_rows(
        run(
            "illness_at_equal_risk",
            codes=make_diagnoses(2, "I509"),
            **make_scored_stays(outcomes)
        ),
        ("m", 1, MISSING, 1, 0, 1, 1, 0),
        ("m", 3, MISSING, 1, 0.25, 0, 1, 0),
        ("m", 5, MISSING, 2, 0.5, 0.5, 1, 1),
        ("m", 9, MISSING, 1, 0.55, 0, 0, None),
    )


def test_error_slices_cover_single_flags_and_flag_pairs(run):
    tables = make_scored_stays([(0.1, 1, {}), (0.2, 1, {}), (0.5, 0, {})]) | {
        "prescriptions": make_prescriptions(1, "insulin")
    }
    assert_rows(
        run(
            "error_slices",
            codes=make_diagnoses(1, "I509") + make_diagnoses(2, "I509"),
            **tables
        ),
        ("m", "elix_chf", None, 2, 0.15, 1, 0.725, 0.725 * 3 / 1.7, 1, True),
        ("m", "on_insulin", None, 1, 0.1, 1, 0.81, 0.81 * 3 / 1.7, 1, True),
        ("m", "elix_chf", "on_insulin", 1, 0.1, 1, 0.81, 0.81 * 3 / 1.7, 1, True),
    )


def test_worklist_weeks_start_on_monday_and_top_decile_size_rounds_up(run):
    stays = [stay(n, 0, 3.999 if n <= 10 else 4, min(n, 21)) for n in range(1, 23)] + [
        stay(23, 0, None)
    ]
    scores = [(n, n, "m", day(4), 0.9 if n > 20 else 0.1) for n in range(1, 24)]
    assert_rows(
        run("outreach_worklist", stays, risk_scores=make_rows("risk_scores", *scores)),
        ("m", date(2149, 12, 29), 1, 1, 0.1, 1, 10),
        ("m", date(2150, 1, 5), 21, 21, 0.9, 1, 11),
        ("m", date(2150, 1, 5), 11, 11, 0.1, 2, 11),
    )
