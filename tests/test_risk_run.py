"""Tests that comorbidity categories propagate from an export to batch and streaming scores, regardless of spelling."""

import pytest

from bounceback.cli import main
from bounceback.models.risk_model import RiskModel
from bounceback.plans.comorbidities import (
    flag_names,
    flagged_categories,
    summarize_codes,
)
from bounceback.sources.export import get_export_path
from bounceback.storage.tables import create_literal_df
from tests import hospital
from tests.support import collect_by_key, get_physical_plan, make_source_df
from tests.worked import CODE_LISTS, make_diagnoses, make_rows, stay

# Synthetic diagnosis codes and the expected categories for a stay billed with them.
CASES = [
    (["I509"], "CHF"),
    (["X1", "I509"], "CHF,chf"),
    (["X2"], "a.b `c`"),
    (["C80", "C50"], "METS"),
    (["k70.3"], "LIVER"),
    (["X3", "C50"], "LIVER,TUMOR"),
    (["K719", "K710", "K80"], ""),
]


def test_categories_differing_only_in_case_or_punctuation_get_unique_columns():
    column_names = flag_names(["CHF", "chf", "Chf", "Liver", "a.b", "a b", ""])
    assert (column_names["CHF"], column_names["Liver"]) == ("elix_chf", "elix_liver")
    assert len(set(column_names.values())) == 7
    assert all(name.isidentifier() and name.islower() for name in column_names.values())


def test_many_categories_share_aggregate_expressions(spark):
    categories = [f"C{n}" for n in range(70)]
    code_map = make_source_df(
        spark,
        "code_map",
        [{"icd10_code": name, "category": name} for name in categories],
    )
    rules = make_source_df(
        spark, "comorbidity_rules", [{"category": "C1", "suppressed_by": "C69"}]
    )
    rows = [
        *enumerate(categories),
        (100, "C1"),
        (100, "C62"),
        (100, "C69"),
        (101, "unlisted"),
        (102, None),
    ]
    summary = summarize_codes(
        create_literal_df(spark, rows, "hadm_id int, icd10_code string"),
        code_map,
        rules,
        categories,
    )
    actual = collect_by_key(
        summary.withColumn("flagged", flagged_categories(categories)),
        "hadm_id",
        "flagged",
        "elix_c1",
    )
    single_category_stays = {n: ([name], n == 1) for n, name in enumerate(categories)}
    assert actual == single_category_stays | {
        100: (["C62", "C69"], False),
        101: ([], False),
        102: ([], None),
    }
    assert get_physical_plan(summary).count("partial_") == 6


def test_mapped_and_added_categories_propagate_to_model_and_both_scorers(
    spark, tmp_path
):
    cases = {patient_id: CASES[patient_id % len(CASES)] for patient_id in range(1, 71)}
    readmissions = [
        stay(100 + n, 5, 6, n, icd_version=9, icd_code="25099")
        for n in cases
        if "LIVER" in cases[n][1]
    ]
    stays = [*map(stay, cases), *readmissions]
    tables = {
        **dict.fromkeys(["patients", "labevents", "prescriptions"], []),
        "admissions": [*stays, stay(999, hospital_expire_flag=1)],
        "diagnoses_icd": stays
        + [
            row
            for stay_id, (codes, _) in cases.items()
            for row in make_diagnoses(stay_id, *codes)
        ],
        "gem": CODE_LISTS["gem"],
        "code_map": CODE_LISTS["code_map"]
        + make_rows("code_map", ("X1", "chf"), ("X2", "a.b `c`"), ("X3", "LIVER")),
        "comorbidity_rules": CODE_LISTS["comorbidity_rules"]
        + [{"category": name} for name in ("chf", "a.b `c`")],
        "d_icd_diagnoses": make_rows(
            "d_icd_diagnoses", ("K703", 10, None), ("K710", 9, None), ("K80", 10, None)
        ),
    }
    export_dir = hospital.write_export(tables, tmp_path / "export")
    output_dir = f"{tmp_path}/out"
    path_args = [
        "--export-dir",
        export_dir,
        "--gem",
        get_export_path(export_dir, "gem"),
        "--out",
        output_dir,
    ]

    main(["risks", *path_args, "--add-category", "LIVER", "K70", "K71"])

    risks = spark.read.parquet(f"{output_dir}/risks")
    unmapped_stays = {row["hadm_id"]: None for row in readmissions}
    assert (
        collect_by_key(risks, "hadm_id", "categories")
        == {n: names for n, (_, names) in cases.items()} | unmapped_stays
    )
    batch_risks = collect_by_key(risks, "hadm_id", "batch_risk")
    assert collect_by_key(risks, "hadm_id", "stream_risk") == pytest.approx(
        batch_risks, abs=1e-9
    )
    assert (
        batch_risks[4] > batch_risks[6]
    ), "these two stays differ in the added category alone"
    saved_categories = RiskModel.load(
        spark, f"{output_dir}/model"
    ).classifier.encoding.comorbidities
    assert saved_categories == [
        "CHF",
        "HTN_C",
        "LIVER",
        "METS",
        "TUMOR",
        "a.b `c`",
        "chf",
    ]


def test_add_category_requires_prefix(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "risks",
                "--export-dir",
                "export",
                "--gem",
                "gem.csv",
                "--out",
                "out",
                "--add-category",
                "LIVER",
            ]
        )
    assert "at least one prefix" in capsys.readouterr().err
