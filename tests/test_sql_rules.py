"""Tests that the SQL rules match the library's own definitions."""

import random
import re

import pytest
from pyspark.sql.functions import col, expr

from bounceback import cli
from bounceback.concepts import DIABETES, DRUG_CLASSES, KEY_LAB_ITEMS, CohortRules
from bounceback.functions.clinical import (
    analyte_for_item,
    in_drug_class,
    is_qualifying_code,
)
from bounceback.plans.cohort import build_cohort, can_return
from bounceback.session import temporary_settings
from bounceback.sources.records import SourceTables
from bounceback.specs import load_spec_sql
from bounceback.sql_rules import load_rules, run_script
from tests import hospital
from tests.support import assert_same_rows, get_physical_plan, run_sql
from tests.worked import GLUCOSE, HBA1C, assert_rows, result, stay


@pytest.fixture
def loaded(spark, awkward):
    load_rules(spark, awkward)


def test_cohort_table_function_matches_build_cohort_across_horizons(
    spark, awkward, loaded
):
    load_rules(spark, awkward)
    for days in (0, 30, 365):
        rules = CohortRules(horizon_days=days)
        actual_df = spark.sql(
            "SELECT * FROM readmission_cohort(horizon_days => :days)", {"days": days}
        )
        expected_df = build_cohort(awkward.admissions, awkward.diagnoses_icd, rules)
        assert_same_rows(
            actual_df, expected_df.withColumnRenamed(rules.label, "readmitted")
        )
    assert_same_rows(
        spark.sql("FROM readmission_cohort()"), spark.sql("FROM readmission_cohort(30)")
    )


def test_scalar_functions_match_column_expressions(spark, awkward, loaded):
    is_diabetes = is_qualifying_code(DIABETES, col("icd_code"), col("icd_version"))
    is_excluded = ~can_return().eqNullSafe(True)
    cases = [
        ("diagnoses_icd", "is_diabetes_code(icd_code, icd_version)", is_diabetes),
        (
            "admissions",
            "is_excluded_discharge(deathtime, hospital_expire_flag, discharge_location)",
            is_excluded,
        ),
        ("labevents", "key_analyte(itemid)", analyte_for_item(KEY_LAB_ITEMS)),
    ]
    for name, drug_class in DRUG_CLASSES.items():
        cases.append(
            (
                "prescriptions",
                f"in_drug_class(drug, '{name}')",
                in_drug_class("drug", drug_class),
            )
        )
    for table_name, sql_expr, column_expr in cases:
        pairs = (
            awkward[table_name].select(expr(sql_expr), column_expr).distinct().collect()
        )
        assert len(pairs) > 1 and all(
            sql_value == python_value for sql_value, python_value in pairs
        ), sql_expr


def test_cohort_plan_inlines_functions_and_avoids_partitioning_by_patient_alone(
    spark, loaded
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(spark.sql("FROM readmission_cohort(90)"))
    assert not re.search("NestedLoop|Cartesian|Python", plan)
    assert "StringStartsWith(icd_code,250)" in plan
    assert not re.search(r"hashpartitioning\(subject_id#\d+L, \d+\)", plan)


def test_same_day_stays_count_as_readmissions(run):
    admit_times = {5: 0.1, 4: 0.2, 2: 0.2, 3: 0.9, 1: 32, 6: 123}
    rows = run(
        "sql_cohort_rules",
        [stay(hadm_id, t, t + 0.05, patient=1) for hadm_id, t in admit_times.items()],
    )
    assert_rows(
        [
            (row.horizon_days, row.hadm_id, row.days_to_next_admission, row.readmitted)
            for row in rows
        ],
        *[(days, hadm_id, 0, 1) for days in (30, 90) for hadm_id in (5, 2, 4)],
        *[
            (30, 3, 32, 0),
            (90, 3, 32, 1),
            (30, 1, 91, 0),
            (90, 1, 91, 0),
            (30, 6, None, 0),
            (90, 6, None, 0),
        ],
    )


def test_day_bucketed_blocks_match_reference_joins_with_tied_and_inverted_timestamps(
    spark, tmp_path
):
    rng = random.Random(0)

    def random_time(nullable: bool = True) -> float | None:
        return None if nullable and rng.random() < 0.1 else rng.randrange(24) / 4

    stays = [
        stay(hadm_id, random_time(False), random_time(), patient=rng.randint(1, 80))
        for hadm_id in range(1, 400)
    ]
    item_ids = [GLUCOSE, HBA1C]
    labs = [
        result(
            n, rng.randrange(400), rng.choice(item_ids), random_time(), random_time()
        )
        for n in range(3_000)
    ]
    data_dir = hospital.write_parquet(
        {"admissions": stays, "diagnoses_icd": stays[40:], "labevents": labs}, tmp_path
    )
    load_rules(spark, SourceTables.from_parquet(spark, data_dir))
    for block in ("prior_utilization", "last_lab_values"):
        assert_same_rows(spark.table(block), run_sql(data_dir, load_spec_sql(block)))


def test_feature_table_scans_only_key_labs_and_avoids_cross_joins(
    spark, loaded, as_if_large
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(spark.sql("FROM feature_table(90)"))
    assert not re.search("NestedLoop|Cartesian|Python", plan)
    assert plan.count("labevents.parquet") == 1 and "In(itemid" in plan


def test_cli_runs_parameterized_sql_script(spark, tmp_path, capsys):
    stays = [
        stay(1, 0, 1, patient=1, insurance="a;b"),
        stay(2, 50, 51, patient=1, insurance="a;b"),
        stay(3),
    ]
    data_dir = hospital.write_parquet(
        {"admissions": stays, "diagnoses_icd": stays}, tmp_path
    )
    (tmp_path / "rate.sql").write_text(
        "CREATE OR REPLACE TEMPORARY FUNCTION percent(x DOUBLE) RETURN 100 * x;\n"
        "SELECT percent(rate) AS rate\n"
        "FROM (SELECT avg(readmitted) AS rate FROM readmission_cohort(:days) WHERE insurance = :payer);\n"
    )
    cli.main(
        [
            "sql",
            f"{tmp_path}/rate.sql",
            "--data-dir",
            data_dir,
            "--set",
            "days",
            "60",
            "--set",
            "payer",
            "a;b",
        ]
    )
    assert capsys.readouterr().out.split() == ["rate", "50.0"]
    with pytest.raises(ValueError, match="no statement"):
        run_script(spark, " ;\n")
