"""End-to-end tests for the batch jobs and their CLI commands."""

import gzip
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from bounceback.cli import main
from bounceback.jobs import chain, queries
from bounceback.jobs.admissions import AdmissionsStore
from bounceback.jobs.cohort import discharge_locations, run_cohort_job
from bounceback.jobs.features import run_feature_job
from bounceback.jobs.refresh import CohortStore
from bounceback.jobs.staging import stage_export, write_sample_export
from bounceback.models.risk_model import RiskModel
from bounceback.plans.cohort import build_cohort, get_eligible_stays
from bounceback.plans.study_data import StudyData
from bounceback.session import temporary_settings
from bounceback.sources.deliveries import get_accepted_stays, parse_deliveries
from bounceback.sources.export import ExportError, get_export_path, read_csv
from bounceback.sources.schemas import HOSPITAL_TABLES, TABLE_SCHEMAS
from bounceback.specs import load_spec_sql
from tests import hospital
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    get_physical_plan,
    run_sql,
    make_source_df,
)


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    return hospital.write_export(
        hospital.generate_edge_case_tables(), tmp_path_factory.mktemp("export")
    )


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).iterdir()}


def test_cohort_and_feature_commands(
    spark, export_dir, awkward_dir, tmp_path, caplog, either_size
):
    cohort_path = f"{tmp_path}/new/cohort"
    features_path = f"{tmp_path}/new/features"
    gem_path = get_export_path(export_dir, "gem")
    with caplog.at_level(logging.INFO, "bounceback"):
        main(["cohort", "--export-dir", export_dir, "--out", cohort_path])
        main(
            [
                "features",
                "--export-dir",
                export_dir,
                "--cohort",
                cohort_path,
                "--gem",
                gem_path,
                "--out",
                features_path,
            ]
        )

    expected = run_sql(awkward_dir, load_spec_sql("readmission_cohort"))
    assert_same_rows(spark.table("cohort"), expected)
    assert_same_rows(
        spark.read.parquet(features_path),
        run_sql(awkward_dir, load_spec_sql("feature_table")),
    )
    saved_order = [
        (row["subject_id"], row["admittime"])
        for row in pq.read_table(cohort_path).to_pylist()
    ]
    assert saved_order == sorted(saved_order)
    assert (
        spark.sql("SELECT * FROM admissions JOIN diagnoses_icd USING (hadm_id)").count()
        > 0
    )
    for message in (
        f"{len(expected)} stays of",
        "cannot translate",
        "30 columns",
        "hba1c_last",
    ):
        assert message in caplog.text


def test_all_categories_derives_model_input_flags_from_rules_table(
    spark, export_dir, awkward, tmp_path
):
    cohort_path = f"{tmp_path}/cohort"
    features_path = f"{tmp_path}/features"
    gem_path = get_export_path(export_dir, "gem")
    awkward.cohort.write.parquet(cohort_path)
    main(
        [
            "features",
            "--export-dir",
            export_dir,
            "--cohort",
            cohort_path,
            "--gem",
            gem_path,
            "--out",
            features_path,
            "--all-categories",
        ]
    )

    coefficients = RiskModel.fit(
        spark.read.parquet(features_path), method="none"
    ).classifier.named_coefficients()
    flags = sorted(
        name.removeprefix("elix_")
        for name in collect_by_key(coefficients, "input_name")
        if name.startswith("elix_")
    )
    assert flags == ["chf", "dm", "dmcx", "htn_c", "mets", "tumor"]


def test_discharge_location_check_sorts_by_descending_count(
    spark, export_dir, awkward_dir, capsys
):
    locations = discharge_locations(spark, export_dir)
    assert_same_rows(
        locations, run_sql(awkward_dir, load_spec_sql("discharge_location_counts"))
    )
    counts = [row.n for row in locations.collect()]
    assert counts == sorted(counts, reverse=True)

    main(["cohort", "--export-dir", export_dir, "--check-discharge-locations"])
    assert "Home Hospice" in capsys.readouterr().out


@pytest.mark.parametrize("saved", [False, True])
def test_every_discharge_location_is_listed(spark, tmp_path, capsys, saved):
    locations = [f"WARD {n:03}" for n in range(120)]
    stays = [{"discharge_location": name} for name in ["HOSPCE", *locations * 2]]
    input_dir = hospital.write_export({"admissions": stays}, tmp_path / "export")
    output_dir = f"{tmp_path}/locations"
    main(
        [
            "cohort",
            "--export-dir",
            input_dir,
            "--check-discharge-locations",
            *["--out", output_dir] * saved,
        ]
    )

    expected = [
        "discharge_location\tn",
        *[f'"{name}"\t2' for name in locations],
        '"HOSPCE"\t1',
    ]
    assert capsys.readouterr().out.splitlines() == expected
    assert not saved or spark.read.parquet(output_dir).count() == 121


def test_chain_rebuilds_features_when_categories_change(
    spark, export_dir, tmp_path, capsys
):
    command = [
        "chain",
        "--export-dir",
        export_dir,
        "--gem",
        get_export_path(export_dir, "gem"),
        "--out",
        str(tmp_path),
    ]
    for option, n_flags in ((["--categories", "CHF"], 1), (["--all-categories"], 6)):
        main(command + option)
        assert '"features"\t"built"' in capsys.readouterr().out
        assert len(spark.read.parquet(f"{tmp_path}/features").columns) == 21 + n_flags


def test_chain_resumes_after_crash_and_rebuilds_on_new_input(
    spark, awkward, tmp_path, monkeypatch
):
    input_dir = hospital.write_export(
        hospital.generate_edge_case_tables(), tmp_path / "export"
    )
    output_dir = f"{tmp_path}/out"

    def run_pipeline(**options):
        report = chain.run_chain(
            spark, input_dir, get_export_path(input_dir, "gem"), output_dir, **options
        )
        return collect_by_key(report, "stage", "action", "n_rows", "n_null_cells")

    def fail_after_partial_write(*_):
        spark.range(3).write.parquet(f"{output_dir}/features")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(chain, "run_feature_job", fail_after_partial_write)
        run_pipeline()
    cohort_mtimes = get_file_mtimes(f"{output_dir}/cohort")

    cohort = awkward.cohort.toArrow()
    features = awkward.features.toArrow()
    assert run_pipeline() == {
        "cohort": ("reused", len(cohort), sum(column.null_count for column in cohort)),
        "features": (
            "built",
            len(features),
            sum(column.null_count for column in features),
        ),
    }
    assert get_file_mtimes(f"{output_dir}/cohort") == cohort_mtimes
    assert_same_rows(spark.read.parquet(f"{output_dir}/features"), features)

    hospital.write_export({"admissions": []}, tmp_path / "export")
    assert run_pipeline(stop_after_cohort=True) == {
        "cohort": ("built", 0, 0),
        "features": ("stopped", None, None),
    }
    assert run_pipeline() == {"cohort": ("reused", 0, 0), "features": ("built", 0, 0)}


def test_staging_handles_irregular_headers_and_preserves_embedded_crlf(spark, tmp_path):
    input_dir = hospital.write_export(
        dict.fromkeys(HOSPITAL_TABLES[1:], []), tmp_path / "export"
    )
    csv_parts = [
        b'subject_id,gender,anchor_age,anchor_year\r\n0,"a\r\nb",50,2150\r\n',
        b",subject_id,gender,anchor_age,anchor_year\n9,1,F,50,2150\n",
        b"subject_id,gender,anchor_age,anchor_year,\n2,F,50,2150,\n",
        b"subject_id,note,gender,anchor_age,anchor_year,note\n3,x,F,50,2150,y\n",
        b"GENDER,subject_id,gender,anchor_age,anchor_year\nx,4,F,50,2150\n",
        b"anchor_year,anchor_age,gender,subject_id\n2150,50,F,5",
    ]
    patients_dir = Path(get_export_path(input_dir, "patients"))
    patients_dir.mkdir()
    for index, content in enumerate(csv_parts):
        (patients_dir / f"{index}.csv.gz").write_bytes(gzip.compress(content))

    stage_export(spark, input_dir, f"{tmp_path}/tables")
    assert sorted(spark.table("patients").collect()) == [
        (n, "F" if n else "a\r\nb", 50, 2150) for n in range(6)
    ]
    (patients_dir / "6.csv.gz").write_bytes(
        gzip.compress(b"subject_id,GENDER,anchor_age,anchor_year\n")
    )
    with pytest.raises(ExportError, match="patients .* lacks the columns gender"):
        stage_export(spark, input_dir, f"{tmp_path}/tables")


def test_single_large_file_is_cast_and_written_in_parallel(
    spark, export_dir, awkward_dir, tmp_path, as_if_large
):
    totals = stage_export(spark, export_dir, str(tmp_path))
    assert_same_rows(
        totals, run_sql(awkward_dir, load_spec_sql("stage_hospital_export"))
    )
    assert len(spark.table("labevents").inputFiles()) == 8
    labs = read_csv(
        spark, get_export_path(export_dir, "labevents"), "labevents", spread=True
    )
    after_shuffle, before_shuffle = get_physical_plan(labs).split("Exchange")
    assert "try_cast" in after_shuffle and "try_cast" not in before_shuffle


@pytest.mark.parametrize(
    ("first_size", "tasks", "is_shuffled"), [(100, "200", False), (20_000, "8", True)]
)
def test_part_files_are_repartitioned_only_when_sizes_are_skewed(
    spark, tmp_path, as_if_large, monkeypatch, first_size, tasks, is_shuffled
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    sizes = [first_size] + [100] * 7
    for index, size in enumerate(sizes):
        lines = ["subject_id", *map(str, range(size))]
        (tmp_path / f"part [{index}] 5%.csv.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        patients = read_csv(
            spark, str(tmp_path), "patients", ["subject_id"], spread=True
        )
        assert ("Exchange" in get_physical_plan(patients)) == is_shuffled
    assert sorted(row.subject_id for row in patients.collect()) == sorted(
        n for size in sizes for n in range(size)
    )


def test_staging_preserves_all_rows_and_values(
    spark, export_dir, awkward, awkward_dir, tmp_path
):
    totals = stage_export(spark, export_dir, str(tmp_path))
    assert_same_rows(
        totals, run_sql(awkward_dir, load_spec_sql("stage_hospital_export"))
    )
    for table in HOSPITAL_TABLES:
        assert_same_rows(spark.table(table), awkward[table])


def test_sample_export_has_complete_patient_records_and_supports_both_jobs(
    spark, awkward, export_dir, tmp_path
):
    sample_dir = f"{tmp_path}/sample"
    write_sample_export(spark, awkward, sample_dir, n_patients=30)
    subject_ids = list(
        collect_by_key(
            write_sample_export(spark, awkward, sample_dir, n_patients=10), "subject_id"
        )
    )
    is_sampled = col("subject_id").isin(subject_ids)

    assert len(subject_ids) == 10
    for table in HOSPITAL_TABLES:
        assert_same_rows(
            read_csv(spark, get_export_path(sample_dir, table), table),
            awkward[table].where(is_sampled),
        )
    assert_same_rows(
        run_cohort_job(spark, sample_dir, f"{tmp_path}/cohort"),
        awkward.cohort.where(is_sampled),
    )
    features = run_feature_job(
        spark,
        sample_dir,
        f"{tmp_path}/cohort",
        get_export_path(export_dir, "gem"),
        f"{tmp_path}/out",
    )
    sampled = StudyData(
        lambda table: (
            awkward[table].where(is_sampled)
            if table in HOSPITAL_TABLES
            else awkward[table]
        )
    )
    assert_same_rows(features, sampled.features)


def test_ingest_quarantines_rejected_lines_with_raw_text(
    spark, awkward, awkward_dir, tmp_path
):
    line_statuses = queries.ingest_admission_files(spark, awkward_dir, str(tmp_path))
    rejected = awkward.admission_lines.join(
        line_statuses.where("status != 'ok'").select("line_id", "status"), "line_id"
    )
    assert {row.status for row in rejected.collect()} == {
        "bad_shape",
        "bad_value",
        "missing_key",
    }
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), rejected)


def test_delivery_merge_is_order_independent_and_idempotent(
    spark, awkward, awkward_dir, tmp_path
):
    accepted = get_accepted_stays(parse_deliveries(awkward.admission_lines))
    for delivery_ids in ([4, 0], [5], [1, 3, 0], [2], [5]):
        store = AdmissionsStore(spark, str(tmp_path))
        store.initialize(awkward.admissions)
        store.merge(
            accepted.where(
                col("file_name").isin([f"delivery_{n}.csv" for n in delivery_ids])
            )
        )
    assert_same_rows(
        store.read(), run_sql(awkward_dir, load_spec_sql("upsert_admissions"))
    )


def test_cohort_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward, awkward_dir, tmp_path
):
    changes = queries.refresh_cohort(spark, awkward_dir, str(tmp_path))
    assert {row.change for row in changes.collect()} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert queries.refresh_cohort(spark, awkward_dir, str(tmp_path)).isEmpty()

    merged = (
        AdmissionsStore(spark, f"{tmp_path}/admissions")
        .read()
        .select(*TABLE_SCHEMAS["admissions"])
    )
    assert_same_rows(
        CohortStore(spark, f"{tmp_path}/cohort").read(),
        build_cohort(merged, awkward.diagnoses_icd),
    )


def test_reassigning_stay_relabels_both_patients(spark, tmp_path):
    def make_stay(hadm_id, subject_id, admit_day):
        timestamps = {"admittime": day(admit_day), "dischtime": day(admit_day + 1)}
        eligibility_fields = {
            "icd_version": 9,
            "icd_code": "250",
            "hospital_expire_flag": 0,
        }
        return {
            "hadm_id": hadm_id,
            "subject_id": subject_id,
            **timestamps,
            **eligibility_fields,
        }

    stays = [make_stay(1, 1, 0), make_stay(2, 2, 0), make_stay(3, 1, 5)]
    reassigned = [make_stay(3, 2, 5)]
    diagnoses = make_source_df(spark, "diagnoses_icd", stays + reassigned)
    store = CohortStore(spark, str(tmp_path))
    store.initialize(
        build_cohort(make_source_df(spark, "admissions", stays), diagnoses)
    )
    correction = make_source_df(spark, "admissions", reassigned)

    changes = store.refresh(correction, get_eligible_stays(correction, diagnoses))
    assert collect_by_key(changes, "hadm_id", "old_label", "new_label") == {
        1: (1, 0),
        2: (0, 1),
        3: (0, 0),
    }


def test_merge_late_labs_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        queries.merge_late_labs(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert {row.change for row in first_run.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(second_run, first_run)


def test_query_command_saves_report(spark, awkward_dir, tmp_path, capsys):
    main(
        ["query", "cohort_attrition", "--data-dir", awkward_dir, "--out", str(tmp_path)]
    )
    assert "no_death_time" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_query_command_prints_all_rows_without_output_path(spark, awkward_dir, capsys):
    main(["query", "time_to_readmission", "--data-dir", awkward_dir])
    assert len(capsys.readouterr().out.splitlines()) == 1 + 366


def test_stage_command_fails_and_reports_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            ["stage", "--export-dir", str(tmp_path), "--data-dir", f"{tmp_path}/tables"]
        )
    assert "Table patients is missing" in capsys.readouterr().err
    assert not (tmp_path / "tables").exists()


def test_query_command_persists_tables_to_requested_directory(
    spark, awkward_dir, tmp_path
):
    main(
        [
            "query",
            "upsert_admissions",
            "--data-dir",
            awkward_dir,
            "--keep-in",
            str(tmp_path),
        ]
    )
    assert AdmissionsStore(spark, f"{tmp_path}/admissions").table.exists()
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                "cohort_summary",
                "--data-dir",
                awkward_dir,
                "--keep-in",
                str(tmp_path),
            ]
        )
