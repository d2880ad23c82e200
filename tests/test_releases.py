"""Tests for atomic publishing: a published view always points to one complete release."""

import uuid

import pytest
from pyspark.sql.functions import assert_true, col

from bounceback import cli
from bounceback.jobs.cohort import publish_cohort
from bounceback.jobs.queries import republish_cohort
from bounceback.sources.records import SourceTables
from bounceback.specs import load_spec_sql
from bounceback.storage.releases import (
    Publication,
    ReleaseError,
    create_schema,
    write_plain,
)
from tests import hospital
from tests.support import run_sql, make_source_df
from tests.worked import stay


@pytest.fixture
def view(spark, tmp_path):
    schema = f"test_{uuid.uuid4().hex}"
    create_schema(spark, schema, f"{tmp_path}/it's here")
    return Publication(spark, f"{schema}.Cohort")


def make_source_tables(spark, *stay_ids: int) -> SourceTables:
    stays = [stay(stay_id) for stay_id in stay_ids]
    return SourceTables.from_frames(
        **{
            name: make_source_df(spark, name, stays)
            for name in ("admissions", "diagnoses_icd")
        }
    )


def test_failed_write_preserves_previous_release(spark, view):
    view.publish(spark.range(10))
    first = view.current()
    failing_df = spark.range(0, 80_000, numPartitions=8).where(
        assert_true(col("id") < 45_000, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        view.publish(failing_df)
    assert (view.current(), view.releases(), spark.table(view.name).count()) == (
        first,
        [first],
        10,
    )
    assert view.publish(spark.range(20)).count() == 20


def test_readers_see_previous_release_until_publish_completes(spark, view):
    def write_and_check_view(df, table_name):
        names = write_plain(df, table_name)
        assert view.read().columns == ["id"]
        return names

    first_df = view.publish(spark.range(10), note="it's the \\ first")
    second_df = view.publish(
        view.read().withColumn("twice", 2 * col("id")).limit(4), write_and_check_view
    )
    assert (first_df.count(), second_df.count(), second_df.columns) == (
        10,
        4,
        ["id", "twice"],
    )
    assert view.note() is None

    assert view.restore(view.releases()[0]).count() == 10
    assert view.note() == "it's the \\ first"
    with pytest.raises(ReleaseError, match="no release"):
        view.restore("20000101_000000000000")


def test_rejects_unversioned_tables_and_invalid_identifiers(spark, view):
    spark.range(3).write.saveAsTable(view.name)
    with pytest.raises(ReleaseError, match="no view of a release"):
        view.publish(spark.range(5))
    assert (spark.table(view.name).count(), view.releases()) == (3, [])
    with pytest.raises(ReleaseError, match="no plain name"):
        Publication(spark, "cohort; DROP TABLE patients")


def test_publish_cohort_rejects_truncated_or_duplicated_export(spark, view):
    publish_cohort(make_source_tables(spark, 1, 2, 3, 4, 5), view.name)
    with pytest.raises(ReleaseError, match="shrink from 5 to 3"):
        publish_cohort(make_source_tables(spark, 1, 2, 3), view.name)
    with pytest.raises(ReleaseError, match="1 rows repeat"):
        publish_cohort(make_source_tables(spark, 1, 1, 2, 3, 4, 5), view.name)
    assert (view.read().count(), len(view.releases())) == (5, 1)
    assert (
        publish_cohort(
            make_source_tables(spark, 1, 2, 3), view.name, max_loss=0.5
        ).count()
        == 3
    )


def test_cli_publishes_lists_and_restores_releases(spark, view, tmp_path, capsys):
    export_dir = hospital.write_export(
        dict.fromkeys(["admissions", "diagnoses_icd"], [stay(1)]), tmp_path / "export"
    )
    for days in ("30", "90"):
        cli.main(
            [
                "cohort",
                "--export-dir",
                export_dir,
                "--publish",
                view.name,
                "--horizon-days",
                days,
            ]
        )
    first, second = view.releases()
    assert view.read().columns[-1] == "readmitted_90d"
    cli.main(["releases", view.name, "--restore", first])
    assert capsys.readouterr().out.splitlines() == [f"{first} (current)", second]
    assert view.read().columns[-1] == "readmitted_30d"


def test_second_release_reflects_incremental_changes(spark, data_dir):
    first, second = (
        republish_cohort(spark, data_dir).orderBy("release_number").collect()
    )
    (summary,) = run_sql(data_dir, load_spec_sql("cohort_summary")).to_pylist()
    changes = run_sql(data_dir, load_spec_sql("refresh_cohort")).to_pylist()
    assert first.asDict() == pytest.approx(
        {"release_number": 1, "is_current": False, **summary}
    )
    assert second.is_current
    change_types = [row["change"] for row in changes]
    assert second.n_stays - first.n_stays == change_types.count(
        "inserted"
    ) - change_types.count("deleted")
    readmission_delta = sum(
        (row["new_label"] or 0) - (row["old_label"] or 0) for row in changes
    )
    assert second.n_readmitted - first.n_readmitted == readmission_delta
