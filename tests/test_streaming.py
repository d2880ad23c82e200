"""Tests that each streaming job matches its batch result after out-of-order input, a failure and a restart."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, max_by, min_by

from bounceback.cli import FEEDS, main
from bounceback.concepts import COMORBIDITIES
from bounceback.models.risk_model import RiskModel
from bounceback.plans.cohort import qualifying_stays
from bounceback.plans.features import with_features
from bounceback.plans.labs import get_last_lab_values
from bounceback.plans.medications import summarize_medications
from bounceback.session import temporary_settings
from bounceback.sources.records import SourceTables
from bounceback.specs import load_spec_sql
from bounceback.storage import sizes
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import materialize
from bounceback.streaming.feeds import read_feed
from bounceback.streaming.labels import build_label_job
from bounceback.streaming.labs import (
    summarize_daily_results,
    daily_summary_job,
    build_last_value_job,
)
from bounceback.streaming.medications import build_medication_job
from bounceback.streaming.monitor import build_calibration_job
from bounceback.streaming.scoring import build_scoring_job
from tests import hospital
from tests.support import assert_same_rows, collect_by_key, day, run_sql, make_source_df


@pytest.fixture
def replay(spark, tmp_path):
    """Stream a table in three micro-batches. The second is written but not committed, so it is applied twice."""

    def run_replay(table_name, job_factory):
        rows = hospital.generate_edge_case_tables()[table_name]
        feed_dir = tmp_path / "feed"
        feed_dir.mkdir()

        def write_batch(index):
            pq.write_table(
                hospital.to_arrow_table(table_name, rows[index::3]),
                feed_dir / f"{index}.parquet",
            )

        def create_job():
            return job_factory(
                read_feed(spark, table_name, str(feed_dir), max_files_per_batch=1),
                f"{tmp_path}/table",
            )

        job, batch_results = create_job(), []

        def fail_after_second_batch(batch_df):
            batch_results.append(job.apply_batch(batch_df))
            if len(batch_results) == 2:
                raise ConnectionError("made-up failure")

        write_batch(0)
        write_batch(1)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            replace(job, apply_batch=fail_after_second_batch).catch_up()
        write_batch(2)
        return create_job().catch_up()

    return run_replay


@pytest.fixture(scope="module")
def model_path(spark, awkward, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    RiskModel.fit(awkward.features).save(spark, path)
    return path


def test_labels(replay, awkward):
    labels_df = replay(
        "admissions",
        lambda feed, path: build_label_job(feed, awkward.diagnoses_icd, path),
    )
    assert_same_rows(labels_df, awkward.cohort)


def test_last_lab_values(replay, awkward, as_if_large):
    actual_df = replay(
        "labevents", lambda feed, path: build_last_value_job(feed, awkward.stays, path)
    )
    expected_df = get_last_lab_values(awkward.stays, awkward.labevents)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    has_latest_charttime = "latest_charttime = greatest(hba1c_charttime, glucose_charttime, creatinine_charttime)"
    assert actual_df.where(has_latest_charttime).count() == expected_df.count()


def test_daily_lab_summary(replay, awkward):
    assert_same_rows(
        replay("labevents", daily_summary_job),
        summarize_daily_results(awkward.labevents),
    )


def test_medication_features(replay, awkward):
    actual_df = replay(
        "prescriptions",
        lambda feed, path: build_medication_job(feed, awkward.stays, path),
    )
    assert_same_rows(
        actual_df, summarize_medications(awkward.stays, awkward.prescriptions)
    )


def test_discharge_scoring(spark, replay, awkward, model_path):
    model = RiskModel.load(spark, model_path)
    actual_df = replay(
        "admissions",
        lambda feed, path: build_scoring_job(feed, awkward, model_path, path),
    )

    expected_risks = collect_by_key(model.score(awkward.features), "hadm_id", "risk")
    diabetic_stays = set(map(tuple, qualifying_stays(awkward.diagnoses_icd).collect()))
    expected_statuses = {
        hadm_id: (
            "eligible"
            if hadm_id in expected_risks
            else (
                "excluded"
                if (subject_id, hadm_id) in diabetic_stays
                else "not_diabetic"
            )
        )
        for hadm_id, subject_id in collect_by_key(
            awkward.admissions, "hadm_id", "subject_id"
        ).items()
    }
    assert collect_by_key(actual_df, "hadm_id", "status") == expected_statuses
    assert collect_by_key(actual_df.dropna(), "hadm_id", "risk") == pytest.approx(
        expected_risks
    )


def test_calibration_monitor(replay, awkward, awkward_dir):
    actual_df = replay(
        "risk_scores",
        lambda feed, path: build_calibration_job(feed, awkward.cohort, path),
    )
    scores = run_sql(awkward_dir, load_spec_sql("scored_outcomes")).to_pandas()
    quarterly_groups = scores.groupby(
        ["model_name", scores.dischtime.dt.to_period("Q").dt.start_time.dt.date]
    )

    metrics = {tuple(row[:2]): tuple(row[2:]) for row in actual_df.collect()}
    assert len(metrics) == quarterly_groups.ngroups
    for key, stays in quarterly_groups:
        risk, label = stays.risk, stays.readmitted_30d
        assert metrics[key] == pytest.approx(
            (len(stays), risk.mean(), label.mean(), ((risk - label) ** 2).mean())
        )


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    duplicates = [{"labevent_id": 1, "itemid": 1, "charttime": day(0)}] * 50_000
    (tmp_path / "feed").mkdir()
    pq.write_table(
        hospital.to_arrow_table("labevents", duplicates),
        tmp_path / "feed" / "flood.parquet",
    )
    job = daily_summary_job(
        read_feed(spark, "labevents", f"{tmp_path}/feed"), f"{tmp_path}/table"
    )
    query = job.start(partitions=2)
    query.awaitTermination()

    (dedupe_operator,) = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 20
    assert dedupe_operator.numShufflePartitions == 2
    assert "rocksdbPutCount" in dedupe_operator.customMetrics
    assert collect_by_key(job.table.read(), "itemid", "n_results") == {1: 1}


def test_discharge_missing_from_history_matches_batch_score(
    spark, awkward, model_path, tmp_path
):
    inverted_stay_id = (
        awkward.cohort.where("dischtime < admittime").orderBy("hadm_id").first().hadm_id
    )
    is_new = col("hadm_id") == inverted_stay_id
    awkward.admissions.where(is_new).write.parquet(f"{tmp_path}/feed")
    history = SourceTables(
        lambda table: (
            awkward[table].where(~is_new) if table == "admissions" else awkward[table]
        )
    )

    job = build_scoring_job(
        read_feed(spark, "admissions", f"{tmp_path}/feed"),
        history,
        model_path,
        f"{tmp_path}/table",
    )
    expected_df = RiskModel.load(spark, model_path).score(
        awkward.features.where(is_new)
    )
    assert_same_rows(
        job.catch_up().select("hadm_id", "risk"), expected_df.select("hadm_id", "risk")
    )


def test_scoring_uses_comorbidity_categories_from_trained_model(
    spark, awkward, tmp_path
):
    liver_df = awkward.code_map.where("category = 'CHF'").withColumn(
        "category", lit("Liver")
    )
    sources = SourceTables(
        lambda table: (
            awkward[table].union(liver_df) if table == "code_map" else awkward[table]
        )
    )
    with_features(awkward.cohort, sources, [*COMORBIDITIES, "Liver"]).write.parquet(
        f"{tmp_path}/features"
    )
    features_df = spark.read.parquet(f"{tmp_path}/features")
    model = RiskModel.fit(features_df)
    model.save(spark, f"{tmp_path}/model")
    awkward.admissions.write.parquet(f"{tmp_path}/feed")

    feed = read_feed(spark, "admissions", f"{tmp_path}/feed")
    job = build_scoring_job(feed, sources, f"{tmp_path}/model", f"{tmp_path}/out")
    assert not features_df.where("elix_liver").isEmpty()
    assert_same_rows(
        job.catch_up().select("hadm_id", "risk").dropna(),
        model.score(features_df).select("hadm_id", "risk"),
    )


def iter_scans_with_ancestors(node, ancestors=()):
    """Yield each Parquet scan in a physical plan with the names of its ancestor nodes, nearest first."""
    if node.nodeName().startswith("Scan parquet"):
        yield node, ancestors
    for child_index in range(node.children().size()):
        yield from iter_scans_with_ancestors(
            node.children().apply(child_index), (node.nodeName(), *ancestors)
        )


@pytest.mark.parametrize(
    "name", ["labels", "last-labs", "medications", "scoring", "calibration"]
)
def test_small_batch_filters_static_tables_before_shuffle(
    spark, awkward, model_path, tmp_path, monkeypatch, name
):
    input_df = awkward[FEEDS[name]].join(awkward.stays.limit(5), "hadm_id", "left_semi")
    output_path = f"{tmp_path}/table"
    job = {
        "labels": lambda: build_label_job(input_df, awkward.diagnoses_icd, output_path),
        "last-labs": lambda: build_last_value_job(input_df, awkward.stays, output_path),
        "medications": lambda: build_medication_job(
            input_df, awkward.stays, output_path
        ),
        "scoring": lambda: build_scoring_job(
            input_df, awkward, model_path, output_path
        ),
        "calibration": lambda: build_calibration_job(
            input_df, awkward.cohort, output_path
        ),
    }[name]()
    batch_df = materialize(job.stream, "batch")
    scans = []
    original_write = DataFrameWriter.parquet

    def record_scans(writer, path):
        scans.extend(
            iter_scans_with_ancestors(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, path)

    def is_static_table(paths):
        return bool(re.search("/by-(hadm|subject)_id-", str(paths)))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans)
    monkeypatch.setattr(
        sizes, "input_bytes", lambda df: 2**50 * is_static_table(df.inputFiles())
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        job.apply_batch(batch_df)

    static_scans = [
        (scan, ancestors)
        for scan, ancestors in scans
        if is_static_table(scan.relation().location().rootPaths())
    ]
    assert static_scans and not job.table.read().isEmpty()
    for scan, ancestors in static_scans:
        assert re.search(
            r"(In|EqualTo)\((hadm|subject)_id", scan.metadata().apply("PushedFilters")
        )
        assert (
            next(node for node in ancestors if node == "Exchange" or "Join" in node)
            == "BroadcastHashJoin"
        )


def test_late_scores_update_only_affected_quarters(spark, awkward, tmp_path):
    job = build_calibration_job(awkward.risk_scores, awkward.cohort, str(tmp_path))
    job.apply_batch(awkward.risk_scores)
    existing_files = set(tmp_path.rglob("*.parquet"))
    n_quarters = job.table.read().select("quarter_start").distinct().count()
    first_id, last_id = awkward.cohort.agg(
        min_by("hadm_id", "dischtime"), max_by("hadm_id", "dischtime")
    ).first()
    late_scores = [
        {"hadm_id": n, "model_name": "late", "scored_at": day(0), "risk": 0.5}
        for n in (first_id, last_id)
    ]
    job.apply_batch(make_source_df(spark, "risk_scores", late_scores))

    written_df = spark.read.parquet(
        *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
    )
    assert written_df.select("quarter_start").distinct().count() == 2 < n_quarters


@pytest.mark.parametrize("name", FEEDS)
def test_stream_command_processes_available_data_and_stops(
    spark, awkward, awkward_dir, model_path, tmp_path, name
):
    feed_dir = f"{tmp_path}/feed"
    output_path = f"{tmp_path}/table"
    awkward[FEEDS[name]].write.parquet(feed_dir)
    main(
        [
            "stream",
            name,
            "--data-dir",
            awkward_dir,
            "--feed",
            feed_dir,
            "--out",
            output_path,
            "--model",
            model_path,
        ]
    )

    actual_df = KeyedTable.open(spark, output_path).read()
    assert not actual_df.isEmpty()
    if name == "medications":
        assert_same_rows(
            actual_df, summarize_medications(awkward.stays, awkward.prescriptions)
        )
