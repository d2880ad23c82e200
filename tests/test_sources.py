"""Tests for CSV exports, saved tables and keyed tables, using synthetic strings that stress CSV writing and parsing."""

import csv
import gzip
import itertools
from datetime import datetime
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from bounceback import cli
from bounceback.session import run_concurrently, temporary_settings
from bounceback.sources.deliveries import parse_deliveries
from bounceback.sources.export import ExportError, read_csv, write_csv
from bounceback.storage import files
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.scratch import generate_scratch_path, materialize, scratch_scope
from bounceback.storage.tables import create_literal_df, save_table
from tests import hospital, support
from tests.support import assert_same_rows, collect_by_key, day, make_source_df

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "0389",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "\r",
    "\r\n",
    "a\nb",
    "#x",
    "\0",
    "null",
]
SPECIAL_CHAR_COMBINATIONS = [
    "".join(chars)
    for length in range(5)
    for chars in itertools.product('\0"\n\r,\\ a', repeat=length)
]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.none() | st.text() | st.text(',"\\\r\n\t a'), min_size=20, max_size=60)
)
@example(EDGE_CASE_STRINGS)
@example(SPECIAL_CHAR_COMBINATIONS)
def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, strings):
    df = make_source_df(
        spark, "gem", [{"icd9cm": s, "icd10cm": s, "approximate": s} for s in strings]
    ).coalesce(1)
    write_csv(df, f"{tmp_path}/gem.csv.gz")
    assert_same_rows(read_csv(spark, f"{tmp_path}/gem.csv.gz", "gem"), df)


def test_csv_round_trip_preserves_extreme_numbers_and_timestamps(spark, tmp_path):
    numbers = [float("nan"), float("inf"), -float("inf"), 5e-324, 0.1 + 0.2, 1.7e308]
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    rows = [
        {"valuenum": n, "charttime": t, "labevent_id": -(2**63)}
        for n in numbers
        for t in timestamps
    ]
    df = make_source_df(spark, "labevents", rows)
    write_csv(df, f"{tmp_path}/labs.csv.gz")
    assert_same_rows(read_csv(spark, f"{tmp_path}/labs.csv.gz", "labevents"), df)


def test_write_csv_splits_large_partition_into_multiple_files(spark, tmp_path):
    write_csv(
        spark.range(1_200_000, numPartitions=1).toDF("subject_id"),
        f"{tmp_path}/patients.csv.gz",
    )
    actual_df = read_csv(
        spark, f"{tmp_path}/patients.csv.gz", "patients", ["subject_id"]
    )
    assert len(actual_df.inputFiles()) == 3
    assert actual_df.agg(count("*"), F.sum("subject_id")).first() == (
        1_200_000,
        sum(range(1_200_000)),
    )


def test_read_csv_resolves_columns_by_name_in_uncompressed_crlf_file(spark, tmp_path):
    (tmp_path / "gem.csv").write_bytes(
        b'flags,approximate,icd10cm,icd9cm\r\nx,0,"A""1",0389\r\n'
    )
    assert read_csv(spark, f"{tmp_path}/gem.csv", "gem").collect() == [
        ("0389", 'A"1', "0")
    ]


@pytest.mark.parametrize(
    "header", ["icd9cm,icd10cm,approximate", '"icd9cm","icd10cm","approximate"']
)
def test_read_csv_ignores_byte_order_mark(spark, tmp_path, header):
    (tmp_path / "gem.csv").write_text(f"{header}\n0389,A1,0\n", encoding="utf-8-sig")
    assert read_csv(spark, f"{tmp_path}/gem.csv", "gem").collect() == [
        ("0389", "A1", "0")
    ]


def test_read_csv_fails_on_truncated_gzip(spark, tmp_path):
    compressed = gzip.compress(
        b"icd9cm,icd10cm,approximate\n"
        + b"".join(b"%d,A1,0\n" % n for n in range(300_000))
    )
    (tmp_path / "gem.csv.gz").write_bytes(compressed[: len(compressed) * 3 // 4])
    with pytest.raises(Exception, match="end of input"):
        read_csv(spark, f"{tmp_path}/gem.csv.gz", "gem").count()


def test_read_csv_reports_missing_tables_and_columns(spark, tmp_path):
    path = tmp_path / "patients.csv.gz"
    with pytest.raises(ExportError, match="patients is missing"):
        read_csv(spark, str(path), "patients")
    path.write_bytes(gzip.compress(b"subject_id,gender,anchor_age\n1,F,50\n"))
    with pytest.raises(ExportError, match="anchor_year"):
        read_csv(spark, str(path), "patients")
    assert read_csv(spark, str(path), "patients", ["gender"]).collect() == [
        (1, "F", 50)
    ]


def test_read_csv_fails_on_invalid_number_with_ansi_mode_disabled(spark, tmp_path):
    (tmp_path / "patients.csv").write_text("subject_id,anchor_age\n1,old\n")
    with temporary_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(PySparkException, match="patients.anchor_age"):
            read_csv(
                spark, f"{tmp_path}/patients.csv", "patients", ["subject_id"]
            ).collect()


def test_read_csv_aligns_part_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a [1] 50%.csv").write_bytes(b"subject_id,anchor_age\n1,50\n")
    (tmp_path / "b.csv").write_bytes(b"\r\nanchor_age,subject_id,gender\r\n60,2,F\r\n")
    (tmp_path / "c.csv").write_bytes(b"")
    actual_df = read_csv(spark, str(tmp_path), "patients", ["subject_id"])
    assert collect_by_key(actual_df, "subject_id", "anchor_age", "gender") == {
        1: (50, None),
        2: (60, "F"),
    }
    with pytest.raises(ExportError, match="lacks the columns gender"):
        read_csv(spark, str(tmp_path), "patients", ["gender"])


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_read_csv_preserves_quoted_newlines_for_any_line_ending(
    spark, tmp_path, line_end
):
    values = ["a\r\nb", "a\nb", "a\rb", "\r\n", '"\r\n"', "\n\r"]
    lines = [f'"{"long " * 2_000}\n\r\nname",icd9cm']
    lines += [
        f",{hospital.format_csv_line([value], csv.QUOTE_ALL)}" for value in values
    ]
    (tmp_path / "gem.csv.gz").write_bytes(gzip.compress(line_end.join(lines).encode()))
    assert [
        row.icd9cm
        for row in read_csv(
            spark, f"{tmp_path}/gem.csv.gz", "gem", ["icd9cm"]
        ).collect()
    ] == values


def test_read_csv_rejects_duplicate_schema_column_in_header(spark, tmp_path):
    (tmp_path / "patients.csv").write_text("gender,gender\nF,M\n")
    with pytest.raises(ExportError, match="more than one column gender"):
        read_csv(spark, f"{tmp_path}/patients.csv", "patients", ["gender"])


def test_parse_deliveries_assigns_first_matching_status(spark):
    timestamp = "2150-01-31 23:59:00"
    long_text = 'x"",' * 20_000
    expected_statuses = {
        f'1,2,{timestamp},"A, ""B"""': "ok",
        f'"-01","2","{timestamp}",""': "ok",
        f'1,2,{timestamp},"{long_text}"': "ok",
        "": "bad_shape",
        f"x,2,{timestamp}": "bad_shape",
        f"1,2,{timestamp},A,": "bad_shape",
        f" 1,2,{timestamp},A": "bad_value",
        f",{2**63},{timestamp},A": "bad_value",
        "1,2,2150-02-29 00:00:00,A": "bad_value",
        "1,2,2150-01-01 00:00:60,A": "bad_value",
        f'1,"",{timestamp},A': "missing_key",
    }
    lines = ['hadm_id,"subject_id",admittime,race', *expected_statuses]
    rows = [
        {"line_id": n, "file_name": "f", "received_at": day(0), "line_text": line}
        for n, line in enumerate(lines)
    ]
    parsed_df = parse_deliveries(make_source_df(spark, "admission_lines", rows))

    assert collect_by_key(parsed_df, "line_text", "status") == expected_statuses
    values = collect_by_key(parsed_df, "line_id", "hadm_id", "race", "insurance")
    assert [values[n] for n in (1, 2, 6)] == [
        (1, 'A, "B"', None),
        (-1, None, None),
        (None, None, None),
    ]
    assert values[3][1] == long_text.replace('""', '"')


def test_writes_overwrite_only_previous_output(spark, tmp_path):
    save_table(spark.range(5), f"{tmp_path}/new/table")
    assert save_table(spark.range(2), f"{tmp_path}/new/table").count() == 2
    with pytest.raises(FileExistsError, match="table"):
        save_table(spark.range(2), f"{tmp_path}/new")
    (tmp_path / "patients.csv.gz").write_text("delivered")
    with pytest.raises(FileExistsError, match="is a file"):
        write_csv(spark.range(2), f"{tmp_path}/patients.csv.gz")
    assert (tmp_path / "patients.csv.gz").read_text() == "delivered"


def test_materialize_writes_to_shared_scratch_dir(spark):
    df = materialize(spark.range(3), "numbers")
    scratch_dir = generate_scratch_path(spark, "any").rpartition("/")[0]
    assert df.inputFiles()
    assert all(scratch_dir.removeprefix("file:") in path for path in df.inputFiles())
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir() is None
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        generate_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert generate_scratch_path(session, "anything").startswith(
        "hdfs:///shared/bounceback-made-up/anything-"
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: materialize(outer_df, "discarded")]
        )
        assert scoped_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_json_round_trip(spark, tmp_path):
    document = {
        "text": "S\N{LATIN CAPITAL LETTER U WITH DIAERESIS}D",
        "number": 0.1 + 0.2,
        "none": None,
    }
    files.write_json(spark, f"{tmp_path}/a/b.json", document)
    assert files.read_json(spark, f"{tmp_path}/a/b.json") == document


@pytest.mark.parametrize(("header_end", "row_end"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_read_csv_rejects_mixed_line_endings_and_reports_file_name(
    spark, tmp_path, header_end, row_end
):
    path = tmp_path / "gem.csv"
    path.write_text(
        f'icd9cm,icd10cm,approximate{header_end}1,"{"A" * 9_000}",0{row_end}',
        newline="",
    )
    with pytest.raises(ExportError, match="gem.csv ends its header with"):
        read_csv(spark, str(path), "gem")
    path.write_text(
        f'icd9cm,icd10cm,approximate{header_end}1,"A{row_end}",0', newline=""
    )
    assert read_csv(spark, str(path), "gem").collect() == [("1", f"A{row_end}", "0")]


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), {"key": "int", "value": "string"}, ["key"])


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key int, value string")


def test_keyed_table_applies_upserts_and_deletes_in_order(spark, table):
    assert not table.exists() and table.read().isEmpty()
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b"), (3, "c")))
    snapshot_df = table.read()
    table.upsert(
        make_key_value_df(spark, (1, None), (2, "gone"), (4, "d")),
        delete_where=col("value") == "gone",
    )
    assert collect_by_key(table.read(), "key", "value") == {1: None, 3: "c", 4: "d"}
    table.upsert(make_key_value_df(spark, (2, "back"), (4, "e")))
    assert collect_by_key(table.read(), "key", "value") == {
        1: None,
        2: "back",
        3: "c",
        4: "e",
    }
    assert collect_by_key(snapshot_df, "key", "value") == {1: "a", 2: "b", 3: "c"}


def test_keyed_table_ignores_uncommitted_write(spark, table, monkeypatch):
    def fail_before_commit(writer, path):
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").save(
            path, "parquet"
        )
        raise ConnectionError

    table.upsert(make_key_value_df(spark, (1, "a")))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", fail_before_commit)
        table.upsert(make_key_value_df(spark, (1, "lost"), (2, "lost")))
    table.upsert(make_key_value_df(spark, (3, "c")))
    assert collect_by_key(table.read(), "key", "value") == {1: "a", 3: "c"}


def test_small_batch_filters_large_keyed_table_with_semi_join(spark, table):
    table.replace(
        spark.range(50_000).select(col("id").alias("key"), F.hex("id").alias("value"))
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        matched_df = table.with_stored(
            create_literal_df(spark, [(255,), (-1,)], "key int")
        )
        assert "LeftSemi, BuildRight" in support.get_physical_plan(matched_df)
        assert collect_by_key(matched_df, "key", "value") == {255: "FF", -1: None}


def test_sparse_key_lookup_shuffles_only_matching_rows(spark, table):
    df = spark.range(400_000).select(col("id").alias("key"), F.hex("id").alias("value"))
    table.replace(df)
    table.upsert(
        df.where("key % 2 = 0").withColumn("value", lit("new")),
        delete_where=col("key") == 0,
    )
    keys_df = create_literal_df(spark, zip(range(0, 399_000, 399)), "key int")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        matched_df = table.matching(keys_df)
        assert sum(support.count_shuffled_rows(matched_df)) <= 1_500
    assert collect_by_key(matched_df, "key", "value") == {
        n: f"{n:X}" if n % 2 else "new" for n in range(399, 399_000, 399)
    }


def test_small_upserts_append_without_rewriting_table(spark, table):
    table.replace(
        spark.range(50_000).select(col("id").alias("key"), F.hex("id").alias("value"))
    )
    base_files = set(table.read().inputFiles())
    for change in [(1, "gone"), (3, "old"), (3, "new")]:
        table.upsert(
            make_key_value_df(spark, change), delete_where=col("value") == "gone"
        )

    reopened = KeyedTable.open(spark, table.path)
    assert (reopened.layout, reopened.keys) == (table.layout, table.keys)
    assert collect_by_key(reopened.read().where("key < 4"), "key", "value") == {
        0: "0",
        2: "2",
        3: "new",
    }
    assert (
        base_files < set(reopened.read().inputFiles())
        and len(reopened.read().inputFiles()) == len(base_files) + 3
    )


def test_rewrite_compacts_table_and_preserves_concurrent_upsert(
    spark, table, monkeypatch, capsys
):
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b")))
    table.upsert(
        make_key_value_df(spark, (1, "gone"), (3, "c")),
        delete_where=col("value") == "gone",
    )
    original_write = DataFrameWriter.parquet

    def write_after_concurrent_upsert(writer, path):
        monkeypatch.undo()
        table.upsert(make_key_value_df(spark, (3, "meanwhile")))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_upsert)
    cli.main(["rewrite", table.path])
    stale_dirs = capsys.readouterr().out.split()
    assert collect_by_key(table.read(), "key", "value") == {2: "b", 3: "meanwhile"}
    assert len(stale_dirs) == 2 and not any(
        stale_dir in path
        for stale_dir in stale_dirs
        for path in table.read().inputFiles()
    )
    assert (
        len(table.rewrite()) == 2
        and len(table.read().inputFiles()) == 1
        and table.rewrite() == []
    )
