"""Test the pipeline end to end on synthetic documents, with one test case per stage."""

import itertools

import pytest

import corpus_pipeline
from bounceback.session import temporary_settings
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_row_counter,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import LARGE_TABLE_SETTINGS

BENCHMARK_ITEM = prose(5_000, 30)
CLEAN_DOCS = [(n, prose(n)) for n in range(100, 160)]
TOXIC_DOCS = [
    (n, f"{prose(n, 40)} nitwit {prose(n + 1_000, 40)}") for n in range(200, 220)
]
EXACT_DUPLICATE = (50, prose(100))
NEAR_DUPLICATES = [(300, prose(300, 3_000)), (301, prose(300, 3_000) + " more")]
CONTAMINATED_DOC = (400, f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}")


def write_input_tables(spark, input_dir, docs_df, labels=(), benchmark_items=()):
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_literal_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark,
            [
                *CLEAN_DOCS,
                *TOXIC_DOCS,
                EXACT_DUPLICATE,
                *NEAR_DUPLICATES,
                CONTAMINATED_DOC,
                *EDGE_CASE_ROWS,
            ],
        )
    )
    labels = [(n, 0) for n, _ in CLEAN_DOCS[:40]] + [(n, 1) for n, _ in TOXIC_DOCS[:15]]
    return write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs_df, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_drops_only_expected_documents(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    *filtered_dfs, packed_df = stage_dfs

    assert all(df.dtypes == filtered_dfs[0].dtypes for df in filtered_dfs)
    id_counts = [to_row_counter(df, "doc_id") for df in filtered_dfs]
    dropped_ids = [
        sorted(str(doc_id) for (doc_id,) in (before - after).elements())
        for before, after in itertools.pairwise(id_counts)
    ]
    assert dropped_ids == [
        [str(n) for n, _ in TOXIC_DOCS],
        ["1", "4", "50", "None", "None"],
        ["3", "301"],
        ["400"],
    ]
    assert to_row_counter(packed_df.where("piece = 0"), "doc_id") == id_counts[-1]
    assert to_row_counter(
        corpus_pipeline.run(spark, folder), "doc_id", "token_ids"
    ) == to_row_counter(packed_df, "doc_id", "token_ids")


def test_small_and_large_table_plans_produce_same_sequences(spark, folder):
    small_plan_rows = to_row_counter(
        corpus_pipeline.run(spark, folder).drop("token_ids")
    )
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            to_row_counter(corpus_pipeline.run(spark, folder).drop("token_ids"))
            == small_plan_rows
        )


def test_empty_tables_produce_no_sequences(spark, empty, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, empty)
    ).isEmpty()
