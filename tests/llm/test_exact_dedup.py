"""Test exact deduplication against SQL and Python references, and check Misra-Gries error bounds."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from bounceback.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    misra_gries,
)
from bounceback.llm.queries import exact_duplicates
from bounceback.llm.statements import EXACT_DUPLICATES_SQL
from bounceback.operators.bloom import BLOOM_FILTER_BYTES
from bounceback.session import temporary_settings
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    to_row_counter,
    make_documents_df,
    prose,
)
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    count_shuffled_rows,
)


def expected_groups(rows):
    groups, expected = {}, Counter()
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = pa.table(conn.sql(EXACT_DUPLICATES_SQL))
    result_df = exact_duplicates(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert not re.search("Python|InPandas|InArrow", get_physical_plan(result_df))


@pytest.mark.parametrize("counters", [3, 20])
def test_misra_gries_finds_all_heavy_hitters_within_error_bound(spark, counters):
    rng = random.Random(counters)
    values = [int(rng.paretovariate(0.6)) % 10_000 for _ in range(4_000)]
    df = create_literal_df(
        spark, [(value,) for value in values], "value bigint"
    ).repartition(5)
    weights = collect_by_key(
        misra_gries(df, "value", counters, fan_in=2), "value", "weight"
    )
    counts = Counter(values)

    assert 0 < len(weights) <= counters
    assert all(
        0 <= count - weights.get(value, 0) <= len(values) / (counters + 1)
        for value, count in counts.items()
    )


def test_saturated_sketches_meet_error_bound_and_shuffle_few_rows(spark):
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        "if(id % 4 = 0, -(id % 200), id) AS value"
    )
    summary_df = misra_gries(df, "value", 1_024, fan_in=2)
    weights = collect_by_key(summary_df, "value", "weight")

    assert set(weights) == set(range(0, -200, -4))
    assert all(
        0 <= 1_000 - weight <= 3 * 200_000 / 1_024 for weight in weights.values()
    )
    assert sum(count_shuffled_rows(summary_df)) < 2_000


@pytest.mark.parametrize("counters", [1, 4, 1_000])
def test_results_are_independent_of_detected_heavy_hitters(spark, counters):
    rows = [(n, "everywhere" if n % 3 else f"text {n % 50}") for n in range(300)]
    rows += (
        [(900, "one row")] * 120
        + [(None, "no ids")] * 40
        + [(None, "text 3"), (7, "Text 3"), (8, "text 3 ")]
    )
    docs = make_documents_df(spark, rows)
    expected = expected_groups(rows)

    assert (
        to_row_counter(
            group_exact_duplicates(docs, counters),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
        )
        == expected
    )
    assert to_row_counter(drop_exact_duplicates(docs, counters), "doc_id") == Counter(
        row[:1] for row in expected.elements() if row[3]
    )


def test_keeps_one_copy_of_heavily_duplicated_row(spark):
    docs = spark.range(250_001).selectExpr("7L AS doc_id", "'same' AS text")
    assert collect_by_key(
        group_exact_duplicates(docs).groupBy("kept").count(), "kept", "count"
    ) == {True: 1, False: 250_000}


def test_heavy_hitters_are_deduplicated_before_shuffle(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id % 2) AS text")
    deduped_df = drop_exact_duplicates(docs)
    assert to_row_counter(deduped_df) == {(98, "0"): 1, (99, "1"): 1}
    assert not any(count_shuffled_rows(deduped_df))
    assert not re.search("Python|InPandas|InArrow", get_physical_plan(deduped_df))


@pytest.mark.parametrize(("filter_bytes", "most_shuffled"), [(8_000, 150), (0, 2_100)])
def test_shuffles_only_candidates_when_duplicates_fit_in_bloom_filter(
    spark, filter_bytes, most_shuffled
):
    docs = spark.range(2_100).selectExpr("id AS doc_id", "string(id % 2000) AS text")
    with temporary_settings(
        spark, LARGE_TABLE_SETTINGS | {BLOOM_FILTER_BYTES: str(filter_bytes)}
    ):
        deduped_df = drop_exact_duplicates(docs, counters=1)
        assert set(collect_by_key(deduped_df, "doc_id")) == set(range(100, 2_100))
        assert max(count_shuffled_rows(deduped_df)) <= most_shuffled


def test_edge_case_rows(odd, either_size):
    assert to_row_counter(
        group_exact_duplicates(odd), "doc_id", "keep_id", "group_size", "kept"
    ) == expected_groups(EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(odd)
    assert Counter(EDGE_CASE_ROWS) - to_row_counter(
        deduped_df, "doc_id", "text"
    ) == Counter([(1, None), (None, None), (4, prose(4)), (None, prose(6))])
    assert_columns_untouched(deduped_df)


def test_empty_table(empty):
    assert (
        group_exact_duplicates(empty).isEmpty()
        and drop_exact_duplicates(empty).isEmpty()
    )
