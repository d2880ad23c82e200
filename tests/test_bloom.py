"""Tests that Bloom filters reduce shuffle volume without changing results."""

import pytest
from pyspark.sql.functions import col

from bounceback.operators.bloom import (
    BLOOM_FILTER_BYTES,
    estimate_filter_rows,
    join_selective,
    prefilter,
    split_by_keys,
)
from bounceback.plans.diagnoses import get_stay_diagnoses
from bounceback.plans.features import comorbidity_features
from bounceback.plans.labs import get_last_lab_values
from bounceback.plans.medications import summarize_medications
from bounceback.session import temporary_settings
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import create_literal_df
from tests.support import assert_same_rows, get_physical_plan, count_shuffled_rows

FEATURE_BLOCK_BUILDERS = {
    "diagnoses": lambda stays, data: get_stay_diagnoses(stays, data.diagnoses_icd),
    "comorbidities": comorbidity_features,
    "labs": lambda stays, data: get_last_lab_values(stays, data.labevents),
    "medications": lambda stays, data: summarize_medications(stays, data.prescriptions),
}


def make_bloom_filter_settings(n_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BLOOM_FILTER_BYTES: str(n_bytes),
    }


@pytest.fixture(scope="module")
def some_stays(data):
    return materialize(data.stays.where("hadm_id % 4 = 0"), "stays")


@pytest.mark.parametrize(("n_bytes", "most_wrong"), [(10**6, 0.01), (12_000, 0.4)])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, n_bytes, most_wrong
):
    facts = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10).select(col("id").cast("int"))
    with temporary_settings(spark, make_bloom_filter_settings(n_bytes)):
        assert 0 < estimate_filter_rows(keys_df) * 80 <= n_bytes
        counts_by_match = dict(
            prefilter(facts, keys_df, ["id"])
            .groupBy(col("id") % 10 == 0)
            .count()
            .collect()
        )
    assert counts_by_match[True] == 20_000
    assert counts_by_match[False] < most_wrong * 180_000


@pytest.mark.parametrize(
    ("settings", "most"),
    [
        ({}, 1_000),
        (make_bloom_filter_settings(10**6), 1_100),
        (make_bloom_filter_settings(0), 10_000),
    ],
)
def test_split_by_keys_preserves_rows_without_shuffling_facts(spark, settings, most):
    facts = spark.range(10_000).selectExpr("nullif(id, 7) AS id")
    keys_df = spark.range(0, 10_000, 10)
    with temporary_settings(spark, settings):
        splits = split_by_keys(facts, keys_df, ["id"])
        candidate_ids, unmatched_ids = (
            [row.id for row in split_df.collect()] for split_df in splits
        )
        assert not count_shuffled_rows(splits[1], "id")
    assert (
        set(range(0, 10_000, 10)) <= set(candidate_ids) and len(candidate_ids) <= most
    )
    assert (
        len(candidate_ids + unmatched_ids)
        == len(set(candidate_ids + unmatched_ids))
        == 10_000
    )


def test_prefilter_is_skipped_when_not_beneficial(spark):
    facts = spark.range(10**7)
    keys_df = spark.range(20_000)
    assert prefilter(facts, keys_df, ["id"]) is facts
    for settings in (
        make_bloom_filter_settings(1_000),
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        with temporary_settings(spark, settings):
            assert prefilter(facts, keys_df, ["id"]) is facts
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert "bit_or" in get_physical_plan(prefilter(facts, keys_df, ["id"]))


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_selective_join_matches_standard_join(spark, as_if_large, how):
    rows = [
        (None if n % 11 == 0 else n % 90 * (n % 3 > 0), "ab"[n % 2], n)
        for n in range(900)
    ]
    facts = create_literal_df(spark, rows, "row bigint, word0 string, n int")
    lookup = facts.where("n % 7 = 0 AND n < 200").select(
        "row", "word0", col("n").alias("found")
    )
    join_keys = ["row", "word0"]
    assert_same_rows(
        join_selective(facts, lookup, join_keys, how),
        facts.join(lookup, join_keys, how),
    )
    assert join_selective(facts, lookup.where("found < 0"), join_keys, how).isEmpty()
    with pytest.raises(ValueError, match="left join"):
        join_selective(facts, lookup, join_keys, "left")


@pytest.mark.parametrize("name", FEATURE_BLOCK_BUILDERS)
def test_bloom_filter_reduces_feature_block_shuffle_without_changing_results(
    spark, data, some_stays, name
):
    feature_blocks, shuffled_row_counts = [], []
    for n_bytes in (0, 10**6):
        with temporary_settings(spark, make_bloom_filter_settings(n_bytes)):
            feature_blocks.append(FEATURE_BLOCK_BUILDERS[name](some_stays, data))
            shuffled_row_counts.append(
                sum(count_shuffled_rows(feature_blocks[-1], "hadm_id"))
            )
    assert_same_rows(*feature_blocks)
    assert shuffled_row_counts[1] < shuffled_row_counts[0] / 3
