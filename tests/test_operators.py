"""Tests comparing the generic operators with brute-force results, with and without key skew."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from bounceback.operators import newton
from bounceback.operators.asof import aggregate_as_of
from bounceback.operators.intervals import (
    find_latest_covering_interval,
    merge_intervals,
    find_overlapping_pairs,
)
from bounceback.operators.newton import fit_logistic
from bounceback.operators.ordered import (
    WindowFrame,
    count_over,
    max_of,
    min_of,
    ordered_groups,
    sum_of,
)
from bounceback.operators.quantiles import compute_exact_quantiles
from bounceback.operators.skew import find_hot_keys, join_skewed, salt_hash
from bounceback.session import temporary_settings
from bounceback.storage.sizes import is_small
from bounceback.storage.tables import create_literal_df
from tests.support import assert_same_rows, collect_by_key, get_physical_plan

INTERVALS_SCHEMA = "key int, id int, start int, end int"


def generate_skewed_keys(rng, size):
    return [
        rng.choice([0, 0, None, rng.randrange(1, 30), rng.randrange(1, 30)])
        for _ in range(size)
    ]


def generate_random_intervals(seed, size=400):
    rng = random.Random(seed)
    starts = [
        (rng.choice([0, rng.randrange(1, 20)]), rng.randrange(200)) for _ in range(size)
    ]
    return [
        (key, n, start, start + rng.choice([0, 1, 1, 2, 5, 150]))
        for n, (key, start) in enumerate(starts)
    ]


def test_window_aggregates_match_brute_force(spark, either_size):
    rng = random.Random(1)
    rows = [
        (key, n, rng.choice([None, *range(-5, 5)]))
        for n, key in enumerate(generate_skewed_keys(rng, 300))
    ]
    frame_predicates = {
        WindowFrame.BEFORE: int.__lt__,
        WindowFrame.SO_FAR: int.__le__,
        WindowFrame.ALL: lambda other, current: True,
        WindowFrame.FROM_HERE: int.__ge__,
        WindowFrame.AFTER: int.__gt__,
    }
    cases = list(
        itertools.product(
            [(sum_of, sum), (min_of, min), (max_of, max)], frame_predicates
        )
    )
    aggregates = {
        f"fold_{n}": agg_fn("value", frame)
        for n, ((agg_fn, _), frame) in enumerate(cases)
    }
    df = create_literal_df(spark, rows, "key int, position int, value int")

    actual = collect_by_key(
        ordered_groups(df, ["key"], ["position"]).fold(**aggregates).rows(),
        "position",
        *aggregates,
    )

    def compute_expected(key, position, reducer, frame):
        values = [
            v
            for k, p, v in rows
            if k == key and v is not None and frame_predicates[frame](p, position)
        ]
        return reducer(values) if values else None

    assert actual == {
        position: tuple(
            compute_expected(key, position, reducer, frame)
            for (_, reducer), frame in cases
        )
        for key, position, _ in rows
    }


def test_hot_key_with_ties_is_split_evenly_and_numbered_consecutively(
    spark, as_if_large
):
    df = spark.range(30_000).select("id", lit(1).alias("key"), lit(0).alias("time"))
    groups = ordered_groups(df, ["key"], ["time"])

    assert (
        max(row["count"] for row in groups.sliced.groupBy("_slice").count().collect())
        < 30_000 / 8
    )
    positions = (
        groups.fold(position=count_over())
        .rows()
        .select("position")
        .toArrow()["position"]
    )
    assert sorted(positions.to_pylist()) == list(range(1, 30_001))


def test_chained_window_aggregates_shuffle_once_without_skew(spark, as_if_large):
    df = spark.range(3000).select("id", (col("id") % 100).alias("key"))
    aggregated = (
        ordered_groups(df, ["key"], ["id"])
        .fold(a=count_over())
        .fold(b=min_of("a", WindowFrame.AFTER))
        .rows()
    )
    assert get_physical_plan(aggregated).count("Exchange") == 1


def test_only_keys_above_skew_threshold_are_hot(spark, as_if_large):
    df = create_literal_df(
        spark,
        [(key,) for key in generate_skewed_keys(random.Random(2), 2000)],
        "key int",
    )
    hot_keys = df.where(
        xxhash64("key").isin(list(find_hot_keys(df, ["key"])))
    ).distinct()
    assert {row.key for row in hot_keys.collect()} == {0, None}


def test_dataframe_of_unknown_size_is_not_small(spark):
    assert is_small(create_literal_df(spark, [(1,)], "key int"))
    assert not is_small(spark.sparkContext.parallelize([(1,)]).toDF("key int"))
    assert not is_small(spark.range(10**9).where("id = 1"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_equals_plain_join(spark, either_size, how):
    keys = generate_skewed_keys(random.Random(3), 500)
    facts = create_literal_df(
        spark, [(key, n % 50) for n, key in enumerate(keys)], "key bigint, fact int"
    )
    lookup = create_literal_df(
        spark,
        [(0, "a"), (0, "b"), (None, "c"), (3, "d"), (99, "e")],
        "key int, name string",
    )
    assert_same_rows(
        join_skewed(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_skewed_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large
):
    facts = spark.range(0, 64_000, 1, 64).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("id")
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = join_skewed(facts, spark.range(64_000), ["id"]).select(
            spark_partition_id().alias("task")
        )
        rows_per_partition = Counter(partition_ids.toArrow()["task"].to_pylist())
    assert rows_per_partition.total() == 64_000
    assert max(rows_per_partition.values()) < 64_000 / 4


def test_salt_is_deterministic_when_task_retry_reorders_rows(spark):
    first_attempt = spark.range(0, 1000, 1, 4)
    second_attempt = first_attempt.sortWithinPartitions(desc("id"))
    assert_same_rows(
        *[
            df.withColumn("salt", salt_hash(df))
            for df in (first_attempt, second_attempt)
        ]
    )


def test_skewed_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_skewed(spark.range(1), spark.range(1), ["id"], "full")


def test_as_of_includes_equal_timestamps_and_skips_nulls(spark, either_size):
    probes = create_literal_df(
        spark,
        [(1, 1, 4), (1, 2, 5), (1, 3, None), (2, 4, 9)],
        "key int, id int, asked int",
    )
    events = create_literal_df(
        spark,
        [(1, 5, 10), (1, 5, 20), (1, 6, 40), (1, None, 80)],
        "key int, at int, n int",
    )
    actual = aggregate_as_of(
        probes, events, ["key"], "asked", "at", {"total": sum_of("n")}
    )
    assert collect_by_key(actual, "id", "total") == {1: None, 2: 30, 3: None, 4: None}


def test_as_of_rejects_conflicting_column_names(spark):
    df = create_literal_df(spark, [], "key int, at int")
    with pytest.raises(ValueError, match="at"):
        aggregate_as_of(df, df, ["key"], "at", "at")


def test_overlapping_pairs_match_brute_force(spark, either_size):
    rows = generate_random_intervals(4)
    non_empty = sorted(
        (key, start, n, end) for key, n, start, end in rows if start < end
    )
    expected = [
        (a[2], b[2])
        for a, b in itertools.combinations(non_empty, 2)
        if a[0] == b[0] and b[1] < a[3]
    ]
    pairs = find_overlapping_pairs(
        create_literal_df(spark, rows, INTERVALS_SCHEMA), ["key"]
    ).select("first.id", "second.id")
    assert sorted(map(tuple, pairs.collect())) == sorted(expected)


def test_merges_nested_and_adjacent_intervals(spark, either_size):
    rows = [
        (1, 1, 0, 10),
        (1, 2, 1, 2),
        (1, 3, 5, 6),
        (1, 4, 10, 12),
        (1, 5, 13, 13),
        (2, 6, 0, 1),
    ]
    merged = merge_intervals(create_literal_df(spark, rows, INTERVALS_SCHEMA), ["key"])
    assert collect_by_key(
        merged, "id", "run_id", "run_start", "run_end", "run_size"
    ) == {
        **dict.fromkeys([1, 2, 3, 4], (1, 0, 12, 4)),
        5: (5, 13, 13, 1),
        6: (6, 0, 1, 1),
    }


def assert_covering_matches_brute_force(spark, intervals, points):
    expected = {}
    for point_id, (key, time) in enumerate(points):
        covering = [
            (start, n)
            for k, n, start, end in intervals
            if k == key and start <= time < end
        ]
        expected[point_id] = (max(covering)[1] if covering else None, len(covering))
    points_df = create_literal_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "number int, key int, time int",
    )
    actual = find_latest_covering_interval(
        points_df,
        create_literal_df(spark, intervals, INTERVALS_SCHEMA),
        ["key"],
        "time",
    )
    assert collect_by_key(actual, "number", "covering_id", "n_covering") == expected


def test_latest_covering_matches_brute_force(spark, either_size):
    assert_covering_matches_brute_force(
        spark,
        generate_random_intervals(5),
        list(itertools.product(range(4), range(360))),
    )


def test_latest_covering_handles_deeply_nested_intervals(spark, as_if_large):
    nested = [(0, n, n, 600 - n) for n in range(300)]
    assert_covering_matches_brute_force(
        spark, nested, [(0, time) for time in range(-1, 602)]
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)), max_size=40))
def test_latest_covering_handles_arbitrary_intervals(spark, bounds):
    intervals = [(0, n, start, end) for n, (start, end) in enumerate(bounds)]
    assert_covering_matches_brute_force(
        spark, intervals, [(0, time) for time in range(22)]
    )


def test_exact_quantiles_match_numpy(spark, either_size):
    rng = random.Random(6)
    rows = [
        (key, rng.choice([None, 1.0, rng.random()]))
        for key in generate_skewed_keys(rng, 600)
    ] + [(99, None)]
    quantiles = {"low": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1}
    result_df = compute_exact_quantiles(
        create_literal_df(spark, rows, "key int, value double"),
        ["key"],
        "value",
        quantiles,
    )

    for key, (n_rows, n_values, *actual) in collect_by_key(
        result_df, "key", "n_rows", "n_values", *quantiles
    ).items():
        group = [value for k, value in rows if k == key]
        values = [value for value in group if value is not None]
        assert (n_rows, n_values) == (len(group), len(values))
        assert actual == (
            pytest.approx(np.quantile(values, list(quantiles.values())))
            if values
            else [None] * 5
        )


TRAINING_SCHEMA = (
    "numbers array<double>, categories array<int>, target double, weight double"
)


@pytest.mark.parametrize("leading", [2, 64])
def test_newton_converges_for_each_input_mask(spark, monkeypatch, leading):
    monkeypatch.setattr(newton, "LEADING_CATEGORIES", leading)
    rng = np.random.default_rng(7)
    numeric_inputs = rng.normal(size=(400, 3)) * [1, 30, 0.1]
    weight = rng.uniform(0.5, 3, 400)
    target = 1 / (1 + np.exp(-numeric_inputs[:, 0] * 4 - rng.normal(size=400)))
    categories = rng.integers(3, size=(400, 2))
    columns = numeric_inputs, categories + [3, 6], target, weight
    train_df = create_literal_df(
        spark,
        zip(*[column.tolist() for column in columns], strict=True),
        TRAINING_SCHEMA,
    ).coalesce(2)
    inputs = np.c_[numeric_inputs, np.eye(3)[categories].reshape(400, 6)]
    input_masks = [[True] * 9, [True, False, True] * 3]

    fits = fit_logistic(train_df, 3, inputs.mean(axis=0)[3:], input_masks, 0.5)
    for input_mask, (coefficients, intercept) in zip(input_masks, fits, strict=True):
        residual = weight * (
            1 / (1 + np.exp(-inputs @ coefficients - intercept)) - target
        )
        gradient = inputs.T @ residual + 0.5 * coefficients
        assert residual.sum() == pytest.approx(0, abs=1e-6)
        assert np.where(input_mask, gradient, coefficients) == pytest.approx(
            0, abs=1e-6
        )


def test_newton_converges_when_full_step_overshoots(spark):
    feature, target, weight = np.array(
        [[0, 0, 0.001, 100, -1], [0, 1, 0, 0, 1], [50, 1, 50, 5, 10]]
    )
    train_df = create_literal_df(
        spark,
        zip(feature[:, None].tolist(), [[]] * 5, target, weight, strict=True),
        TRAINING_SCHEMA,
    )
    (((slope,), intercept),) = fit_logistic(
        train_df.coalesce(1), 1, np.zeros(0), [[True]], 1e-3
    )
    residual = weight * (
        np.exp(-np.logaddexp(0, -slope * feature - intercept)) - target
    )
    assert (residual.sum(), residual @ feature + 1e-3 * slope) == pytest.approx(
        (0, 0), abs=1e-6
    )
