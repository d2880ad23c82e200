"""Tests for the set-containment join and the combination diagnoses query, using a synthetic crosswalk."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, count, lit

from bounceback.operators import skew
from bounceback.operators.containment import collect_sets, match_sets
from bounceback.plans.queries import combination_diagnoses
from bounceback.storage.tables import create_literal_df
from tests.support import get_physical_plan, count_shuffled_rows
from tests.worked import assert_rows, make_diagnoses, make_rows, stay


def test_match_sets_agrees_with_brute_force(spark, either_size, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CODE_LIST_BYTES", 0)
    rng = random.Random(0)
    set_members = [
        (rng.randrange(25), rng.choice([None, *range(15)])) for _ in range(70)
    ]
    owner_parts = [
        (rng.choice([0, rng.randrange(60)]), rng.choice([None, *range(20)]))
        for _ in range(900)
    ]
    expected = Counter()
    for owner in range(60):
        for set_id in range(25):
            required = {part for key, part in set_members if key == set_id} - {None}
            if matched := [
                part for key, part in owner_parts if key == owner and part in required
            ]:
                missing = tuple(sorted(required - set(matched)))
                expected[
                    owner,
                    set_id,
                    len(required),
                    len(set(matched)),
                    not missing,
                    missing,
                    len(matched),
                ] += 1
    sets = collect_sets(
        create_literal_df(spark, set_members, "name int, part int"), "name", "part"
    )
    matches = match_sets(
        create_literal_df(spark, owner_parts, "owner int, part int"),
        "owner",
        "part",
        sets,
        n_rows=count("*"),
    )
    assert (
        Counter((*row[:5], tuple(row.missing), row.n_rows) for row in matches.collect())
        == expected
    )
    assert {key[4] for key in expected} == {True, False}


def test_hot_key_is_aggregated_before_shuffle(spark):
    skewed_df = spark.range(200_000, numPartitions=4).select(
        lit(1).alias("owner"), (col("id") % 50).alias("part")
    )
    sets = collect_sets(
        create_literal_df(spark, [("a", 1), ("a", 2)], "name string, part bigint"),
        "name",
        "part",
    )
    assert max(count_shuffled_rows(match_sets(skewed_df, "owner", "part", sets))) == 4


def test_finds_combinations_in_icd9_and_icd10_codes(run, either_size):
    gem = make_rows(
        "gem",
        *[
            (" 4041", icd10_code, "1", "1")
            for icd10_code in ("I130", "I509 ", "N189", "N189")
        ],
        ("4041", "Z99", "1", "0"),
        ("777", None, "0", "1"),
        *[("777", icd10_code, "1", "1") for icd10_code in ("N189", "I509")],
        *[
            ("888", icd10_code, "1", flag)
            for icd10_code, flag in (("I509", "1"), ("I130", " 1"))
        ],
    )
    diagnoses = [
        *make_diagnoses(1, "404.1", version=9),
        *make_diagnoses(2, "I130", "4041"),
        *make_diagnoses(3, "777", version=None),
    ]
    assert_rows(
        run(
            "combination_diagnoses",
            [stay(hadm_id) for hadm_id in (1, 2, 3, 4)],
            diagnoses * 2,
            gem=gem,
        ),
        (1, "4041", 3, 3, True, True, ""),
        (1, "777", 2, 2, True, False, ""),
        (2, "4041", 3, 1, False, False, "I509,N189"),
        (3, "777", 2, 2, True, True, ""),
        (3, "4041", 3, 2, False, False, "I130"),
    )


def test_query_plan_uses_equi_joins_and_no_python_udfs(spark, data_dir):
    assert not re.search(
        "NestedLoop|Cartesian|Python",
        get_physical_plan(combination_diagnoses(spark, data_dir)),
    )
