"""Test secret scanning against Python regexes and on held-out strings. All credentials here are synthetic."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from bounceback.llm.queries import read_table, secret_findings
from bounceback.llm.secret_scan import (
    bootstrap_samples,
    fit_secret_model,
    log_likelihood_ratio,
    scan_secrets,
)
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_documents_df,
)
from tests.support import collect_by_key, get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in KINDS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, model, texts):
    spans_by_doc = collect_by_key(
        scan_secrets(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "secrets",
    )
    return [spans_by_doc[n] for n in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_secret_model(
        bootstrap_samples(
            read_table(spark, data_dir, "documents").where("doc_id % 2 = 0")
        )
    )


def test_query_reports_rule_matches_without_python_udfs_or_shuffles(
    spark, data_dir, sample_texts
):
    expected = {}
    for doc_id, spans in zip(
        sample_texts, map(plain_spans, sample_texts.values()), strict=True
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected[doc_id] = (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    result_df = secret_findings(spark, data_dir)
    assert collect_by_key(result_df, *result_df.columns) == expected
    assert not re.search(
        "Python|InPandas|InArrow|Exchange", get_physical_plan(result_df)
    )


def test_query_includes_key_detected_only_by_model(spark, sample_texts, tmp_path):
    key = "".join(random.Random(2).choices(string.ascii_letters + string.digits, k=40))
    make_documents_df(
        spark, [*sample_texts.items(), (-1, f"use {key} here")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    row = secret_findings(spark, str(tmp_path)).where("doc_id = -1").first()
    assert (row.n_assign, row.n_access, row.n_hex) == (0, 0, 0)
    assert row.spans.split(":")[1:] == ["4", "44"]


def test_rule_spans_match_reference_on_fuzzed_text(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "AKIA",
        "😀",
        "é",
    ]
    fragments += ["token=", "abcde", "0123456789ab", "QRSTUVWX", "x", "."]
    texts = ["".join(rng.choices(fragments, k=n % 80)) for n in range(1_500)]
    texts += [
        "token=token = abcdefgh",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "f" * 23,
        "f" * 24,
    ]
    texts.append("token=123456 " * 20_000)
    actual = [
        [span[:3] for span in spans if span.by_rule]
        for spans in scan(spark, model, texts)
    ]
    assert actual == list(map(plain_spans, texts))


def test_log_likelihood_ratio_matches_transition_counts(spark):
    rows = [("abab", True), ("aab é", False), (None, True), ("ab", None), ("", False)]
    model = fit_secret_model(
        create_literal_df(spark, rows, "sample string, is_secret boolean"), smoothing=0
    )
    a_to_b = (2.5 / 35) / (1.5 / 35)
    b_to_a = (1.5 / 34) / (0.5 / 33)
    ratios_df = spark.range(1).select(
        *[log_likelihood_ratio(lit(token), model) for token in ("aba語", "a", "")]
    )
    assert ratios_df.first() == pytest.approx(
        (math.log(a_to_b * b_to_a), 0, 0), abs=1e-3
    )


def test_detects_held_out_keys_but_not_identifiers(spark, model, sample_texts):
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters + "0189+/",
    )
    keys = [
        "".join(rng.choices(alphabets[n % 3], k=rng.randint(20, 44)))
        for n in range(300)
    ]
    words = re.findall(
        r"\b[a-z]{4,}\b",
        " ".join(text for doc_id, text in sample_texts.items() if doc_id % 2),
    )
    naming_styles = (
        "_".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper() + "_2",
    )
    identifiers = [naming_styles[n % 3](rng.choices(words, k=4)) for n in range(300)]

    findings = scan(spark, model, [f"é {token}." for token in keys + identifiers])
    assert (
        sum(
            spans == [("random", 2, 2 + len(key), False)]
            for key, spans in zip(keys, findings, strict=False)
        )
        >= 294
    )
    assert sum(map(bool, findings[300:])) <= 3


def test_model_does_not_duplicate_rule_matches(spark, model):
    (spans,) = scan(
        spark, model, ["secret: q7Zx9Kp2Vw8Rt4Ym6Bn3 and J5hG1fD0sLc8Xv2Nq9Wz"]
    )
    assert spans == [("assign", 0, 28, True), ("random", 33, 53, False)]


def test_edge_case_rows(odd):
    scanned_df = scan_secrets(odd, fit_secret_model(bootstrap_samples(odd)))
    assert_columns_untouched(scanned_df, "secrets")
    assert scanned_df.where("size(secrets) = 0").count() == len(EDGE_CASE_ROWS)


def test_empty_table(empty):
    model = fit_secret_model(bootstrap_samples(empty))
    assert set(model.log_ratios.values()) == {0}
    assert scan_secrets(empty, model).isEmpty()
