"""Test PII rules against reference regexes and the tagger on held-out text. All personal data here is synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from bounceback.llm import tagger
from bounceback.llm.pii import KINDS, find_pii, fit_tagger, find_rule_spans
from bounceback.llm.queries import pii_findings, read_table
from bounceback.llm.spans import SPANS_SCHEMA
from bounceback.llm.tagger import (
    TrainingConfig,
    Weights,
    emissions,
    loss_and_gradient,
    tag_texts,
    viterbi,
)
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    make_documents_df,
)
from tests.support import collect_by_key


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_weights(seed, n_tags=3):
    rng = np.random.default_rng(seed)
    return Weights(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in Weights.initial(n_tags, 3, 2, rng)
        )
    )


@pytest.fixture(scope="module")
def network(spark, data_dir):
    return fit_tagger(
        find_pii(read_table(spark, data_dir, "documents").where("doc_id % 5 > 0"), None)
    )


def test_rule_spans_match_reference_on_fuzzed_text():
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()_aé😀",
        "0",
        "1",
        "25",
        "256",
        "0001",
        "1.2.",
        "4111 1111",
        "1111-1111",
        "+1 ",
        "@b.c",
        "555",
    ]
    for n in range(5_000):
        text = "".join(rng.choices(fragments, k=n % 40))
        assert [span[:3] for span in find_rule_spans(text)] == reference_spans(text)


def test_long_runs_are_searched_in_linear_time():
    text = f"{'a' * 500_000}@ {'1' * 500_000}.1.1 {'0' * 9_000}.1.1.1"
    assert [span[:3] for span in find_rule_spans(text)] == [
        ("ip", len(text) - 9_006, len(text))
    ]


def test_crf_matches_exhaustive_path_enumeration():
    weights = generate_random_weights(0)
    symbols = np.random.default_rng(0).integers(129, size=(5, 1))
    scores = emissions(weights, symbols)
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    path_scores = scores[np.arange(5), paths, 0].sum(axis=1) + weights.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    assert (
        viterbi(scores, weights.transitions)[:, 0].tolist()
        == paths[path_scores.argmax()].tolist()
    )
    loss, _ = loss_and_gradient(weights, symbols, paths[100][:, None])
    assert loss == pytest.approx(np.logaddexp.reduce(path_scores) - path_scores[100])


@pytest.mark.parametrize("name", Weights._fields)
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(1)
    weights = generate_random_weights(1)
    symbols = rng.integers(129, size=(7, 4))
    tags = rng.integers(3, size=(7, 4))
    step = rng.normal(0, 1e-6, getattr(weights, name).shape)
    loss_plus, loss_minus = (
        loss_and_gradient(
            weights._replace(**{name: getattr(weights, name) + sign * step}),
            symbols,
            tags,
        )[0]
        for sign in (1, -1)
    )
    gradient = getattr(loss_and_gradient(weights, symbols, tags)[1], name)
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * step).sum(), rel=1e-5
    )


def test_conflicting_window_tags_are_reconciled(monkeypatch):
    """Only the first symbol strongly favors a tag, so later windows would miss the span if decoded independently."""

    def fake_emissions(_, symbols):
        return np.stack(
            [
                np.zeros(symbols.shape),
                np.select([symbols == 1, symbols == 10], [99, -99], 0.001),
            ],
            axis=1,
        )

    monkeypatch.setattr(tagger, "emissions", fake_emissions)
    weights = generate_random_weights(0, 2)._replace(transitions=10 * np.eye(2))
    symbols = np.array([1, *[2] * 78, 10, *[2] * 79, 10], np.uint8)
    assert (
        tag_texts(weights, symbols, np.array([0, 80, 160]), window=100).tolist()
        == [1] * 79 + [0] * 81
    )


def test_tagger_detects_held_out_values_across_window_offsets(network, sample_texts):
    values = [
        "jo.12@mail3.example.com",
        "10.20.130.4",
        "4111111111111111",
        "+1 (202) 555-0143",
    ]
    base_text = next(
        text
        for n, text in sample_texts.items()
        if n % 5 == 0 and re.fullmatch(r"[A-Za-z,.\s]{900,}", text)
    )
    texts = [
        f"{base_text[:pos]} {values[pos % 4]} {base_text[pos:800]}\n"
        for pos in range(760)
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    offsets = np.cumsum([0, *map(len, texts)])
    tags = np.split(
        tag_texts(network, tagger.encode_symbols(code_points), offsets), offsets[1:-1]
    )
    exact_matches = [
        predicted.tolist()
        == [0] * (pos + 1) + [pos % 4 + 1] * len(values[pos % 4]) + [0] * (802 - pos)
        for pos, predicted in enumerate(tags)
    ]
    assert np.mean(exact_matches) > 0.97


def test_tagger_detects_formats_missed_by_rules(spark, network):
    values = {
        "(202) 555-0143": "phone",
        "kim.31[at]mail2.example.com": "email",
        "10[.]20[.]30[.]40": "ip",
    }
    values |= {
        "4111.1111.1111.1111": "card",
        "1987": None,
        "2021-03-04": None,
        "version 2.0": None,
    }
    rows = [
        (n, f"Thein of the reha {value} and onth erin.")
        for n, value in enumerate(values)
    ]
    actual = collect_by_key(
        find_pii(make_documents_df(spark, rows), network), "doc_id", "pii"
    )
    expected = [
        [(kind, 18, 18 + len(value), False)] if kind else []
        for value, kind in values.items()
    ]
    assert [actual[n] for n in range(len(values))] == expected


def test_query_includes_all_rule_spans_and_ignores_plain_prose(
    spark, data_dir, sample_texts
):
    result_df = pii_findings(spark, data_dir)
    findings = collect_by_key(result_df, *result_df.columns)
    assert findings.keys() == sample_texts.keys()
    for doc_id, (*counts, digest, serialized_spans) in findings.items():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(sample_texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(serialized_spans.split(","))
        assert not serialized_spans or re.search("[0-9]{2}|@", sample_texts[doc_id])


def test_query_includes_pii_detected_only_by_tagger(spark, sample_texts, tmp_path):
    obfuscated_doc = -1, "Thein of the reha kim.31[at]mail2.example.com and onth erin."
    make_documents_df(spark, [*sample_texts.items(), obfuscated_doc]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    row = pii_findings(spark, str(tmp_path)).where("doc_id = -1").first()
    assert (row.n_email, row.spans) == (0, "email:18:45")


def test_invalid_labels_are_ignored(spark):
    invalid_spans = [
        None,
        ("ip", None, 3, True),
        ("ip", 2, 99, True),
        ("name", 0, 2, True),
        (None, 0, 2, True),
    ]
    labelled_df = create_literal_df(
        spark,
        [("text", invalid_spans), ("text", None), (None, [])],
        f"text string, pii {SPANS_SCHEMA}",
    )
    assert fit_tagger(labelled_df, settings=TrainingConfig(steps=1)) is None


def test_edge_case_rows(odd, network):
    result_df = find_pii(odd, network)
    assert_columns_untouched(result_df, "pii")
    assert result_df.where("size(pii) = 0").count() == len(EDGE_CASE_ROWS)
    assert fit_tagger(find_pii(odd, None)) is None


def test_empty_table(empty, network):
    assert (
        find_pii(empty, network).isEmpty() and fit_tagger(find_pii(empty, None)) is None
    )
