"""Test the toxicity classifier on held-out labels. The insults and surrounding text are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from bounceback.llm import toxicity
from bounceback.llm.queries import read_table, toxicity_scores
from bounceback.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from bounceback.storage.tables import create_literal_df
from tests import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    to_row_counter,
    make_documents_df,
    prose,
)
from tests.support import collect_by_key

INSULTS = ["blockhead", "nitwit", "Дурак"]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, f"{prose(n, 20)} {INSULTS[n % 3] if n % 4 == 0 else ''} {prose(-n, 5)}")
        for n in range(1, 400)
    ]
    return make_documents_df(spark, rows), make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(1, 400)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_held_out_documents(spark, larger_data_dir):
    scores = toxicity_scores(spark, larger_data_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    holdout = scores[scores.held_out].merge(
        pq.read_table(f"{larger_data_dir}/labels.parquet").to_pandas()
    )
    assert brute_force.auc(holdout.score, holdout.toxic) > 0.95
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.85
        and holdout.predicted[holdout.toxic == 0].mean() < 0.01
    )


def test_held_out_labels_do_not_affect_any_score(spark, data_dir, tmp_path):
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_row_counter(toxicity_scores(spark, str(tmp_path))) == to_row_counter(
        toxicity_scores(spark, data_dir)
    )


def test_log_ratios_use_smoothed_ngram_document_frequencies(spark):
    docs_df = make_documents_df(
        spark, [(n, ("x" if n < 20 else "y") + "\n" * n) for n in range(10, 50)]
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(n, int(n < 20)) for n in range(10, 50)])
    )
    assert np.abs(model.ratios) == pytest.approx(math.log((1 + 2 / 40) / (0 + 2 / 40)))
    assert (model.ratios > 0).sum() == (model.ratios < 0).sum() == 8


def reference_features(text: str | None) -> set[int]:
    code_points = [max(ord(char), 32) for char in f" {(text or '').lower()} "]
    bucket_counts = Counter()
    for start in range(len(code_points)):
        ngram_hash = 0
        for length, code_point in enumerate(code_points[start : start + 6], 1):
            ngram_hash = (ngram_hash ^ code_point) * 0x9E3779B97F4A7C15 % 2**64
            bucket_counts[ngram_hash >> 43] += length >= 3
    return {
        2 * bucket + repeat_bit
        for bucket, count in bucket_counts.items()
        if bucket
        for repeat_bit in range(min(count, 2))
    }


def test_fit_and_scores_match_reference(spark):
    # Some documents with insults are labelled non-toxic so that the classes overlap.
    texts = {
        n: f"{prose(n, 6)} {INSULTS[n % 3] * (n % 4 == 0 or n % 31 == 0)}"
        for n in range(300)
    }
    is_toxic = {n: n % 4 == 0 and n % 7 > 0 for n in texts}
    features_by_doc = {n: reference_features(text) for n, text in texts.items()}
    class_sizes = Counter(is_toxic.values())

    def log_likelihood(successes: int, trials: int) -> float:
        return sum(
            count * math.log(count / trials)
            for count in (successes, trials - successes)
            if count
        )

    ratios = {}
    for feature in sorted(set().union(*features_by_doc.values())):
        doc_counts = Counter(
            is_toxic[n] for n in texts if feature in features_by_doc[n]
        )
        if (
            2
            * (
                sum(log_likelihood(doc_counts[y], class_sizes[y]) for y in class_sizes)
                - log_likelihood(doc_counts.total(), 300)
            )
            > 10.83
        ):
            ratios[feature] = math.log(
                (doc_counts[True] / class_sizes[True] + 2 / 300)
                / (doc_counts[False] / class_sizes[False] + 2 / 300)
            )
    inputs = np.array(
        [
            [
                *(
                    ratio * (feature in features_by_doc[n])
                    for feature, ratio in ratios.items()
                ),
                1,
            ]
            for n in texts
        ]
    )
    weights = np.zeros(len(ratios) + 1)
    penalties = np.append(np.ones(len(ratios)), 0)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.diag(
            penalties
        )
        weights -= np.linalg.solve(
            hessian,
            inputs.T @ (probabilities - list(is_toxic.values())) + penalties * weights,
        )

    docs_df = make_documents_df(spark, texts.items())
    fitted_model = fit_toxicity(
        docs_df,
        make_labels_df(spark, [(n, int(label)) for n, label in is_toxic.items()]),
        passes=100,
    )
    assert dict(
        zip(fitted_model.features.tolist(), fitted_model.ratios, strict=True)
    ) == pytest.approx(ratios)
    assert collect_by_key(
        score_toxicity(docs_df, fitted_model), "doc_id", "score"
    ) == pytest.approx(dict(enumerate(probabilities)), abs=0.01)


def test_all_significant_features_are_selected(spark):
    docs_df = make_documents_df(
        spark, [(n, f"{LONG_TEXT[:20_000] * (n % 2)} {n}") for n in range(20)]
    )
    fitted_model = fit_toxicity(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(20)]), passes=3
    )
    assert (
        len(
            set(fitted_model.features.tolist()) & reference_features(LONG_TEXT[:20_000])
        )
        > 25_000
    )


def test_chunk_size_does_not_affect_scores(spark, training, model, monkeypatch):
    expected = to_row_counter(score_toxicity(training[0], model))
    monkeypatch.setattr(toxicity, "_STRETCH_CHARACTERS", 37)
    assert to_row_counter(score_toxicity(training[0], model)) == expected


def test_detects_single_insult_at_end_of_long_document(spark, model):
    rows = [
        (1, f"{LONG_TEXT} NITWIT"),
        (2, LONG_TEXT),
        (3, "дурак"),
        (4, "nit"),
        (5, "wit"),
    ]
    assert set(
        collect_by_key(
            drop_toxic(make_documents_df(spark, rows).coalesce(1), model), "doc_id"
        )
    ) == {2, 4, 5}


def test_word_can_be_toxic_only_when_repeated(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, " pest ".join(prose(3 * n + i, 5) for i in range(2 + n % 2)))
            for n in range(200)
        ],
    )
    model = fit_toxicity(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(150)])
    )
    assert set(collect_by_key(drop_toxic(docs_df, model), "doc_id")) == set(
        range(0, 200, 2)
    )


def test_invalid_and_duplicate_labels_do_not_affect_model(spark, training, model):
    docs_df, labels_df = training
    invalid_labels_df = make_labels_df(
        spark, [(None, 1), (5, None), (4, 0), (10_000, 1)]
    )
    refitted_model = fit_toxicity(
        docs_df.union(docs_df), labels_df.union(labels_df).union(invalid_labels_df)
    )
    assert refitted_model.intercept == model.intercept and np.array_equal(
        refitted_model.weights, model.weights
    )


def test_training_sample_is_capped_per_class(training):
    assert len(fit_toxicity(*training, examples_per_class=2).features) == 0


@pytest.mark.parametrize("labels", [[], [(4, 0), (1, 0)]])
def test_drops_no_rows_without_toxic_training_examples(spark, odd, labels):
    assert drop_toxic(
        odd, fit_toxicity(odd, make_labels_df(spark, labels))
    ).count() == len(EDGE_CASE_ROWS)


def test_edge_case_rows(odd, model):
    scored_df = score_toxicity(odd, model)
    assert_columns_untouched(scored_df, "score")
    empty_text_scores = [
        row.score for row in scored_df.where("coalesce(text, '') = ''").collect()
    ]
    assert empty_text_scores == pytest.approx(
        [brute_force.sigmoid(model.intercept)] * 3
    )
    assert to_row_counter(drop_toxic(odd, model)) == to_row_counter(odd)


def test_empty_table(empty, training, model):
    assert score_toxicity(empty, model).isEmpty()
    assert drop_toxic(empty, fit_toxicity(empty, training[1])).isEmpty()
