"""Tests for the models: parity with brute-force fits, held-out accuracy and save/load round trips."""

import itertools
import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from bounceback.cli import main
from bounceback.concepts import LABEL
from bounceback.jobs.queries import batch_risk_scoring
from bounceback.models import queries
from bounceback.models.attributions import (
    compute_attributions,
    rank_features,
    get_top_risk_factors,
)
from bounceback.models.encoding import TrainingSet
from bounceback.models.logistic import LogisticModel
from bounceback.models.risk_model import RiskModel, fit_all_classifiers
from bounceback.models.selection import run_ablation, cross_validate, get_feature_blocks
from bounceback.models.study import MODEL_CARD_SECTIONS, run_study
from bounceback.models.tree_shap import Node, extract_leaves, compute_shap_values
from bounceback.models.trees import BoostedModel, ForestModel
from bounceback.operators import newton
from bounceback.plans.features import NUMERIC_FEATURES
from bounceback.plans.splits import TEST, TRAIN, filter_by_split, with_split
from bounceback.plans.study_data import StudyData
from bounceback.specs import load_spec_sql
from bounceback.storage import files
from bounceback.storage.scratch import generate_scratch_path
from tests import brute_force
from tests.support import assert_same_rows, collect_by_key, get_physical_plan, run_sql

LEAKAGE_COLUMNS = [LABEL, "next_admittime", "days_to_next_admission"]


def feature_of(input_name):
    return input_name.split("=")[0].removesuffix("_missing")


class ReferenceModel:
    """Reference logistic regression, fitted in memory on inputs encoded by DuckDB."""

    def __init__(self, data_dir, excluded_features=(), training="split = 'train'"):
        encoding_sql = load_spec_sql("encode_features").replace(
            "WHERE split = 'train'", f"WHERE {training}"
        )
        inputs = (
            run_sql(data_dir, encoding_sql)
            .to_pandas()
            .pivot(index="hadm_id", columns="input_name", values="value")
        )
        self.inputs = inputs[
            [name for name in inputs if feature_of(name) not in excluded_features]
        ].fillna(0)
        stays = run_sql(
            data_dir,
            f"SELECT *, {training} AS fitted FROM ({load_spec_sql('patient_split')})",
        )
        self.stays = stays.to_pandas().set_index("hadm_id").sort_index()
        x_train = self.inputs[self.stays.fitted]
        y_train = self.stays[LABEL][self.stays.fitted].to_numpy()
        weights = len(y_train) / 2 / np.bincount(y_train)[y_train]
        *coefficients, intercept = brute_force.fit_logistic_regression(
            x_train, y_train, weights, penalty=1
        )
        self.coefficients = dict(zip(self.inputs, coefficients, strict=True))
        self.risk = brute_force.sigmoid(self.inputs @ coefficients + intercept)
        self.contributions = (
            ((self.inputs - x_train.mean()) * coefficients)
            .T.groupby(feature_of)
            .sum()
            .T
        )
        is_calibration = self.stays.split == "calibration"
        self.calibrated = self.risk * 0 + brute_force.fit_platt_scaling(
            self.risk[is_calibration], self.stays[LABEL][is_calibration]
        )(self.risk)

    def figures(self, condition, risk=None):
        stays = self.stays.query(condition)
        risk = (self.risk if risk is None else risk)[stays.index]
        return brute_force.auc(risk, stays[LABEL]), ((risk - stays[LABEL]) ** 2).mean()


get_reference_model = cache(ReferenceModel)


@pytest.fixture(scope="module")
def larger_features(spark, larger_data_dir):
    return with_split(StudyData.from_parquet(spark, larger_data_dir).features)


@pytest.fixture(scope="module")
def classifiers(larger_features):
    return fit_all_classifiers(
        TrainingSet.prepare(filter_by_split(larger_features, TRAIN))
    )


def test_logistic_regression_matches_regularized_reference_fit(
    spark, data_dir, tmp_path
):
    risks = queries.train_logistic_regression(spark, data_dir, str(tmp_path))
    assert collect_by_key(risks, "hadm_id", "risk") == pytest.approx(
        get_reference_model(data_dir).risk.to_dict(), abs=1e-8
    )
    saved = RiskModel.load(spark, str(tmp_path)).classifier.named_coefficients()
    assert collect_by_key(saved, "input_name", "coefficient") == pytest.approx(
        get_reference_model(data_dir).coefficients, abs=1e-7
    )


def test_optimum_is_independent_of_leading_category_count(data, data_dir, monkeypatch):
    monkeypatch.setattr(newton, "LEADING_CATEGORIES", 8)
    risks = collect_by_key(
        RiskModel.fit(data.features, method="none").score(data.features),
        "hadm_id",
        "risk",
    )
    assert risks == pytest.approx(
        get_reference_model(data_dir).risk.to_dict(), abs=1e-8
    )


@pytest.fixture(scope="module")
def many_categories(spark):
    """Synthetic stays with 5,000 categorical values: 4,900 races, 97 insurers, two genders and one admission type."""
    categorical_exprs = (
        "string(id % 4900) AS race",
        "string(id % 97) AS insurance",
        "string(id % 2) AS gender",
        "'' admission_type",
    )
    label_expr = f"int(pmod(hash(id), 100) < 10 + 60 * int(id % 97 = 5) + 30 * (id % 2)) AS {LABEL}"
    numeric_exprs = [
        f"double(pmod(hash(id, '{name}'), 50)) AS {name}" for name in NUMERIC_FEATURES
    ]
    stays = spark.range(7_000).selectExpr(
        "id AS hadm_id", *categorical_exprs, label_expr, *numeric_exprs
    )
    return stays, TrainingSet.prepare(stays)


def test_logistic_regression_encodes_and_fits_high_cardinality_features(
    many_categories,
):
    stays, training = many_categories
    model = LogisticModel.fit(training)
    inputs = training.encoding.long_inputs(stays).toPandas()
    coefficients = (
        model.named_coefficients().toPandas().set_index("input_name").coefficient
    )
    assert (len(coefficients), len(inputs)) == (14 + 5_000, (14 + 4) * 7_000)

    # The loss is convex, so a point where its gradient vanishes is the optimum.
    margins = (inputs.value * inputs.input_name.map(coefficients)).groupby(
        inputs.hadm_id
    ).sum() + model.intercept
    scored = model.score(stays).toPandas().set_index("hadm_id").sort_index()
    residuals = (
        (scored.risk - scored[LABEL])
        * 3_500
        / scored.groupby(LABEL).risk.transform("size")
    )
    gradient = (inputs.value * inputs.hadm_id.map(residuals)).groupby(
        inputs.input_name
    ).sum() + coefficients
    np.testing.assert_allclose(scored.risk, brute_force.sigmoid(margins), atol=1e-12)
    assert max(gradient.abs().max(skipna=False), abs(residuals.sum())) < 1e-6


def test_trees_split_on_and_explain_high_cardinality_features(spark, many_categories):
    stays, training = many_categories
    model = BoostedModel.fit(training, maxIter=1)
    attributions = compute_attributions(
        model, stays.where("insurance = '5'")
    ).toPandas()
    assert attributions.groupby("feature").contribution.mean().idxmax() == "insurance"
    scratch_dir = generate_scratch_path(spark, "any").rpartition("/")[0]
    assert not [
        name
        for name in files.list_names(spark, scratch_dir)
        if name.startswith("trees-")
    ]


def test_batch_scoring_returns_calibrated_risks_without_requiring_labels(
    spark, awkward_dir, awkward, tmp_path
):
    reference = get_reference_model(awkward_dir)
    risks = batch_risk_scoring(spark, awkward_dir, str(tmp_path))
    assert collect_by_key(risks, "hadm_id", "raw_risk") == pytest.approx(
        reference.risk.to_dict(), abs=1e-8
    )
    assert collect_by_key(risks, "hadm_id", "risk") == pytest.approx(
        reference.calibrated.to_dict(), abs=1e-7
    )

    expected = risks.where("subject_id > 30").toArrow()
    awkward.features.where("subject_id > 30").drop(*LEAKAGE_COLUMNS).write.parquet(
        f"{tmp_path}/new"
    )
    main(
        [
            "score",
            "--model",
            f"{tmp_path}/model",
            "--features",
            f"{tmp_path}/new",
            "--out",
            f"{tmp_path}/risks",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/risks"), expected)


def test_linear_attributions_match_reference_and_sum_to_log_odds(spark, awkward_dir):
    attributions = queries.linear_attributions(spark, awkward_dir).toPandas()
    actual = attributions.pivot(
        index="hadm_id", columns="feature", values="contribution"
    )
    expected = get_reference_model(awkward_dir).contributions
    stays = attributions.groupby("hadm_id").first()
    assert list(actual.columns) == list(expected.columns)
    np.testing.assert_allclose(actual, expected, atol=1e-7)
    np.testing.assert_allclose(
        actual.sum(axis=1) + stays.base_log_odds,
        brute_force.logit(stays.risk),
        atol=1e-9,
    )


def test_feature_ranking_and_top_risk_factors_match_attributions(data, data_dir):
    reference = get_reference_model(data_dir)
    model = RiskModel.fit(data.features)
    importances = reference.contributions[reference.stays.split == "test"].abs().mean()
    ranking = rank_features(
        compute_attributions(
            model.classifier, filter_by_split(with_split(data.features), TEST)
        )
    )
    assert collect_by_key(ranking, "feature", "share") == pytest.approx(
        (importances / importances.sum()).to_dict(), abs=1e-7
    )
    assert (
        collect_by_key(ranking, "feature", "rank")
        == importances.rank(ascending=False, method="first").to_dict()
    )

    top_factors = (
        get_top_risk_factors(model, data.features)
        .toPandas()
        .pivot(index="hadm_id", columns="rank")
    )
    np.testing.assert_allclose(
        top_factors.contribution, -np.sort(-reference.contributions)[:, :3], atol=1e-7
    )
    np.testing.assert_allclose(top_factors.risk[3], reference.calibrated, atol=1e-7)
    assert (
        top_factors.feature[1].to_dict()
        == reference.contributions.idxmax(axis=1).to_dict()
    )


def test_ablation_refits_without_each_block(spark, data, data_dir):
    actual = collect_by_key(
        queries.feature_block_ablation(spark, data_dir),
        "dropped_block",
        "n_inputs",
        "auc",
        "brier",
    )
    blocks = get_feature_blocks(data.features)
    assert [len(features) for features in blocks.values()] == [0, 9, 3, 4, 2, 4]
    for block, features in blocks.items():
        reference = get_reference_model(data_dir, features)
        assert actual[block] == pytest.approx(
            (reference.inputs.shape[1], *reference.figures("split == 'test'")), abs=1e-6
        )


def test_cross_validation_refits_encoding_and_model_per_fold(spark, awkward_dir):
    actual = {
        (row.model_name, row.fold): row
        for row in queries.cross_validate_models(spark, awkward_dir).collect()
    }
    assert len(actual) == 15
    for (model_name, fold), row in actual.items():
        reference = get_reference_model(
            awkward_dir, training=f"split = 'train' AND fold <> {fold}"
        )
        held_out_labels = reference.stays[LABEL][reference.stays.fold == fold]
        assert row.n_fitted == reference.stays.fitted.sum()
        assert (row.n_held_out, row.n_positive) == (
            len(held_out_labels),
            held_out_labels.sum(),
        )
        assert 0 <= row.brier <= 1
        if model_name == "logistic_regression":
            assert (row.auc, row.brier) == pytest.approx(
                reference.figures(f"fold == {fold}"), abs=1e-6
            )


def test_model_comparison_saves_predictions_and_best_model(
    spark, data, data_dir, tmp_path
):
    rows = queries.compare_models(spark, data_dir, str(tmp_path)).collect()
    saved = spark.read.parquet(f"{tmp_path}/test_risks").toPandas()
    reference = get_reference_model(data_dir)
    candidates = dict(
        iter(saved.set_index("hadm_id").groupby(["model_name", "method"]))
    )

    assert len(rows) == len(candidates) == 9
    for row in rows:
        risks = candidates[row.model_name, row.method]
        assert row.auc == pytest.approx(brute_force.auc(risks.risk, risks[LABEL]))
        assert row.brier == pytest.approx(((risks.risk - risks[LABEL]) ** 2).mean())
    assert (rows[1].auc, rows[1].brier) == pytest.approx(
        reference.figures("split == 'test'", reference.calibrated)
    )

    (best,) = [row for row in rows if row.is_best]
    assert best.brier == min(row.brier for row in rows)
    rescored = RiskModel.load(spark, f"{tmp_path}/model").score(
        filter_by_split(with_split(data.features), TEST)
    )
    assert collect_by_key(rescored, "hadm_id", "risk") == pytest.approx(
        candidates[best.model_name, best.method].risk.to_dict()
    )


def test_tree_held_out_auc_is_comparable_to_logistic_regression(
    larger_features, classifiers
):
    scores = [
        model.score(filter_by_split(larger_features, TEST)).toPandas()
        for model in classifiers
    ]
    logistic_auc, forest_auc, boosted_auc = (
        brute_force.auc(pdf.risk, pdf[LABEL]) for pdf in scores
    )
    assert logistic_auc > 0.6
    assert min(forest_auc, boosted_auc) > logistic_auc - 0.03


def test_reloaded_models_have_same_scores_and_additive_attributions(
    spark, larger_features, classifiers, tmp_path
):
    stays = (
        filter_by_split(larger_features, TEST)
        .withColumn("race", lit("never seen"))
        .drop(*LEAKAGE_COLUMNS)
    )
    for classifier in classifiers:
        RiskModel(classifier).save(spark, str(tmp_path))
        loaded = RiskModel.load(spark, str(tmp_path)).classifier
        assert_same_rows(loaded.score(stays), classifier.score(stays))

        attributions = compute_attributions(loaded, stays).toPandas().groupby("hadm_id")
        total = attributions.contribution.sum() + attributions.base_value.first()
        risk = (
            brute_force.sigmoid(total)
            if loaded.explanation_scale == "log_odds"
            else total
        )
        np.testing.assert_allclose(risk, attributions.risk.first(), atol=1e-9)


def expected_output(tree, node, inputs, known_inputs):
    if not node.children:
        return node.value
    if node.input in known_inputs:
        child = node.children[int(inputs[node.input] > node.threshold)]
        return expected_output(tree, tree[child], inputs, known_inputs)
    children = [tree[child] for child in node.children]
    return sum(
        c.n_stays / node.n_stays * expected_output(tree, c, inputs, known_inputs)
        for c in children
    )


@pytest.mark.parametrize("depth", [0, 1, 5])
def test_tree_shap_matches_average_over_feature_permutations(depth):
    rng = np.random.default_rng(depth)
    input_to_feature = [0, 1, 1, 2, 3, 3]
    tree = {}
    for node_id in reversed(range(2 ** (depth + 1) - 1)):
        children = (2 * node_id + 1, 2 * node_id + 2)
        if children[0] in tree:
            tree[node_id] = Node(
                0.0,
                sum(tree[c].n_stays for c in children),
                rng.integers(6),
                rng.random(),
                children,
            )
        else:
            tree[node_id] = Node(rng.normal(), rng.integers(1, 50))
    rows = rng.random((10, 6))

    for inputs, actual in zip(
        rows,
        compute_shap_values(list(extract_leaves(tree, input_to_feature)), rows, 4),
        strict=True,
    ):
        contributions = Counter()
        for order in itertools.permutations(range(4)):
            coalitions = [
                {
                    i
                    for i, feature in enumerate(input_to_feature)
                    if feature in order[:size]
                }
                for size in range(5)
            ]
            outputs = [
                expected_output(tree, tree[0], inputs, known_inputs)
                for known_inputs in coalitions
            ]
            contributions.update(dict(zip(order, np.diff(outputs), strict=True)))
        assert actual == pytest.approx(
            [contributions[feature] / math.factorial(4) for feature in range(4)]
        )


def test_tree_attributions_are_computed_once_per_stay_and_feature(
    spark, awkward, awkward_dir
):
    attributions = queries.tree_attributions(spark, awkward_dir)
    assert get_physical_plan(attributions).count("ArrowEvalPython") == 2
    counts = attributions.dropna().groupBy("model_name").count()
    n_rows = awkward.cohort.count() * 23
    assert collect_by_key(counts, "model_name", "count") == {
        "random_forest": n_rows,
        "gradient_boosting": n_rows,
    }


def test_random_forest_depends_only_on_training_split(spark, data, data_dir):
    train_df = filter_by_split(with_split(data.features), TRAIN).repartition(3)
    refitted_risks = RiskModel.fit(train_df, ForestModel.name, method="none").score(
        with_split(data.features)
    )
    risks = queries.train_random_forest(spark, data_dir)
    assert_same_rows(refitted_risks.select(*risks.columns), risks)


def test_train_command_saves_same_model_as_training_query(
    spark, awkward, awkward_dir, tmp_path
):
    features_path = f"{tmp_path}/features"
    model_path = f"{tmp_path}/model"
    awkward.features.write.parquet(features_path)
    model_args = ["--classifier", "gradient_boosting", "--calibration", "isotonic"]
    main(["train", "--features", features_path, "--model", model_path, *model_args])

    scored = RiskModel.load(spark, model_path).score(with_split(awkward.features))
    uncalibrated = collect_by_key(
        queries.train_gradient_boosting(spark, awkward_dir), "hadm_id", "risk"
    )
    assert collect_by_key(scored, "hadm_id", "raw_risk") == pytest.approx(uncalibrated)
    mean_risk, observed_rate = (
        scored.where("split = 'calibration'").agg(avg("risk"), avg(LABEL)).first()
    )
    assert mean_risk == pytest.approx(observed_rate)


def test_study_writes_complete_model_card(spark, awkward, awkward_dir, tmp_path):
    card = queries.risk_model_study(spark, awkward_dir, str(tmp_path)).toPandas()
    metrics = card.set_index(
        ["section", "figure", "subject"], verify_integrity=True
    ).value.sort_index()

    assert (
        set(card.section)
        == {path.name for path in (tmp_path / "card").iterdir()}
        == set(MODEL_CARD_SECTIONS)
    )
    assert metrics["data", "n_stays"].sum() == awkward.cohort.count()
    best_brier = pytest.approx(metrics["candidates", "brier"].min())
    assert metrics["performance", "estimate", "brier"] == best_brier
    assert metrics["subgroups", "brier", "all / all"] == best_brier
    assert metrics["features", "share"].sum() == pytest.approx(1)


@pytest.mark.parametrize("kept", [f"{LABEL} = 0", "false"])
def test_single_class_or_empty_training_data_yields_null_risks(
    spark, awkward, tmp_path, kept
):
    features = awkward.features.where(kept)
    RiskModel.fit(features, ForestModel.name, "isotonic").save(
        spark, f"{tmp_path}/model"
    )
    model = RiskModel.load(spark, f"{tmp_path}/model")

    assert (
        model.score(features).where("risk IS NULL AND raw_risk IS NULL").count()
        == features.count()
    )
    assert (
        compute_attributions(model.classifier, features).isEmpty()
        and get_top_risk_factors(model, features).isEmpty()
    )
    assert [(row.auc, row.brier) for row in run_ablation(features).collect()] == [
        (None, None)
    ] * 6
    assert [(row.auc, row.brier) for row in cross_validate(features).collect()] == [
        (None, None)
    ] * 15
    is_best_flags = run_study(features, f"{tmp_path}/study").where("figure = 'is_best'")
    assert [row.value for row in is_best_flags.collect()] == [0] * 9


def test_empty_calibration_split_yields_only_raw_risk(awkward):
    features = with_split(awkward.features).where("split != 'calibration'")
    scored = RiskModel.fit(features).score(features)
    assert (
        scored.where("raw_risk IS NOT NULL AND risk IS NULL").count()
        == features.count()
    )
