"""Model selection across classifiers, calibrations and feature blocks, always on identical patient-level splits."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, fields
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from bounceback.concepts import LABEL
from bounceback.evaluation.calibration import apply_calibrations, fit_calibrations
from bounceback.evaluation.metrics import compute_metrics
from bounceback.models.classifier import Classifier, UntrainedClassifier
from bounceback.models.encoding import TrainingSet
from bounceback.models.logistic import LogisticModel
from bounceback.models.risk_model import (
    CLASSIFIERS,
    RiskModel,
    fit_all_classifiers,
    score_with_model_name,
)
from bounceback.operators.stacking import union_by_name
from bounceback.plans.features import (
    LAB_VALUE_FEATURES,
    UTILIZATION_FEATURES,
    get_comorbidity_columns,
    get_drug_class_columns,
)
from bounceback.plans.matching import Matching
from bounceback.plans.splits import N_FOLDS, TEST, TRAIN, filter_by_split, with_split
from bounceback.session import run_concurrently
from bounceback.storage.scratch import materialize
from bounceback.storage.tables import create_literal_df, save_table


def get_feature_blocks(features: DataFrame) -> dict[str, tuple[str, ...]]:
    """Map each feature block to the columns dropped together in an ablation."""
    return {
        "none": (),
        "comorbidities": tuple(get_comorbidity_columns(features)),
        "labs": LAB_VALUE_FEATURES,
        "medications": ("n_distinct_medications", *get_drug_class_columns(features)),
        "utilization": UTILIZATION_FEATURES,
        "demographics": ("gender", "anchor_age", "race", "insurance"),
    }


@dataclass(frozen=True)
class CandidateMetrics:
    """A candidate model's metrics on held-out stays. The defaults apply when there are no such stays."""

    n_stays: int = 0
    n_readmitted: int = 0
    auc: float | None = None
    brier: float | None = None
    mean_risk: float | None = None


def _collect_metrics(
    scores: DataFrame, keys: Sequence[str]
) -> Mapping[tuple, CandidateMetrics]:
    """Collect metrics grouped by `keys` to the driver. The row count is bounded by the number of fitted candidates."""
    rows = (
        compute_metrics(scores, keys)
        .select(struct(*keys), *[field.name for field in fields(CandidateMetrics)])
        .collect()
    )
    return defaultdict(
        CandidateMetrics,
        {tuple(key): CandidateMetrics(*values) for key, *values in rows},
    )


def _score_with_all(classifiers: Sequence[Classifier], stays: DataFrame) -> DataFrame:
    columns = ["model_name", "hadm_id", "subject_id", "split", "fold", LABEL, "risk"]
    return materialize(
        union_by_name(
            score_with_model_name(model, stays).select(*columns)
            for model in classifiers
        ),
        "scores",
    )


def cross_validate(features: DataFrame) -> DataFrame:
    """Compute each classifier's held-out AUC and Brier score on each fold of the training patients.

    The encoding and the class weights are also refitted per fold to prevent leakage from the held-out stays.
    """
    spark = features.sparkSession
    stays = filter_by_split(with_split(features), TRAIN)

    def run_fold(fold: int) -> tuple[int, DataFrame]:
        training = TrainingSet.prepare(stays.where(col("fold") != fold))
        held_out = stays.where(col("fold") == fold)
        return training.n_stays, _score_with_all(
            fit_all_classifiers(training), held_out
        )

    train_sizes, scores = zip(
        *run_concurrently(spark, [partial(run_fold, n) for n in range(N_FOLDS)]),
        strict=True,
    )
    metrics = _collect_metrics(union_by_name(scores), ["model_name", "fold"])
    rows = []
    for name, fold in product(CLASSIFIERS, range(N_FOLDS)):
        result = metrics[name, fold]
        rows.append(
            (
                name,
                fold,
                train_sizes[fold],
                result.n_stays,
                result.n_readmitted,
                result.auc,
                result.brier,
            )
        )
    return create_literal_df(
        spark,
        rows,
        "model_name string, fold int, n_fitted bigint, n_held_out bigint, n_positive bigint,"
        " auc double, brier double",
    )


def fit_variants(
    training: TrainingSet, exclusions: Mapping[str, Collection[str]]
) -> dict[str, Classifier]:
    """Fit a logistic model per named set of excluded features, sharing the passes over the training data."""
    if not training.has_both_labels:
        return dict.fromkeys(
            exclusions, UntrainedClassifier(LogisticModel.name, training.encoding)
        )
    return dict(
        zip(
            exclusions,
            LogisticModel.fit_without(training, list(exclusions.values())),
            strict=True,
        )
    )


def evaluate_variants(
    models: Mapping[str, Classifier], stays: DataFrame
) -> dict[str, CandidateMetrics]:
    """Compute each named model's metrics on the same stays."""
    scores = (
        model.score(stays).select(lit(name).alias("variant"), LABEL, "risk")
        for name, model in models.items()
    )
    metrics = _collect_metrics(union_by_name(scores), ["variant"])
    return {name: metrics[(name,)] for name in models}


def run_ablation(features: DataFrame) -> DataFrame:
    """Refit the logistic model without each feature block and return the test AUC and Brier score."""
    stays = with_split(features)
    blocks = get_feature_blocks(features)
    training = TrainingSet.prepare(filter_by_split(stays, TRAIN))
    metrics = evaluate_variants(
        fit_variants(training, blocks), filter_by_split(stays, TEST)
    )
    rows = []
    for block, excluded_features in blocks.items():
        result = metrics[block]
        n_inputs = int(training.encoding.inputs_without(excluded_features).sum())
        rows.append((block, n_inputs, result.n_stays, result.auc, result.brier))
    schema = (
        "dropped_block string, n_inputs bigint, n_test bigint, auc double, brier double"
    )
    return create_literal_df(features.sparkSession, rows, schema)


@dataclass(frozen=True)
class Comparison:
    """Test metrics for every candidate, and the best model, which is None if there are no test predictions."""

    table: DataFrame
    best: RiskModel | None


def compare_candidates(
    features: DataFrame, output_dir: str, matching: Matching = Matching()
) -> Comparison:
    """Evaluate every classifier and calibration pair, and select the one with the lowest test Brier score.

    Saves the test predictions as `test_risks`, and the best model, with the table's `matching` config, as `model`.
    """
    spark = features.sparkSession
    stays = with_split(features)
    classifiers = fit_all_classifiers(
        TrainingSet.prepare(filter_by_split(stays, TRAIN))
    )
    scores = _score_with_all(classifiers, stays.where(col("split") != TRAIN))
    calibrations = fit_calibrations(scores)
    test_risks = apply_calibrations(
        filter_by_split(scores, TEST).drop("split", "fold"), calibrations
    )
    metrics = _collect_metrics(
        save_table(test_risks, f"{output_dir}/test_risks"), ["model_name", "method"]
    )
    candidates = {
        (classifier.name, calibration.method): RiskModel(
            classifier, calibration, matching
        )
        for classifier, calibration in product(classifiers, calibrations)
    }
    evaluated_keys = [key for key in candidates if metrics[key].brier is not None]
    best_key = min(evaluated_keys, key=lambda key: metrics[key].brier, default=None)
    if best_key:
        candidates[best_key].save(spark, f"{output_dir}/model")
    metrics_df = create_literal_df(
        spark,
        [(*key, *astuple(metrics[key]), key == best_key) for key in candidates],
        "model_name string, method string, n_test bigint, n_positive bigint,"
        " auc double, brier double, mean_risk double, is_best boolean",
    )
    return Comparison(metrics_df, candidates.get(best_key))
