"""Tests for the wide feature table and its study, checked against the blocks' SQL specs and a dense NumPy model."""

import numpy as np
import pandas as pd
import pytest

from bounceback.concepts import LABEL
from bounceback.models.queries import planned_feature_study
from bounceback.models.risk_model import RiskModel
from bounceback.specs import load_spec_sql
from tests.support import collect_by_key, run_sql

CATEGORICAL_COLUMNS = {
    "admission_type",
    "race",
    "insurance",
    "gender",
    "primary_group",
    "dose_change",
}
NON_FEATURE_COLUMNS = [
    "subject_id",
    "admittime",
    "dischtime",
    "next_admittime",
    "days_to_next_admission",
    LABEL,
]


def run_spec_query(data_dir, name):
    return run_sql(data_dir, load_spec_sql(name)).to_pandas().set_index("hadm_id")


def compute_added_blocks(data_dir):
    labs = run_spec_query(data_dir, "lab_summaries")
    stat_columns = [
        "last_value",
        "min_value",
        "max_value",
        "mean_value",
        "value_change",
    ]
    analytes = [
        "hba1c",
        "glucose",
        "creatinine",
        "bun",
        "hemoglobin",
        "sodium",
        "potassium",
    ]
    return [
        *[
            labs.loc[labs.analyte == analyte, stat_columns].add_prefix(f"{analyte}_")
            for analyte in analytes
        ],
        run_spec_query(data_dir, "diagnosis_groups"),
        run_spec_query(data_dir, "utilization_lookback"),
        run_spec_query(data_dir, "medication_changes").drop(columns="previous_hadm_id"),
        run_spec_query(data_dir, "insulin_dose_vs_creatinine")[
            ["dose_change", "flagged"]
        ],
    ]


def encode_feature(values, is_train):
    if values.name in CATEGORICAL_COLUMNS:
        return np.column_stack(
            [values == category for category in values[is_train].dropna().unique()]
        ).astype(float)
    if values.name.startswith(("elix_", "on_", "flagged")):
        return values.eq(True).to_numpy(float)[:, None]
    q1, median, q3 = values[is_train].astype(float).quantile([0.25, 0.5, 0.75])
    scaled = ((values.astype(float) - median) / ((q3 - q1) or 1)).clip(-5, 5)
    return np.column_stack([scaled.fillna(0), values.isna()])


def run_reference_study(features, split):
    """Fit a logistic regression to convergence; return the test AUC and each feature's mean absolute contribution."""
    is_train = (split.split == "train").to_numpy()
    is_test = (split.split == "test").to_numpy()
    labels = split[LABEL].values
    encoded_blocks = [encode_feature(features[name], is_train) for name in features]
    design_matrix = np.column_stack([*encoded_blocks, np.ones(len(features))])
    x, y = design_matrix[is_train], labels[is_train]
    sample_weights = (len(y) / (2 * np.bincount(y)))[y]
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    coefs = np.zeros(x.shape[1])
    for _ in range(60):
        risk = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (sample_weights * (risk - y)) + penalty @ coefs
        coefs -= (
            np.linalg.solve(
                (x.T * (sample_weights * risk * (1 - risk))) @ x + penalty, gradient
            )
            / 2
        )
    terms = np.split(
        (design_matrix[is_test] - x.mean(axis=0)) * coefs,
        np.cumsum([block.shape[1] for block in encoded_blocks]),
        axis=1,
    )
    scores = design_matrix @ coefs
    score_diffs = np.subtract.outer(
        scores[is_test & (labels == 1)], scores[is_test & (labels == 0)]
    )
    contributions = {
        name: np.abs(term.sum(axis=1)).mean()
        for name, term in zip(features, terms[:-1], strict=True)
    }
    return (np.sign(score_diffs).mean() + 1) / 2, contributions


def test_feature_study_matches_numpy_reference(spark, awkward_dir, tmp_path):
    study = (
        planned_feature_study(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .set_index("feature")
        .sort_values("rank")
    )

    split = run_spec_query(awkward_dir, "patient_split")
    base = run_spec_query(awkward_dir, "feature_table").drop(
        columns=NON_FEATURE_COLUMNS
    )
    blocks = [
        block.reindex(split.index)
        for block in (base, *compute_added_blocks(awkward_dir))
    ]
    wide = pd.concat(blocks, axis=1)
    wide = wide.mask(wide.isin([np.inf, -np.inf]))
    (wide_auc, contributions), (base_auc, _) = run_reference_study(
        wide, split
    ), run_reference_study(wide[base.columns], split)
    assert list(study["rank"]) == list(range(1, 78))
    assert study.mean_abs_contribution.is_monotonic_decreasing
    assert study.n_missing.to_dict() == wide.isna().sum().to_dict()
    assert study.mean_abs_contribution.to_dict() == pytest.approx(
        contributions, abs=1e-4
    )
    assert (
        study[["wide_auc", "base_auc"]].values.tolist()
        == [pytest.approx([wide_auc, base_auc])] * 77
    )

    scored_df = RiskModel.load(spark, f"{tmp_path}/model").score(
        spark.read.parquet(f"{tmp_path}/features")
    )
    risks = collect_by_key(scored_df, "hadm_id", "risk")
    assert risks.keys() == set(split.index) and None not in risks.values()


def test_feature_study_returns_no_rows_for_empty_input(spark, empty_dir):
    assert planned_feature_study(spark, empty_dir).collect() == []
