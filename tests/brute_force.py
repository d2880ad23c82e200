"""Brute-force reference implementations of the statistics, used to validate the Spark jobs."""

import numpy as np


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def logit(risk):
    return np.log(risk / (1 - risk))


def auc(risk, label, weight=None):
    """Compute AUC as the weighted fraction of correctly ranked positive-negative pairs."""
    risk, label = np.asarray(risk), np.asarray(label)
    weight = np.ones(len(risk)) if weight is None else weight
    concordance = (np.sign(risk[label == 1, None] - risk[label == 0]) + 1) / 2
    pair_weights = np.outer(weight[label == 1], weight[label == 0])
    return (
        (concordance * pair_weights).sum() / pair_weights.sum()
        if pair_weights.sum()
        else None
    )


def fit_logistic_regression(features, target, weight, penalty):
    """Fit iteratively using a fixed upper bound on the Hessian and return the coefficients, intercept last."""
    design = np.c_[features, np.ones(len(features))]
    ridge = np.r_[np.full(design.shape[1] - 1, penalty), 0]
    inv_hessian_bound = np.linalg.pinv(
        design.T @ (design * weight[:, None]) / 4 + np.diag(ridge)
    )
    coefs = np.zeros(design.shape[1])
    for _ in range(3000):
        coefs -= inv_hessian_bound @ (
            design.T @ (weight * (sigmoid(design @ coefs) - target)) + ridge * coefs
        )
    return coefs


def fit_platt_scaling(risk, label):
    """Fit Platt scaling to the risks and labels and return the calibration function."""

    def log_odds(values):
        return logit(np.clip(np.asarray(values), 1e-6, 1 - 1e-6))

    n_positive = (label == 1).sum()
    n_negative = (label == 0).sum()
    target = np.where(
        label == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    if len(set(log_odds(risk))) < 2:
        return lambda values: np.full(
            len(values), target.mean() if len(risk) else np.nan
        )
    slope, intercept = fit_logistic_regression(
        log_odds(risk), target, np.ones(len(risk)), 0.0
    )
    return lambda values: sigmoid(slope * log_odds(values) + intercept)
