"""Platt scaling for multiple models at once, using Newton's method on a DataFrame with one row per model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from bounceback.functions.logic import alias_columns
from bounceback.functions.numeric import log_odds, sigmoid
from bounceback.operators.skew import join_code_list
from bounceback.storage.scratch import materialize

MAX_ITERATIONS = 100
# Convergence is quadratic, so the remaining error after a step this small is roughly the step size squared.
_STEP_TOLERANCE = 1e-5
_LOSS_TOLERANCE = 1e-12


def _fit_intercept_only(counts: DataFrame) -> DataFrame:
    """Compute each model's smoothed targets and intercept-only fit, which is final if its risks are constant."""
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    x = log_odds("risk")
    high = (n_positive + 1) / (n_positive + 2)
    low = 1 / (n_negative + 2)
    mean = (n_positive * high + n_negative * low) / (n_positive + n_negative)
    coef = array(lit(0.0), log(mean / (1 - mean)))
    return counts.groupBy("model_name").agg(
        *alias_columns(
            high=high,
            low=low,
            line=coef,
            best_line=coef,
            best_loss=lit(float("inf")),
            done=F.min(x) == F.max(x),
        )
    )


def fit_platt_coefficients(counts: DataFrame) -> DataFrame:
    """Fit a `slope` and `intercept` per `model_name` from its `positives` and `negatives` at each `risk`."""
    coef = col("line")
    best_coef = col("best_line")
    x = log_odds("risk")
    margin = coef[0] * x + coef[1]
    n_stays = col("positives") + col("negatives")
    targets = col("positives") * col("high") + col("negatives") * col("low")
    softplus = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    residual = n_stays * sigmoid(margin) - targets
    curvature = n_stays * sigmoid(margin) * sigmoid(-margin)
    terms = {
        "loss": n_stays * softplus - targets * margin,
        "gx": residual * x,
        "g": residual,
    }
    terms |= {"hxx": curvature * x * x, "hx": curvature * x, "h": curvature}
    sums = [F.sum(term).alias(name) for name, term in terms.items()]

    loss, gx, g, hxx, hx, h = map(col, terms)
    determinant = hxx * h - hx * hx
    slope_step = when(
        determinant > hxx * h * _LOSS_TOLERANCE, (h * gx - hx * g) / determinant
    ).otherwise(0.0)
    intercept_step = (g - hx * slope_step) / h
    loss_increased = loss > col("best_loss") * (1 + _LOSS_TOLERANCE)
    is_small_step = greatest(F.abs(slope_step), F.abs(intercept_step)) < _STEP_TOLERANCE
    converged = is_small_step | (
        gx * slope_step + g * intercept_step < loss * _LOSS_TOLERANCE
    )
    state_updates = alias_columns(
        line=when(col("done"), coef)
        .when(
            loss_increased,
            array((coef[0] + best_coef[0]) / 2, (coef[1] + best_coef[1]) / 2),
        )
        .otherwise(array(coef[0] - slope_step, coef[1] - intercept_step)),
        best_line=when(loss_increased, best_coef).otherwise(coef),
        best_loss=least(loss, col("best_loss")),
        done=col("done") | (~loss_increased & converged),
    )

    state = materialize(_fit_intercept_only(counts), "platt-lines")
    for _ in range(MAX_ITERATIONS):
        evaluated = (
            join_code_list(counts, state, ["model_name"])
            .groupBy(*state.columns)
            .agg(*sums)
        )
        state = materialize(
            evaluated.select("model_name", "high", "low", *state_updates), "platt-lines"
        )
        if state.where(~col("done")).isEmpty():
            return state.select(
                "model_name", *alias_columns(slope=coef[0], intercept=coef[1])
            )
    raise RuntimeError(f"Platt's fit did not converge in {MAX_ITERATIONS} steps")
