"""Logistic regression on sparse inputs by Newton's method, fitting multiple models in shared passes over the data.

Each Newton step is solved by conjugate gradients, with tasks computing Hessian-vector products over their rows.
The preconditioner holds the Hessian's rows for a fixed number of *leading* inputs and a diagonal for the others,
so memory is linear in the number of inputs. It omits only pairs of non-leading inputs that co-occur in a row. These
are rare categories, so a step takes few passes, and just one if no row has two of them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact

from bounceback.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_STEPS = 100
# The leading inputs are the intercept, all numeric inputs and this many of the most frequent categories.
LEADING_CATEGORIES = 64
# Convergence is quadratic, so the error left after a step this small is about its square.
_STEP_TOLERANCE = 1e-5
_LOSS_TOLERANCE = 1e-12
_CG_TOLERANCE = 1e-4


@dataclass(frozen=True)
class _CoordinateLayout:
    """The coordinate order: the intercept, the numeric inputs, then the categories by descending frequency."""

    coordinate_of_input: np.ndarray
    n_numbers: int
    n_leading: int

    @property
    def size(self) -> int:
        return len(self.coordinate_of_input) + 1


class _FeatureBatch:
    """A batch's design matrix: dense for leading inputs, with sparse (row, coordinate) pairs for others equal to 1."""

    def __init__(self, batch: pa.RecordBatch, layout: _CoordinateLayout):
        self.size = layout.size
        self.target = batch["target"].to_numpy()
        self.weight = batch["weight"].to_numpy()
        self.leading = np.zeros((len(batch), layout.n_leading))
        self.leading[:, 0] = 1
        self.leading[:, 1 : layout.n_numbers + 1] = (
            batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
        )
        rows = batch["categories"].value_parent_indices().to_numpy()
        coordinates = layout.coordinate_of_input[
            batch["categories"].flatten().to_numpy()
        ]
        is_leading = coordinates < layout.n_leading
        self.leading[rows[is_leading], coordinates[is_leading]] = 1
        self.rows = rows[~is_leading]
        self.coordinates = coordinates[~is_leading]

    def times(self, vector: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self.rows, vector[self.coordinates], len(self.leading)
        )
        return self.leading @ vector[: self.leading.shape[1]] + sparse_product

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(self.coordinates, values[self.rows], self.size)
        return np.concatenate(
            [values @ self.leading, sparse_product[self.leading.shape[1] :]]
        )

    def curvature(self, point: np.ndarray) -> np.ndarray:
        margin = self.times(point)
        return self.weight * np.exp(margin - 2 * np.logaddexp(0.0, margin))


def _add_loss_terms(rows: _FeatureBatch, totals: np.ndarray, point: np.ndarray) -> None:
    """Accumulate a batch's loss and derivatives into `totals`.

    Row 0 holds the loss and the count of omitted pairs, row 1 the gradient, row 2 the preconditioner's diagonal,
    and the rest the Hessian's leading rows.
    """
    margin = rows.times(point)
    curvature = rows.curvature(point)
    n_leading = rows.leading.shape[1]
    softplus = np.logaddexp(0.0, margin)
    n_sparse = np.bincount(rows.rows, minlength=len(margin))
    totals[0, :2] += rows.weight @ (softplus - rows.target * margin), n_sparse @ (
        n_sparse - 1
    )
    totals[1] += rows.transposed_times(
        rows.weight * (np.exp(margin - softplus) - rows.target)
    )
    # Scaling the diagonal compensates for the omitted pairs and keeps the matrix positive definite.
    totals[2] += np.bincount(
        rows.coordinates, (curvature * n_sparse)[rows.rows], rows.size
    )
    weighted = rows.leading * curvature[:, None]
    totals[3:, :n_leading] += rows.leading.T @ weighted
    np.add.at(totals[3:].T, rows.coordinates, weighted[rows.rows])


def _add_hessian_product(
    rows: _FeatureBatch, totals: np.ndarray, point: np.ndarray, vector: np.ndarray
) -> None:
    totals[0] += rows.transposed_times(rows.curvature(point) * rows.times(vector))


def _aggregate_totals(
    df: DataFrame,
    layout: _CoordinateLayout,
    accumulate: Callable,
    n_output_rows: int,
    call_args: list[tuple],
) -> np.ndarray:
    """Run `accumulate` over all rows for each tuple in `call_args` and return the totals, in one pass over `df`."""
    shape = (len(call_args), n_output_rows, layout.size)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in filter(len, batches):
            rows = _FeatureBatch(batch, layout)
            for call_totals, args in zip(totals, call_args, strict=True):
                accumulate(rows, call_totals, *args)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_indices, "term": totals.flat[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(aggregate_partition, "slot bigint, term double")
    sums = partial_sums.groupBy("slot").agg(F.sum("term").alias("term")).toArrow()
    totals = np.zeros(shape)
    totals.flat[sums["slot"].to_numpy()] = sums["term"].to_numpy()
    return totals


class _ConjugateGradientSolver:
    """A preconditioned conjugate-gradient solver for one Newton step."""

    def __init__(
        self,
        totals: np.ndarray,
        gradient: np.ndarray,
        penalty: np.ndarray,
        free_mask: np.ndarray,
    ):
        n_leading = len(totals) - 3
        hessian_rows = totals[3:] * free_mask * free_mask[:n_leading, None]
        self._border = hessian_rows[:, n_leading:]
        self._diagonal = (totals[2] + penalty)[n_leading:]
        leading_block = hessian_rows[:, :n_leading] + np.diag(penalty[:n_leading])
        self._inverse = np.linalg.pinv(
            leading_block - self._border / self._diagonal @ self._border.T,
            hermitian=True,
        )
        self._residual, self.direction = gradient, self._precondition(gradient)
        self._error = self._first_error = gradient @ self.direction
        self.solved = totals[0, 1] == 0 or self._error <= 0
        self.value = self.direction if self.solved else np.zeros_like(gradient)

    def _precondition(self, vector: np.ndarray) -> np.ndarray:
        leading, trailing = np.split(vector, [len(self._inverse)])
        leading = self._inverse @ (leading - self._border @ (trailing / self._diagonal))
        return np.concatenate(
            [leading, (trailing - leading @ self._border) / self._diagonal]
        )

    def refine(self, hessian_product: np.ndarray) -> None:
        """Run one conjugate-gradient iteration, given the product of the Hessian and `direction`."""
        step_size = self._error / (self.direction @ hessian_product)
        self.value, self._residual = (
            self.value + step_size * self.direction,
            self._residual - step_size * hessian_product,
        )
        correction = self._precondition(self._residual)
        error = self._residual @ correction
        self.direction, self._error = (
            correction + error / self._error * self.direction,
            error,
        )
        # Use a looser tolerance far from the optimum, where an inexact step works as well as an exact one.
        self.solved = (
            error
            <= np.clip(self._first_error, _CG_TOLERANCE**2, 1e-2) * self._first_error
        )


class _NewtonState:
    """The state of one model's damped Newton iteration."""

    def __init__(
        self, layout: _CoordinateLayout, input_mask: Sequence[bool], penalty: float
    ):
        self.free = np.ones(layout.size, bool)
        self.free[layout.coordinate_of_input] = input_mask
        self.penalty = np.append(0.0, np.full(layout.size - 1, penalty))
        self.point = self._best_point = np.zeros(layout.size)
        self._best_loss = np.inf
        self._gradient = np.zeros(layout.size)
        self.converged = False

    def begin_step(self, totals: np.ndarray) -> _ConjugateGradientSolver | None:
        """Return a solver for the next step. If the last step increased the loss, backtrack halfway and return None."""
        loss = totals[0, 0] + self.penalty @ self.point**2 / 2
        if loss > self._best_loss * (1 + _LOSS_TOLERANCE):
            self.point = (self.point + self._best_point) / 2
            return None
        self._best_point, self._best_loss = self.point, loss
        self._gradient = (totals[1] + self.penalty * self.point) * self.free
        return _ConjugateGradientSolver(totals, self._gradient, self.penalty, self.free)

    def take(self, step: np.ndarray) -> None:
        """Apply a solved Newton step and check for convergence."""
        self.converged = (
            np.abs(step).max() < _STEP_TOLERANCE
            or self._gradient @ step < self._best_loss * _LOSS_TOLERANCE
        )
        self.point = self.point - step


def fit_logistic(
    rows: DataFrame,
    n_numeric: int,
    category_frequencies: np.ndarray,
    input_masks: Sequence[Sequence[bool]],
    penalty: float,
) -> list[tuple[np.ndarray, float]]:
    """For each input mask, return the coefficients and intercept that minimise the L2-penalised, weighted log loss.

    `rows` is a saved table of `numbers` (the numeric inputs, which come first), `categories` (the indices of the
    one-hot inputs that are 1), `target` and `weight`. `category_frequencies` has one entry per one-hot input. The
    L2 term is `penalty` (positive) times half the sum of squared coefficients; the intercept is not penalised.
    """
    ranks = np.argsort(np.argsort(-category_frequencies, kind="stable"))
    coordinates = 1 + np.concatenate([np.arange(n_numeric), n_numeric + ranks])
    layout = _CoordinateLayout(
        coordinates, n_numeric, 1 + n_numeric + min(len(ranks), LEADING_CATEGORIES)
    )
    states = [_NewtonState(layout, input_mask, penalty) for input_mask in input_masks]
    rows = rows.select(
        "numbers", array_compact("categories").alias("categories"), "target", "weight"
    )
    for _ in range(MAX_STEPS):
        if not (active := [state for state in states if not state.converged]):
            return [
                (state.point[coordinates], float(state.point[0])) for state in states
            ]
        totals = _aggregate_totals(
            rows,
            layout,
            _add_loss_terms,
            3 + layout.n_leading,
            [(state.point,) for state in active],
        )
        evaluated = zip(active, totals, strict=True)
        solvers = [
            (state, solver)
            for state, model_totals in evaluated
            if (solver := state.begin_step(model_totals))
        ]
        while unsolved := [
            (state, solver) for state, solver in solvers if not solver.solved
        ]:
            call_args = [(state.point, solver.direction) for state, solver in unsolved]
            products = _aggregate_totals(
                rows, layout, _add_hessian_product, 1, call_args
            )
            for (state, solver), (product,) in zip(unsolved, products, strict=True):
                solver.refine((product + state.penalty * solver.direction) * state.free)
        for state, solver in solvers:
            state.take(solver.value)
    raise RuntimeError(f"The logistic fit did not converge in {MAX_STEPS} steps")
