"""Linear support vector machines on a few dozen dense features.

The objective is the mean hinge loss plus ``penalty / 2 * |w|^2``. Topic features are unscaled and
strongly correlated, so gradient methods need hundreds of passes over the examples. Newton's method on
a hinge loss with decreasing smoothing needs about ten, and several classifiers can share each pass.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    lit,
    posexplode,
    stddev_samp,
)

from wardsight.functions.vectors import dot, slice_vector
from wardsight.operators.arrays import matrix_from_lists
from wardsight.operators.partial_sums import sum_over_batches
from wardsight.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

PENALTY = 0.01
MAX_ITERATIONS = 100

# Fitting stops when the objective is estimated to be this close to its minimum.
TOLERANCE = 2e-4

# Line search grid: every pass tries these multiples of the Newton step at the current and a reduced smoothing width.
_STEP_SIZES = np.array([2.0, 1.0, 0.5, 0.25, 0.0625])
_SMOOTHING_FACTORS = np.array([1.0, 0.2])


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier over the features from index ``start`` onwards. A higher margin means a higher risk."""

    weights: tuple[float, ...]
    intercept: float = 0.0
    start: int = 0
    n_iterations: int = 0

    def margin(self, features: str = "features") -> Column:
        """Return the raw score, without applying a threshold."""
        return dot(features, self.weights, self.start) + self.intercept


@dataclass(frozen=True)
class SvmTask:
    """Training configuration for one classifier.

    positions: the indices of the ``features`` column to use.
    rows: the filter that selects the training examples, or None for all examples.
    standardise: penalise the weights of standardised features, and fit an unpenalised intercept.
    balance_classes: weight both classes equally in the loss, regardless of their size.
    """

    positions: range
    rows: Column | None = None
    penalty: float = PENALTY
    standardise: bool = False
    balance_classes: bool = False

    def uses_row(self) -> Column:
        """Return a predicate that is true for the task's training examples."""
        return lit(True) if self.rows is None else coalesce(self.rows, lit(False))


@dataclass(frozen=True)
class FeatureStatistics:
    """Per-feature means and sample standard deviations, and the death rate, of a set of examples."""

    means: list[float | None]
    deviations: list[float | None]
    death_rate: float


def fit_svm(
    examples: DataFrame, task: SvmTask, max_iterations: int = MAX_ITERATIONS
) -> LinearModel:
    """Fit one classifier to ``(label, features)`` rows."""
    return fit_svms(examples, [task], max_iterations)[0]


def fit_svms(
    examples: DataFrame, tasks: Sequence[SvmTask], max_iterations: int = MAX_ITERATIONS
) -> list[LinearModel]:
    """Fit several classifiers to ``(label, features)`` rows, sharing each pass over the data.

    Identical examples are first aggregated into counts, so with discrete features the cost of a pass
    does not grow with the number of patients. A task without examples gets all-zero weights.
    """
    flagged = examples.select(
        "label",
        "features",
        array(*[task.uses_row() for task in tasks]).alias("used_by"),
    )
    training = checkpoint(
        flagged.filter(array_contains("used_by", True))
        .groupBy(*flagged.columns)
        .count()
    )
    n_partitions = training.rdd.getNumPartitions()
    solvers = [
        _NewtonSolver(_Loss.of(examples, task_index, task), task.penalty)
        for task_index, task in enumerate(tasks)
    ]
    for _ in range(max_iterations):
        if not (active_solvers := [solver for solver in solvers if not solver.is_done]):
            break
        trials = [(solver.loss, *solver.trials()) for solver in active_solvers]
        sums = sum_over_batches(
            training, n_partitions, partial(_evaluate_candidates, trials)
        )
        if sums is None:
            break
        end_offsets = np.cumsum([solver.loss.summary_size for solver in active_solvers])
        for solver, summary in zip(
            active_solvers, np.split(sums, end_offsets[:-1]), strict=True
        ):
            solver.advance(summary)
    else:
        if not all(solver.is_done for solver in solvers):
            logger.warning(
                "A classifier had not converged after %d iterations.", max_iterations
            )
    return [solver.loss.model(solver.point, solver.n_iterations) for solver in solvers]


def compute_feature_statistics(
    examples: DataFrame, positions: range
) -> FeatureStatistics:
    """Summarise the given positions of ``features``. Means and deviations are None if there are too few rows."""
    values = examples.select(
        "label", posexplode(slice_vector("features", positions)).alias("index", "value")
    )
    summary = values.groupBy("index").agg(
        avg("value"), stddev_samp("value"), avg("label")
    )
    rows = sorted(summary.collect()) or [
        (index, None, None, 0.0) for index in positions
    ]
    _, means, stddevs, death_rates = map(list, zip(*rows, strict=True))
    return FeatureStatistics(means, stddevs, death_rates[0])


class _WeightedExamples(NamedTuple):
    """Distinct examples with their occurrence counts."""

    features: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Loss:
    """One task's smoothed hinge loss, with the state that executors need to evaluate it."""

    number: int
    positions: range
    shift: np.ndarray | None
    scale: np.ndarray | None
    class_weights: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, task_index: int, task: SvmTask) -> "_Loss":
        shift = None
        scale = None
        class_weights = np.ones(2)
        if task.standardise or task.balance_classes:
            statistics = compute_feature_statistics(
                examples.filter(task.uses_row()), task.positions
            )
            if task.standardise:
                shift = np.array([mean or 0.0 for mean in statistics.means])
                scale = np.array(
                    [1 / stddev if stddev else 0.0 for stddev in statistics.deviations]
                )
            if task.balance_classes and 0 < statistics.death_rate < 1:
                class_weights = 0.5 / np.array(
                    [1 - statistics.death_rate, statistics.death_rate]
                )
        return cls(task_index, task.positions, shift, scale, class_weights)

    @property
    def n_parameters(self) -> int:
        return len(self.positions) + (self.shift is not None)

    @property
    def summary_size(self) -> int:
        return 1 + len(_STEP_SIZES) * len(_SMOOTHING_FACTORS) * (
            2 + self.n_parameters + self.n_parameters**2
        )

    def evaluate(
        self, examples: _WeightedExamples, points: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        """Return the total sample weight, then the loss, gap, gradient and Hessian per point and smoothing width.

        For a slack ``z = 1 - margin``, the smoothed hinge is ``(z + sqrt(z^2 + width^2)) / 2``. Its slopes
        are dual variables of the unsmoothed problem, and ``gap`` is their contribution to the duality gap.
        """
        features = examples.features[:, self.positions.start : self.positions.stop]
        if self.shift is not None:
            features = np.column_stack(
                [(features - self.shift) * self.scale, np.ones(len(features))]
            )
        signed_features = features * (2.0 * examples.labels - 1)[:, None]
        sample_weights = self.class_weights[examples.labels] * examples.counts
        parts = [[sample_weights.sum()]]
        for slack in 1 - points @ signed_features.T:
            for width in widths:
                root = np.sqrt(slack**2 + width**2)
                slope = (1 + slack / root) / 2
                curvature = (width / root) ** 2 / (2 * root)
                loss = (slack + root) / 2
                gap = np.maximum(slack, 0) - slope * slack
                hessian = (
                    signed_features.T * (sample_weights * curvature)
                ) @ signed_features
                parts += [
                    [sample_weights @ loss, sample_weights @ gap],
                    -(sample_weights * slope) @ signed_features,
                    hessian.ravel(),
                ]
        return np.concatenate(parts)

    def model(self, point: np.ndarray, n_iterations: int) -> LinearModel:
        """Convert a parameter vector to a classifier on raw features, undoing any standardisation."""
        weights, intercept = point, 0.0
        if self.shift is not None:
            weights = point[:-1] * self.scale
            intercept = float(point[-1] - weights @ self.shift)
        return LinearModel(
            tuple(weights.tolist()), intercept, self.positions.start, n_iterations
        )


class _NewtonSolver:
    """Newton solver that holds one task's optimisation state between passes."""

    def __init__(self, loss: _Loss, penalty: float):
        self.loss = loss
        self.penalties = np.where(
            np.arange(loss.n_parameters) < len(loss.positions), penalty, 0.0
        )
        self.point = np.zeros(loss.n_parameters)
        self.direction = np.zeros(loss.n_parameters)
        self.width, self.objective = 1.0, np.inf
        self.n_iterations, self.is_done = 0, False

    def trials(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate points and smoothing widths to evaluate in the next pass."""
        return (
            self.point + _STEP_SIZES[:, None] * self.direction,
            self.width * _SMOOTHING_FACTORS,
        )

    def advance(self, summary: np.ndarray) -> None:
        """Move to the best candidate point, and reduce the smoothing once the expected improvement is small."""
        self.n_iterations += 1
        if summary[0] == 0:
            self.is_done = True
            return
        if not np.isfinite(summary).all():
            raise ValueError("Features must be finite numbers.")
        points, widths = self.trials()
        results = summary[1:].reshape(len(points), len(widths), -1) / summary[0]
        objectives = results[:, :, 0] + (points**2 @ self.penalties)[:, None] / 2
        best_index = objectives[:, 0].argmin()
        if objectives[best_index, 0] > self.objective:
            self.direction = self.direction * _STEP_SIZES.min() ** 2
            return
        self.point = points[best_index]
        for width_index, self.width in enumerate(widths):
            self.objective, gap = (
                objectives[best_index, width_index],
                results[best_index, width_index, 1],
            )
            self.direction, expected_gain = self._newton_step(
                results[best_index, width_index, 2:]
            )
            self.is_done = min(gap + expected_gain, self.objective) < TOLERANCE
            if self.is_done or expected_gain > gap / 2:
                break

    def _newton_step(self, derivatives: np.ndarray) -> tuple[np.ndarray, float]:
        n_parameters = self.loss.n_parameters
        gradient = derivatives[:n_parameters] + self.penalties * self.point
        hessian = derivatives[n_parameters:].reshape(
            n_parameters, n_parameters
        ) + np.diag(self.penalties)

        # Features differ by many orders of magnitude, so precondition the Hessian to a unit diagonal.
        preconditioner = 1 / np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
        scaled_hessian = hessian * preconditioner * preconditioner[
            :, None
        ] + 1e-12 * np.eye(n_parameters)
        step = -preconditioner * np.linalg.solve(
            scaled_hessian, preconditioner * gradient
        )
        return step, float(-gradient @ step)


def _evaluate_candidates(
    trials: list[tuple[_Loss, np.ndarray, np.ndarray]], batch: pa.RecordBatch
) -> np.ndarray:
    features = matrix_from_lists(batch["features"], len(batch["features"][0]))
    task_masks = matrix_from_lists(batch["used_by"], len(batch["used_by"][0]))
    all_examples = _WeightedExamples(
        features, batch["label"].to_numpy(), batch["count"].to_numpy()
    )
    summaries = []
    for loss, points, widths in trials:
        task_examples = _WeightedExamples(
            *[column[task_masks[:, loss.number]] for column in all_examples]
        )
        summaries.append(loss.evaluate(task_examples, points, widths))
    return np.concatenate(summaries)
