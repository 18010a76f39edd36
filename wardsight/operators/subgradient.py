"""Subgradient descent with the fixed step-size schedule that earlier studies used to fit their classifiers.

It does not converge on unscaled features, but it is exactly reproducible.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardsight.operators.arrays import matrix_from_lists
from wardsight.operators.partial_sums import sum_over_batches
from wardsight.operators.svm import MAX_ITERATIONS, PENALTY, LinearModel
from wardsight.sources.scratch import checkpoint

# Stop once the norm of an update falls below this fraction of max(norm of the weights, 1).
CONVERGENCE_TOLERANCE = 0.001

# Histograms with at most this many values (rows times features) are fitted in a single task.
SMALL_HISTOGRAM_VALUES = 300_000


def fit_by_subgradient(
    examples: DataFrame,
    width: int,
    max_steps: int = MAX_ITERATIONS,
    penalty: float = PENALTY,
) -> LinearModel:
    """Fit ``(label, features)`` rows by full-batch descent on the hinge loss, with step size 1 / sqrt(step).

    Identical examples are first aggregated into a histogram. With discrete features such as gender, age
    and severity, it stays small regardless of the number of patients, so all steps run in a single job.
    A larger histogram stays distributed and takes one pass per step.
    """
    histogram = checkpoint(examples.groupBy("label", "features").count())
    if histogram.count() * width > SMALL_HISTOGRAM_VALUES:
        n_partitions = histogram.rdd.getNumPartitions()
        weights, n_steps = _run_subgradient_descent(
            lambda w: sum_over_batches(
                histogram, n_partitions, partial(_sum_hinge_subgradients, w)
            ),
            width,
            max_steps,
            penalty,
        )
        return LinearModel(tuple(weights), n_iterations=n_steps)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if cached_batches := list(batches):
            weights, n_steps = _run_subgradient_descent(
                lambda w: sum(
                    _sum_hinge_subgradients(w, batch) for batch in cached_batches
                ),
                width,
                max_steps,
                penalty,
            )
            yield pa.record_batch({"weights": [weights], "n_steps": [n_steps]})

    fitted = (
        histogram.repartition(1)
        .mapInArrow(fit_partition, "weights array<double>, n_steps bigint")
        .collect()
    )
    weights, n_steps = fitted[0] if fitted else ([0.0] * width, 0)
    return LinearModel(tuple(weights), n_iterations=n_steps)


def _run_subgradient_descent(
    sum_subgradients: Callable[[np.ndarray], np.ndarray],
    width: int,
    max_steps: int,
    penalty: float,
) -> tuple[list[float], int]:
    weights, step = np.zeros(width), 0
    for step in range(1, max_steps + 1):
        sums = sum_subgradients(weights)
        step_size = 1 / math.sqrt(step)
        prev_weights = weights
        weights = prev_weights * (1 - penalty * step_size) + step_size * (
            sums[1:] / sums[0]
        )
        if step > 1 and np.linalg.norm(
            weights - prev_weights
        ) < CONVERGENCE_TOLERANCE * max(np.linalg.norm(weights), 1):
            break
    return weights.tolist(), step


def _sum_hinge_subgradients(weights: np.ndarray, cells: pa.RecordBatch) -> np.ndarray:
    """Return the example count, followed by the sum of ``y * x`` over examples with a margin below 1."""
    signed_features = (
        matrix_from_lists(cells["features"], len(weights))
        * (2 * cells["label"].to_numpy() - 1)[:, None]
    )
    counts = cells["count"].to_numpy()
    return np.append(
        counts.sum(), (counts * (signed_features @ weights < 1)) @ signed_features
    )
