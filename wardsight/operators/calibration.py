"""Calibrate classifier margins to mortality probabilities with logistic regression."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, stddev_pop, when

from wardsight.operators.partial_sums import sum_over_batches
from wardsight.operators.sampling import class_counts
from wardsight.sources.scratch import checkpoint

_MAX_ITERATIONS = 200
_STEP_TOLERANCE = 1e-7


def calibrate(scored: DataFrame) -> DataFrame:
    """Return the example count, death count and maximum-likelihood logistic ``probability`` per distinct score.

    The probability is null if the likelihood has no unique finite maximum: with a single class, a
    single score, or classes that are separable by a threshold.
    """
    counts = checkpoint(
        class_counts(scored, "score").withColumn(
            "n_examples", col("n_dead") + col("n_alive")
        )
    )
    dead_score, alive_score = (
        when(col(name) > 0, col("score")) for name in ("n_dead", "n_alive")
    )
    classes_overlap = (F.min(dead_score) < F.max(alive_score)) & (
        F.min(alive_score) < F.max(dead_score)
    )
    has_maximum, mean, stddev = counts.agg(
        classes_overlap, avg("score"), stddev_pop("score")
    ).first()
    probability = lit(None).cast("double")
    if has_maximum:
        z_score = (col("score") - mean) / stddev
        intercept, slope = _fit_logistic_regression(
            counts.select(z_score.alias("score"), "n_dead", "n_alive")
        )
        probability = 1 / (1 + exp(-(intercept + slope * z_score)))
    return counts.select(
        "score", "n_examples", "n_dead", probability.alias("probability")
    )


def _fit_logistic_regression(counts: DataFrame) -> list[float]:
    """Fit the intercept and slope by Newton's method, one pass per step. Halve any step that lowers the likelihood."""
    n_partitions = counts.rdd.getNumPartitions()
    coefficients = np.zeros(2)
    step = np.zeros(2)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        sums = sum_over_batches(
            counts, n_partitions, partial(_log_loss, coefficients + step)
        )
        if sums[0] > best_loss * (1 + 1e-12):
            step = step / 2
            continue
        coefficients = coefficients + step
        best_loss = sums[0]
        step = -np.linalg.lstsq(sums[3:].reshape(2, 2), sums[1:3], rcond=None)[0]
        if np.abs(step).max() < _STEP_TOLERANCE:
            break
    return (coefficients + step).tolist()


def _log_loss(line: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the negative log-likelihood, gradient and flattened Hessian at ``line``, an (intercept, slope) pair."""
    score, n_dead, n_alive = (
        batch[name].to_numpy() for name in ("score", "n_dead", "n_alive")
    )
    design_matrix = np.column_stack([np.ones(len(score)), score])
    loss_if_dead = np.logaddexp(0, -design_matrix @ line)
    loss_if_alive = np.logaddexp(0, design_matrix @ line)
    p_dead = np.exp(-loss_if_dead)
    p_alive = np.exp(-loss_if_alive)
    gradient = (n_alive * p_dead - n_dead * p_alive) @ design_matrix
    hessian = (
        design_matrix.T * ((n_dead + n_alive) * p_dead * p_alive)
    ) @ design_matrix
    return np.concatenate(
        [[n_dead @ loss_if_dead + n_alive @ loss_if_alive], gradient, hessian.ravel()]
    )
