"""A linear support vector machine with one weight per vocabulary term.

Training uses consensus ADMM, in which each block of examples fits weights for its own terms (Boyd et al.,
"Distributed Optimization and Statistical Learning via the Alternating Direction Method of Multipliers",
2011, sections 7.2 and 8.2). The blocks' dual variables give a lower bound on the global objective, and
training continues until the duality gap shows that the consensus is within tolerance of the minimum.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardsight.operators.block_exchange import MergedState, PartialResult
from wardsight.operators.block_sums import BlockSums
from wardsight.operators.note_blocks import Block, Corpus
from wardsight.operators.skew import lookup_join
from wardsight.operators.svm import PENALTY, TOLERANCE
from wardsight.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

# The ADMM penalty parameter, relative to the L2 penalty, and the over-relaxation factor.
# These and the local solver's iteration count affect convergence speed, not the optimum.
_ADMM_RHO = 6.0
_RELAXATION = 1.6
_LOCAL_ITERATIONS = 40


def fit_term_weights(
    training: DataFrame, features: DataFrame, iterations: int, penalty: float = PENALTY
) -> DataFrame:
    """Fit ``(term_id, weight)`` rows that minimise the mean hinge loss plus ``penalty / 2 * |w|^2``.

    ``training`` has ``(hadm_id, label)`` rows and ``features`` has their nonzero features as
    ``(hadm_id, term_id, value)`` rows. Features aren't scaled and there is no intercept. A warning is
    logged if the duality gap isn't below the tolerance within ``iterations``.
    """
    # Each admission is treated as one note in the blocks.
    labelled = lookup_join(features, training.select("hadm_id", "label"), "hadm_id")
    corpus = Corpus.of_entries(
        labelled.selectExpr(
            "hadm_id AS note_id", "term_id", "value * (2 * label - 1) AS count"
        )
    )
    initial_sums = checkpoint(
        corpus.blocks.selectExpr(
            "explode(terms) AS term_id", "array(0D, 0D) AS sums"
        ).distinct()
    )
    step = _ConsensusStep(training.count(), penalty)
    sums, history = BlockSums(corpus, initial_sums, width=2).iterate(
        step.improve, iterations, _has_converged
    )
    if len(history) and not _has_converged(history[-1]):
        message = "The keyword classifier had not converged after %d iterations: its objective is %g, the bound %g."
        logger.warning(message, iterations, *history[-1])
    return sums.select(
        "term_id", _compute_consensus(col("sums")[0], col("n_blocks")).alias("weight")
    )


def score_term_margins(
    examples: DataFrame, features: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add each example's margin as ``score``. Terms without a weight contribute zero."""
    weighted_features = lookup_join(features, weights, "term_id")
    margins = weighted_features.groupBy("hadm_id").agg(
        F.sum(col("value") * col("weight")).alias("score")
    )
    return examples.join(margins, "hadm_id", "left").fillna({"score": 0.0})


@dataclass(frozen=True)
class _ConsensusStep:
    """The per-block ADMM update. For each term it emits a proposed weight and its contribution to the weight
    implied by the dual variables. Its metrics are its contributions to the objective and the lower bound.
    """

    n_examples: int
    penalty: float

    def improve(self, block: Block, merged: MergedState) -> PartialResult:
        """Run one ADMM update: fit the block's examples near the consensus, correcting for the accumulated residual."""
        if not len(merged.state):
            # The first step only counts the blocks that contain each term.
            return PartialResult(
                np.zeros_like(merged.sums),
                np.zeros(len(block.terms) + len(block.notes)),
                (math.inf, 0.0),
            )
        rows, (proposal_sums, dual_weights) = block.rows, merged.sums.T
        proposal, duals = np.split(merged.state, [len(block.terms)])
        consensus = _compute_consensus(proposal_sums, merged.n_blocks)
        losses = np.maximum(
            1 - np.bincount(rows, block.counts * consensus[block.columns]), 0
        )
        objective = (
            losses.sum() / self.n_examples
            + self.penalty / 2 * (consensus**2 / merged.n_blocks).sum()
        )
        lower_bound = (
            duals.sum() / self.n_examples
            - self.penalty / 2 * (dual_weights**2 / merged.n_blocks).sum()
        )

        residual_sum = proposal - consensus
        scale = 1 / (self.penalty * self.n_examples)
        prox_centre = consensus - residual_sum
        prox_step = scale * merged.n_blocks / _ADMM_RHO
        duals = _solve_local_subproblem(block, prox_centre, prox_step, duals)
        support_vector_sum = np.bincount(block.columns, block.counts * duals[rows])
        proposal = (
            residual_sum
            + _RELAXATION * (prox_centre + prox_step * support_vector_sum)
            + (1 - _RELAXATION) * consensus
        )
        return PartialResult(
            np.column_stack([proposal, scale * support_vector_sum]),
            np.append(proposal, duals),
            (objective, lower_bound),
        )


def _solve_local_subproblem(
    block: Block, prox_centre: np.ndarray, prox_step: np.ndarray, duals: np.ndarray
) -> np.ndarray:
    """Run accelerated dual ascent on the summed hinge loss plus ``(w - prox_centre)^2 / (2 * prox_step)``."""
    columns = block.columns.astype(np.intp)
    row_starts = np.cumsum(block.lengths) - block.lengths

    def compute_weight_delta(
        coefficients: np.ndarray, values: np.ndarray = block.counts
    ) -> np.ndarray:
        return prox_step * np.bincount(
            columns, values * np.repeat(coefficients, block.lengths)
        )

    def compute_margins(
        weights: np.ndarray, values: np.ndarray = block.counts
    ) -> np.ndarray:
        return np.add.reduceat(values * weights[columns], row_starts)

    # Weighted row sums of the kernel bound its curvature, which gives every example a safe step size.
    abs_values = np.abs(block.counts)
    scale = compute_margins(prox_step, block.counts**2) ** -0.5
    step_size = scale / compute_margins(
        compute_weight_delta(scale, abs_values), abs_values
    )
    lookahead = duals
    for iteration in range(_LOCAL_ITERATIONS):
        previous = duals
        duals = np.clip(
            lookahead
            + step_size
            * (1 - compute_margins(prox_centre + compute_weight_delta(lookahead))),
            0,
            1,
        )
        lookahead = duals + iteration / (iteration + 3) * (duals - previous)
    return duals


def _has_converged(figures: np.ndarray) -> bool:
    objective, lower_bound = figures
    return objective - lower_bound < TOLERANCE


def _compute_consensus[Values](proposal_sums: Values, n_blocks: Values) -> Values:
    """Return the mean of the blocks' proposed weights, shrunk by the L2 penalty."""
    return proposal_sums / n_blocks * (_ADMM_RHO / (_ADMM_RHO + 1))
