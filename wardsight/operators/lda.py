"""Latent Dirichlet allocation (LDA) fitted by expectation maximisation (EM) over blocks of notes.

Each iteration allocates every token across the topics in proportion to its term's probability in a topic
and that topic's share of its note. The allocations, summed per term over the whole corpus and per
note, are the next iteration's counts (Asuncion et al., "On Smoothing and Inference for Topic Models",
2009). The model depends on the notes and the seed, not on blocks, partitions or cores.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    lit,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

from wardsight.functions.draws import uniform_from_text
from wardsight.functions.text import tokenize_for_counting
from wardsight.functions.vectors import sum_elements
from wardsight.operators.block_exchange import MergedState, PartialResult
from wardsight.operators.block_sums import BlockSums
from wardsight.operators.frames import select_with_copies
from wardsight.operators.note_blocks import Block, Corpus
from wardsight.operators.sampling import SEED
from wardsight.operators.skew import spread
from wardsight.operators.token_spreading import TokenTopicAllocator
from wardsight.operators.topic_model import N_TOPICS, TopicModel
from wardsight.operators.vocabulary import assign_term_ids
from wardsight.session import run_concurrently
from wardsight.sources.scratch import checkpoint, materialise

ITERATIONS = 50

# Pseudo-counts for Dirichlet priors with concentration 1.1 (topic-term) and 50 / k + 1 (document-topic, k topics).
TOPIC_TERM_PRIOR = 0.1
DOC_TOPIC_PRIOR = 50.0


class TopicFit(NamedTuple):
    """A fitted model with the log-likelihood and log-posterior after each iteration. The log-posterior
    includes the priors and never decreases. Both are summed over the models that were fitted together.
    """

    model: TopicModel
    log_likelihoods: list[float]
    log_posteriors: list[float]


def fit_topics(
    notes: DataFrame,
    vocabulary: DataFrame,
    sizes: Sequence[int] = (N_TOPICS,),
    iterations: int = ITERATIONS,
    seed: int = SEED,
    lowercase: bool = False,
) -> TopicFit:
    """Fit one model per topic count in ``sizes`` on the same blocks, each from its own :func:`random_weights`.

    Models are fitted sequentially, so only one model's note and term counts are on disk at a time.
    Every vocabulary term gets a row with its ``corpus_count``, which each model's weights sum to.
    The iteration history is empty if there are no tokens to count.
    """
    if min(iterations, min(sizes, default=0)) < 1:
        raise ValueError("A topic model needs at least one topic and one iteration.")
    terms = assign_term_ids(vocabulary.select("term"))
    corpus = Corpus.of_notes(notes, tokenize_for_counting("text", lowercase), terms)
    n_terms = terms.count()
    weights = terms.withColumn("weights", array().cast("array<double>"))
    metrics = 0
    for model_index, size in enumerate(sizes):
        initial_weights = checkpoint(
            spread(terms).select(
                "term_id", random_weights(size, seed + model_index).alias("sums")
            )
        )
        counts, history = BlockSums(corpus, initial_weights, size).iterate(
            _EmSteps((size,), n_terms).iterate, iterations
        )
        joined = _join_term_counts(weights, counts, "more", size)
        weights = joined.select(
            "term", "term_id", concat("weights", "more").alias("weights")
        )
        metrics = metrics + history
    corpus_count = (
        F.round(sum_elements("weights") / len(sizes))
        .cast("bigint")
        .alias("corpus_count")
    )
    matrix = materialise(weights.select("term", corpus_count, "weights"), "topics")

    n_notes = select_with_copies(notes).agg(F.sum("copies")).first()[0] or 0
    log_likelihoods, log_priors = metrics[1:].T if metrics.any() else np.zeros((2, 0))
    log_posteriors = (
        log_likelihoods + log_priors - n_notes * DOC_TOPIC_PRIOR * np.log(sizes).sum()
    )
    return TopicFit(
        TopicModel(matrix, tuple(sizes), lowercase),
        log_likelihoods.tolist(),
        log_posteriors.tolist(),
    )


def random_weights(n_topics: int, seed: int) -> Column:
    """Return a ``term``'s initial weights: one uniform value per topic, derived from the string 'seed:topic:term'."""
    topics = sequence(lit(0), lit(n_topics - 1))
    return transform(
        topics,
        lambda topic: uniform_from_text(concat_ws(":", lit(seed), topic, "term")),
    )


def refit_topics(
    notes: DataFrame, model: TopicModel, iterations: int = ITERATIONS
) -> TopicModel:
    """Run EM on the notes, warm-starting from ``model`` and keeping its terms and topics."""
    terms, block_sums, em = _prepare_em_inputs(
        notes, model.matrix, model.sizes, tokenize_for_counting("text", model.lowercase)
    )
    counts, _ = block_sums.iterate(em.iterate, iterations)
    weights = _join_term_counts(
        terms.select("term", "term_id"), counts, "weights", block_sums.width
    )
    return replace(model, matrix=weights.drop("term_id"))


def update_topics_online(
    notes: DataFrame, model: TopicModel, retention: float, iterations: int = ITERATIONS
) -> TopicModel:
    """Apply one online update: scale the weights by ``retention`` and add these notes' expected counts."""
    terms, block_sums, em = _prepare_em_inputs(
        notes, model.matrix, model.sizes, tokenize_for_counting("text", model.lowercase)
    )
    counts = block_sums.per_term(partial(em.expected_counts, iterations=iterations))
    weights = zip_with(
        "weights", "seen", lambda weight, count: weight * retention + count
    ).alias("weights")
    return replace(
        model,
        matrix=_join_term_counts(terms, counts, "seen", block_sums.width).select(
            "term", weights
        ),
    )


def infer_mixtures(
    notes: DataFrame,
    model: TopicModel,
    iterations: int = ITERATIONS,
    tokens: Column | None = None,
) -> DataFrame:
    """Add each note's topic ``shares`` under a fixed model. Notes with no in-vocabulary tokens get uniform shares.

    Pass ``tokens`` to infer from those tokens instead of the full text.
    """
    tokens = (
        tokenize_for_counting("text", model.lowercase) if tokens is None else tokens
    )
    _, block_sums, em = _prepare_em_inputs(notes, model.matrix, model.sizes, tokens)
    inferred_shares = block_sums.per_note(partial(em.shares, iterations=iterations))
    uniform_shares = concat(
        *[array_repeat(lit(1 / size), size) for size in model.sizes]
    )
    joined = notes.join(inferred_shares, "note_id", "left")
    return joined.select(
        *notes.columns, coalesce("values", uniform_shares).alias("shares")
    )


def score_document_completion(
    notes: DataFrame, model: TopicModel, observed: Column, held_out: Column
) -> DataFrame:
    """Score each note's in-vocabulary ``held_out`` tokens using shares inferred from its ``observed`` tokens.

    ``values`` holds the note's log-likelihood under each model, followed by its token count. Duplicate
    rows are summed into one. Tokens are scored in blocks to avoid shuffling a vector with every token.
    """
    keyed_notes = notes.select(
        "note_id", "text", xxhash64("note_id", "text").alias("key")
    )
    shares = infer_mixtures(keyed_notes, model, tokens=observed).selectExpr(
        "key AS note_id", "shares AS values"
    )
    _, block_sums, em = _prepare_em_inputs(
        keyed_notes.selectExpr("key AS note_id", "text"),
        model.matrix,
        model.sizes,
        held_out,
    )
    return block_sums.per_note(em.fits, shares)


@dataclass(frozen=True)
class _EmSteps:
    """Per-block EM steps for models with the topic counts in ``sizes`` and a vocabulary of ``n_terms``."""

    sizes: tuple[int, ...]
    n_terms: int

    def iterate(self, block: Block, merged: MergedState) -> PartialResult:
        """Return the block's next term and note counts, and its part of the current log-likelihood and log-prior.

        Each note's log-prior is relative to that of a note with no tokens, since such notes are in no block.
        """
        allocator = TokenTopicAllocator(block)
        likelihoods = self._likelihoods(merged)
        shape = len(block.notes), sum(self.sizes)
        previous_counts = (
            merged.state.reshape(shape) if len(merged.state) else np.zeros(shape)
        )
        results = []
        log_prior = self._log_prior_of_terms(merged)
        for topics, size in self._models():
            shares = previous_counts[:, topics] + DOC_TOPIC_PRIOR / size
            shares /= (shares @ np.ones(size))[:, None]
            log_prior += DOC_TOPIC_PRIOR * (
                (block.copies @ np.log(shares)).mean()
                + block.copies.sum() * np.log(size)
            )
            results.append(allocator.spread(likelihoods[:, topics], shares))
        term_counts, note_counts, log_likelihoods = zip(*results, strict=True)
        return PartialResult(
            _hstack_matrices(term_counts),
            _hstack_matrices(note_counts),
            (sum(log_likelihoods), log_prior),
        )

    def shares(self, block: Block, merged: MergedState, iterations: int) -> np.ndarray:
        """Infer each note's topic shares with the topics held fixed."""
        allocator = TokenTopicAllocator(block)
        likelihoods = self._likelihoods(merged)
        models = self._models()
        return np.hstack(
            [
                allocator.settle(likelihoods[:, topics], DOC_TOPIC_PRIOR, iterations)
                for topics, _ in models
            ]
        )

    def fits(self, block: Block, merged: MergedState) -> np.ndarray:
        """Return each note's log-likelihood per model and its token count, reading its shares from the state."""
        allocator = TokenTopicAllocator(block)
        likelihoods = self._likelihoods(merged)
        shares = merged.state.reshape(len(block.notes), -1)
        log_likelihoods = [
            allocator.log_likelihoods(likelihoods[:, topics], shares[:, topics])
            for topics, _ in self._models()
        ]
        return (
            np.column_stack([*log_likelihoods, np.bincount(block.rows, block.counts)])
            * block.copies[:, None]
        )

    def expected_counts(
        self, block: Block, merged: MergedState, iterations: int
    ) -> PartialResult:
        """Return the block's expected term counts after inferring its notes' shares with the topics held fixed."""
        allocator = TokenTopicAllocator(block)
        likelihoods = self._likelihoods(merged)
        shares = self.shares(block, merged, iterations)
        counts = [
            allocator.spread(likelihoods[:, topics], shares[:, topics])[0]
            for topics, _ in self._models()
        ]
        return PartialResult(np.hstack(counts))

    def _models(self) -> list[tuple[slice, int]]:
        bounds = itertools.pairwise(itertools.accumulate(self.sizes, initial=0))
        return [(slice(start, stop), stop - start) for start, stop in bounds]

    def _likelihoods(self, merged: MergedState) -> np.ndarray:
        return (merged.sums + TOPIC_TERM_PRIOR) / (
            merged.totals + TOPIC_TERM_PRIOR * self.n_terms
        )

    def _log_prior_of_terms(self, merged: MergedState) -> float:
        """Return the block's contribution to the topic-term log-prior. Each term's contribution is split across
        its blocks, and the baseline (the log-prior with all term counts zero) is apportioned to terms by count.
        """
        baseline = (
            self.n_terms
            * np.log(
                TOPIC_TERM_PRIOR / (merged.totals + TOPIC_TERM_PRIOR * self.n_terms)
            ).sum()
        )
        term_fractions = merged.sums.sum(axis=1) / (merged.totals.sum() or 1)
        per_term = (
            np.log1p(merged.sums / TOPIC_TERM_PRIOR).sum(axis=1)
            + term_fractions * baseline
        )
        return TOPIC_TERM_PRIOR * (per_term / merged.n_blocks).sum()


def _hstack_matrices(matrices: Sequence[np.ndarray]) -> np.ndarray:
    return matrices[0] if len(matrices) == 1 else np.hstack(matrices)


def _prepare_em_inputs(
    notes: DataFrame,
    terms: DataFrame,
    sizes: Sequence[int],
    tokens: Column,
    initial_weights: Column | str = "weights",
) -> tuple[DataFrame, BlockSums, _EmSteps]:
    indexed_terms = assign_term_ids(terms)
    corpus, weights, n_terms = run_concurrently(
        notes.sparkSession,
        lambda: Corpus.of_notes(notes, tokens, indexed_terms),
        lambda: checkpoint(
            spread(indexed_terms)
            .select("term_id", initial_weights)
            .toDF("term_id", "sums")
        ),
        lambda: indexed_terms.count(),
    )
    return (
        indexed_terms,
        BlockSums(corpus, weights, sum(sizes)),
        _EmSteps(tuple(sizes), n_terms),
    )


def _join_term_counts(
    terms: DataFrame, counts: DataFrame, output_col: str, width: int
) -> DataFrame:
    """Left-join each term's ``sums`` as ``output_col``, filling with zeros for terms that occur in no note."""
    joined = terms.join(counts.select("term_id", "sums"), "term_id", "left")
    return joined.withColumn(
        output_col, coalesce("sums", array_repeat(lit(0.0), width))
    ).drop("sums")
