"""Brute-force reference implementations of the numerical routines, for small inputs only."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np


def brute_force_auroc(scores: Iterable[float], labels: Iterable[int]) -> float | None:
    """Compute AUROC by comparing every positive (death) with every negative (survivor)."""
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def count_matrix(texts: Sequence[str | None], terms: Sequence[str]) -> np.ndarray:
    """Build the document-term count matrix."""
    token_counts = [Counter(re.findall("[a-zA-Z]+", text or "")) for text in texts]
    return np.array(
        [[note_counts.get(term, 0) for term in terms] for note_counts in token_counts],
        dtype=float,
    )


def allocate_tokens_to_topics(
    counts: np.ndarray, term_probs: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Return the expected token count for each note, term and topic."""
    joint_probs = term_probs[None, :, :] * mixtures[:, None, :]
    return counts[:, :, None] * joint_probs / joint_probs.sum(axis=2, keepdims=True)


def term_probabilities(weights: np.ndarray) -> np.ndarray:
    """Return the smoothed probability of each term in each topic."""
    return (weights + 0.1) / (weights.sum(axis=0) + 0.1 * len(weights))


def random_initial_weights(
    terms: Sequence[str], n_topics: int, seed: int
) -> np.ndarray:
    """Return the initial term weights for a fit with the given seed."""
    hash_keys = [
        [f"{seed}:{topic}:{term}" for topic in range(n_topics)] for term in terms
    ]
    return (
        np.array(
            [
                [int(hashlib.md5(key.encode()).hexdigest()[:8], 16) for key in row]
                for row in hash_keys
            ]
        )
        / 2**32
    )


def iterate_em(
    counts: np.ndarray, weights: np.ndarray, iterations: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the term weights and per-note topic mixtures after each expectation-maximisation (EM) iteration."""
    n_topics = weights.shape[1]
    mixtures = np.full((len(counts), n_topics), 1 / n_topics)
    for _ in range(iterations):
        term_probs = term_probabilities(weights)
        ratios = counts / (mixtures @ term_probs.T)
        weights = term_probs * (ratios.T @ mixtures)
        topic_counts = mixtures * (ratios @ term_probs)
        mixtures = (topic_counts + 50 / n_topics) / (
            topic_counts.sum(axis=1, keepdims=True) + 50
        )
        yield weights, mixtures


def fit_em_weights(
    counts: np.ndarray, weights: np.ndarray, iterations: int
) -> np.ndarray:
    """Run EM from the given initial weights and return the final term weights."""
    return list(iterate_em(counts, weights, iterations))[-1][0]


def infer_topic_mixtures(
    counts: np.ndarray, weights: np.ndarray, iterations: int = 50
) -> np.ndarray:
    """Infer each note's topic mixture with the term weights held fixed."""
    n_topics = weights.shape[1]
    mixtures = np.full((len(counts), n_topics), 1 / n_topics)
    for _ in range(iterations):
        topic_counts = mixtures * (
            counts
            / (mixtures @ term_probabilities(weights).T)
            @ term_probabilities(weights)
        )
        mixtures = (topic_counts + 50 / n_topics) / (
            counts.sum(axis=1, keepdims=True) + 50
        )
    return mixtures


def log_likelihood(counts: np.ndarray, weights: np.ndarray) -> float:
    """Return the log-likelihood of the notes, using topic mixtures inferred from the weights."""
    return float(
        (
            counts
            * np.log(
                infer_topic_mixtures(counts, weights) @ term_probabilities(weights).T
            )
        ).sum()
    )


def svm_objective(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> float:
    """Return the mean hinge loss plus the L2 penalty."""
    margins = (2 * labels - 1) * (features @ weights)
    return float(np.maximum(0, 1 - margins).mean() + penalty / 2 * weights @ weights)


def minimum_svm_objective(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float | np.ndarray,
    sample_weights: np.ndarray | None = None,
) -> float:
    """Approximate the minimum objective by iteratively reweighted least squares, which lowers it at every step."""
    signed_features = features * (2 * labels - 1)[:, None]
    sample_weights = (
        np.full(len(labels), 1 / len(labels))
        if sample_weights is None
        else sample_weights
    )
    penalties = np.broadcast_to(penalty, signed_features.shape[1:])
    abs_residuals = np.ones(len(labels))
    for _ in range(2000):
        row_scales = np.sqrt(sample_weights / (2 * abs_residuals))
        design = np.vstack(
            [signed_features * row_scales[:, None], np.diag(np.sqrt(penalties))]
        )
        weights = np.linalg.lstsq(
            design,
            np.append(row_scales * (1 + abs_residuals), 0 * penalties),
            rcond=None,
        )[0]
        abs_residuals = np.maximum(np.abs(1 - signed_features @ weights), 1e-8)
    return float(
        sample_weights @ np.maximum(0, 1 - signed_features @ weights)
        + penalties @ weights**2 / 2
    )


def svm_optimality_gap(
    features: np.ndarray, labels: np.ndarray, weights: Iterable[float], penalty: float
) -> float:
    """Return the objective at the given weights minus the minimum objective."""
    return svm_objective(
        features, labels, np.array(weights), penalty
    ) - minimum_svm_objective(features, labels, penalty)
