"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

``potentials[i, label]`` is the exponentiated score of a label at word i, and ``transitions[a, b]`` is that
of label b following label a. Sequences are concatenated, with their sizes given by ``lengths``.
"""

import numpy as np

from wardsight.llm import words as W


def compute_marginals(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each word, conditioned on the full sequence."""
    forward, backward = _forward_backward(potentials, transitions, lengths)
    return _normalize_rows(forward * backward)


def compute_expectations(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals (see :func:`compute_marginals`) and the expected transition counts."""
    forward, backward = _forward_backward(potentials, transitions, lengths)
    non_initial = np.flatnonzero(W.positions_in_segments(lengths))
    prev_forward = forward[non_initial - 1]
    weighted_backward = potentials[non_initial] * backward[non_initial]
    normalizers = (prev_forward @ transitions * weighted_backward).sum(
        axis=1, keepdims=True
    )
    return _normalize_rows(forward * backward), transitions * (
        prev_forward.T @ (weighted_backward / normalizers)
    )


def _forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute scaled forward and backward messages.

    Words are packed in time-major order, longest sequence first. The sequences still active at a time
    step then form one contiguous slice, and their predecessors are a prefix of the previous slice.
    """
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    sorted_starts = W.offsets_from_counts(lengths)[np.argsort(-lengths, kind="stable")]
    packed_order = sorted_starts[W.positions_in_segments(batch_sizes)] + W.owners(
        batch_sizes
    )
    offsets = W.offsets_from_counts(batch_sizes).tolist()
    step_bounds = zip(offsets[:-2], offsets[1:-1], offsets[2:], strict=True)
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in step_bounds
    ]

    emissions = potentials.take(packed_order, axis=0)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    ones = np.ones((len(transitions), 1), potentials.dtype)
    transitions_t = transitions.T.copy()
    for previous, current in steps:
        message = forward[previous].dot(transitions) * emissions[current]
        np.divide(message, message.dot(ones), out=forward[current])
    for previous, current in reversed(steps):
        message = (emissions[current] * backward[current]).dot(transitions_t)
        np.divide(message, message.dot(ones), out=backward[previous])

    inverse_order = np.empty_like(packed_order)
    inverse_order[packed_order] = np.arange(len(packed_order))
    return forward.take(inverse_order, axis=0), backward.take(inverse_order, axis=0)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.dot(np.ones((matrix.shape[1], 1), matrix.dtype))
