"""A small neural network that predicts a masked word from its surrounding context window."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from wardsight.llm import words as W
from wardsight.llm.word_tree import WordTree

_TOKEN_CHUNK_SIZE = 4096
_MIN_BATCH_SIZE = 256

# Optimizer chunk size, small enough to keep the weights, gradients and moments in CPU cache during an update.
_WEIGHTS_AT_ONCE = 2**16
_CACHE_LINE_BYTES = 64


class TokenStream(NamedTuple):
    """Concatenated, padded texts, with the word ID, block ID and context embedding indices at each position."""

    words: np.ndarray
    blocks: np.ndarray
    inputs: np.ndarray


class TreePaths(NamedTuple):
    """Tree paths for a batch of words: node embedding rows, branch signs and prior log-odds of branch 1.

    ``steps`` holds one slice per step from leaf to root, each covering a prefix of the batch.
    """

    steps: list[slice]
    rows: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are passed separately as a single flat vector.

    Each of the ``reach`` context positions on either side has its own embedding table, whose last row is for
    padding. The summed embeddings pass through a ReLU, then feed a softmax over the classes and adjust the
    log-odds at each internal node between the class and the word. The first ``n_own`` words and nodes have
    dedicated embeddings. The rest are hashed by ID into about ``n_hashed_words`` and ``n_hashed_forks`` buckets.
    """

    tree: WordTree
    reach: int
    n_hidden: int
    n_own: int
    n_hashed_words: int
    n_hashed_forks: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights that initially predict the unigram distribution."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.05, sum(map(math.prod, self._shapes())))
            .astype(np.float32)
        )
        _, hidden_bias, _, class_bias, node_embeddings = self._parts(weights)
        class_priors = self.tree.class_counts / self.tree.class_counts.sum()
        hidden_bias[:], class_bias[:, 0], node_embeddings[:] = (
            0.2,
            np.log(class_priors),
            0,
        )
        return weights

    def pad(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[TokenStream, np.ndarray]:
        """Pad each text's word IDs, and return the stream and the positions of the original tokens in it."""
        positions = np.arange(len(tokens)) + self.reach * (W.owners(lengths) + 1)
        size = len(tokens) + self.reach * (len(lengths) + 1)
        limits = self.tree.n_words, len(self.tree.classes), self._hashed_bounds[-1]
        words, blocks, inputs = (
            np.zeros(size, np.min_scalar_type(-1 - limit)) for limit in limits
        )
        inputs[:] = self._hashed_bounds[-1]
        token_blocks = self.tree.blocks(tokens)
        classes = self.tree.classes.take(token_blocks)
        buckets = self._hashed_bounds.take(classes) + tokens % np.diff(
            self._hashed_bounds
        ).take(classes)
        words[positions], blocks[positions] = tokens, token_blocks
        inputs[positions] = np.where(tokens < self.n_own, tokens, buckets)
        context = [
            np.roll(inputs, -offset)
            for offset in range(-self.reach, self.reach + 1)
            if offset
        ]
        return TokenStream(words, blocks, np.column_stack(context)), positions

    def log_probabilities(
        self, weights: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token given its context."""
        stream, positions = self.pad(tokens, lengths)
        params = [_cache_aligned_copy(part, 1)[0] for part in self._parts(weights)]
        results = np.empty(len(stream.words))

        # Group by block for cache locality: words in the same block share internal nodes.
        blocks = stream.blocks.take(positions)
        sorted_positions = positions.take(
            np.lexsort((blocks, -self.tree.depths.take(blocks)))
        )
        for start in range(0, len(tokens), _TOKEN_CHUNK_SIZE):
            masked = sorted_positions[start : start + _TOKEN_CHUNK_SIZE]
            blocks = stream.blocks.take(masked).astype(np.intp)
            _, hidden, logits = self._forward(params, stream, masked)
            log_probs = logits[self.tree.classes.take(blocks), np.arange(len(masked))]
            log_probs = (
                log_probs - np.log(np.exp(logits, out=logits).sum(axis=0))
            ).astype(float)
            steps, rows, signs, margins = self._turns(
                stream.words.take(masked), blocks, weights.dtype
            )
            for step in steps:
                margins[step] += _rowwise_dot(
                    params[4].take(rows[step], axis=0), hidden
                )
            margins *= signs
            branch_log_probs = (
                np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
            ).astype(float)
            for step in steps:
                log_probs[: step.stop - step.start] += branch_log_probs[step]
            results[masked] = log_probs
        return results[positions]

    def gradient(
        self, weights: np.ndarray, stream: TokenStream, masked: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood over the masked positions."""
        grads = np.zeros_like(weights)
        self._add_gradients(self._parts(weights), self._parts(grads), stream, masked)
        return grads / len(masked)

    def trained(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
        n_steps: int,
        rate: float,
        seed: int,
    ) -> np.ndarray:
        """Run ``n_steps`` of Adam, masking every token at least once, and return the updated weights."""
        stream, positions = self.pad(tokens, lengths)
        shuffled = np.resize(
            np.random.default_rng(seed).permutation(positions),
            max(len(positions), n_steps * _MIN_BATCH_SIZE),
        )
        states = [_cache_aligned_copy(part, 4) for part in self._parts(weights)]
        params, grads, *_ = zip(*states, strict=True)
        chunks = [
            tuple(state.reshape(4, -1)[:, start : start + _WEIGHTS_AT_ONCE])
            for state in states
            for start in range(0, state[0].size, _WEIGHTS_AT_ONCE)
        ]
        for step, masked in enumerate(np.array_split(shuffled, n_steps), start=1):
            self._add_gradients(params, grads, stream, masked)
            step_size = (
                rate
                * (1 - (step - 1) / n_steps)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for chunk in reversed(chunks):
                _adam_step(*chunk, len(masked), step_size)
        return np.concatenate(params, axis=None)

    def _add_gradients(
        self,
        params: Sequence[np.ndarray],
        sums: Sequence[np.ndarray],
        stream: TokenStream,
        masked: np.ndarray,
    ) -> None:
        """Backpropagate each masked token's negative log-likelihood and accumulate the gradients in ``sums``."""
        blocks = stream.blocks.take(masked).astype(np.intp)
        deepest_first = np.argsort(-self.tree.depths.take(blocks), kind="stable")
        masked = masked.take(deepest_first)
        blocks = blocks.take(deepest_first)
        inputs, hidden, logits = self._forward(params, stream, masked)
        logit_grad = np.exp(logits, out=logits)
        logit_grad /= logit_grad.sum(axis=0)
        logit_grad[self.tree.classes.take(blocks), np.arange(len(masked))] -= 1
        (
            embedding_grad,
            hidden_bias_grad,
            class_weight_grad,
            class_bias_grad,
            node_grad,
        ) = sums
        class_weight_grad += logit_grad @ hidden
        class_bias_grad += logit_grad.sum(axis=1, keepdims=True)
        hidden_grad = logit_grad.T @ params[2]
        steps, rows, signs, log_odds = self._turns(
            stream.words.take(masked), blocks, hidden.dtype
        )
        for step in steps:
            vectors = params[4].take(rows[step], axis=0)
            half_signs = signs[step] * 0.5
            deltas = half_signs * (
                np.tanh(half_signs * (_rowwise_dot(vectors, hidden) + log_odds[step]))
                - 1
            )
            deltas = deltas.repeat(self.n_hidden).reshape(vectors.shape)
            hidden_grad[: len(deltas)] += np.multiply(vectors, deltas, out=vectors)
            _scatter_add_rows(
                node_grad,
                rows[step],
                np.multiply(deltas, hidden[: len(deltas)], out=deltas),
            )
            del vectors, deltas
        hidden_grad *= hidden > 0
        hidden_bias_grad += np.ones(len(masked), hidden_grad.dtype) @ hidden_grad
        for input_rows in inputs:
            _scatter_add_rows(embedding_grad, input_rows, hidden_grad)

    def _forward(
        self, params: Sequence[np.ndarray], stream: TokenStream, masked: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's embedding indices, row of hidden activations and column of max-shifted logits."""
        embeddings, hidden_bias, class_weights, class_bias, _ = params
        inputs = stream.inputs.take(masked, axis=0).T.astype(np.intp, order="C")
        inputs += np.arange(0, len(embeddings), len(embeddings) // len(inputs))[:, None]
        hidden = hidden_bias[None].repeat(len(masked), axis=0)
        for rows in inputs:
            hidden += embeddings.take(rows, axis=0)
        logits = class_weights @ hidden.clip(0, np.inf, out=hidden).T
        logits += class_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _turns(
        self, word_ids: np.ndarray, blocks: np.ndarray, kind: np.dtype
    ) -> TreePaths:
        """Build the tree paths for words sorted by descending depth, using ``kind`` as the float dtype."""
        steps = list(self.tree.climb(word_ids, blocks))
        branches = np.concatenate([np.zeros(0, np.int32), *steps])
        nodes = branches >> 1
        spans = itertools.pairwise(itertools.accumulate(map(len, steps), initial=0))
        n_dedicated, n_hashed = (
            min(size, self.tree.n_forks) for size in (self.n_own, self.n_hashed_forks)
        )
        rows = nodes - np.maximum(nodes - n_dedicated, 0) // n_hashed * n_hashed
        log_odds = self.tree.log_odds.take(nodes, mode="clip").astype(kind, copy=False)
        return TreePaths(
            [slice(*span) for span in spans],
            rows.astype(np.intp),
            2 * (branches & 1).astype(kind) - 1,
            log_odds,
        )

    @cached_property
    def _hashed_bounds(self) -> np.ndarray:
        """Offsets of each class's input hash buckets, allocated by frequency among the classes that need them."""
        tree = self.tree
        counts = tree.class_counts * (
            np.bincount(tree.classes, tree.bounds[1:] > self.n_own) > 0
        )
        n_buckets = 1 + self.n_hashed_words * counts // max(counts.sum(), 1)
        n_words = np.bincount(tree.classes, np.diff(tree.bounds))
        return min(self.n_own, tree.n_words) + W.offsets_from_counts(
            np.minimum(n_buckets, n_words).astype(np.int64)
        )

    def _shapes(self) -> list[tuple[int, ...]]:
        n_inputs = 2 * self.reach * (int(self._hashed_bounds[-1]) + 1)
        n_classes = len(self.tree.class_counts)
        n_nodes = min(self.tree.n_forks, self.n_own + self.n_hashed_forks)
        width = self.n_hidden
        return [
            (n_inputs, width),
            (width,),
            (n_classes, width),
            (n_classes, 1),
            (n_nodes, width),
        ]

    def _parts(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def _cache_aligned_copy(part: np.ndarray, n_arrays: int) -> np.ndarray:
    """Copy ``part`` into the first of ``n_arrays`` stacked zero arrays, aligned to avoid cache line splits."""
    buffer = np.zeros(n_arrays * part.nbytes + _CACHE_LINE_BYTES, np.uint8)
    stack = np.ndarray(
        (n_arrays, *part.shape),
        part.dtype.type,
        buffer,
        -buffer.ctypes.data % _CACHE_LINE_BYTES,
    )
    stack[0] = part
    return stack


def _rowwise_dot(vectors: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, hidden[: len(vectors)])


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add ``values`` into rows that may repeat, using a complex view to add two columns at a time."""
    # An unpickled array has its own copy of the dtype, which sends numpy down a much slower code path.
    view_type = (
        table.dtype.type
        if table.shape[1] % 2
        else np.promote_types(table.dtype, np.complex64).type
    )
    for column, updates in zip(
        table.view(view_type).T, values.view(view_type).T, strict=True
    ):
        np.add.at(column, rows, updates)


def _adam_step(
    weights: np.ndarray,
    sums: np.ndarray,
    mean: np.ndarray,
    mean_square: np.ndarray,
    n_tokens: int,
    size: float,
) -> None:
    """Apply an in-place Adam update from gradients summed over ``n_tokens`` tokens, then zero ``sums``."""
    gradient = np.divide(sums, n_tokens, out=sums)

    # The first and second moments are stored scaled by 10 and 100 so they can be updated in place.
    mean *= 0.9
    mean += gradient
    mean_square *= 0.99
    mean_square += np.square(gradient, out=sums)
    scale = np.add(np.sqrt(mean_square, out=sums), 1e-3, out=sums)
    weights -= np.multiply(np.divide(mean, scale, out=sums), size, out=sums)
    sums.fill(0)
