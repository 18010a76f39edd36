"""NumPy kernels for one topic-model iteration on one block of notes."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from wardsight.operators.note_blocks import CHUNK_ENTRIES, Block

# Entries per tile, chosen so that their topic vectors fit in the CPU cache.
_TILE_ENTRIES = 4096


class TokenTopicAllocator:
    """Allocates a block's tokens to topics without materialising an entries-by-topics array.

    Notes with the same number of distinct terms form dense tiles, as do terms with the same document
    frequency, and each tile takes one batched matrix product.
    """

    def __init__(self, block: Block):
        self.block = block

    def spread(
        self, term_topics: np.ndarray, note_topics: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Allocate each token to topics in proportion to ``term_topics * note_topics``.

        Returns the expected topic counts per term and per note, and the log-likelihood summed over all tokens.
        """
        term_topics = np.ascontiguousarray(term_topics)
        note_topics = np.ascontiguousarray(note_topics)
        ratios = np.empty(len(self.block.counts))
        log_likelihoods = np.empty(len(note_topics))
        term_sums = np.zeros_like(term_topics)
        note_sums = np.empty_like(note_topics)
        for notes, entries, terms, counts in self._note_tiles:
            vectors = term_topics.take(terms, axis=0)
            likelihoods = _batched_dot(vectors, note_topics[notes])
            tile_ratios, log_likelihoods[notes] = counts / likelihoods, np.vecdot(
                counts, np.log(likelihoods)
            )
            ratios[entries], note_sums[notes] = (
                tile_ratios.ravel(),
                _batched_weighted_sum(tile_ratios, vectors) * note_topics[notes],
            )
        if (self.block.copies != 1).any():
            ratios *= self.block.copies.repeat(self.block.lengths)
        note_indices = np.arange(
            len(note_topics), dtype=np.min_scalar_type(len(note_topics))
        ).repeat(self.block.lengths)
        for terms, entries in self._term_tiles():
            term_sums[terms] += _batched_weighted_sum(
                ratios.take(entries),
                note_topics.take(note_indices.take(entries), axis=0),
            )
        return (
            np.multiply(term_sums, term_topics, out=term_sums),
            note_sums,
            float(self.block.copies @ log_likelihoods),
        )

    def log_likelihoods(
        self, term_topics: np.ndarray, note_topics: np.ndarray
    ) -> np.ndarray:
        """Return each note's log-likelihood under ``term_topics`` and ``note_topics``, summed over its tokens."""
        term_topics = np.ascontiguousarray(term_topics)
        sums = np.empty(len(note_topics))
        for notes, _, terms, counts in self._note_tiles:
            sums[notes] = np.vecdot(
                counts,
                np.log(
                    _batched_dot(term_topics.take(terms, axis=0), note_topics[notes])
                ),
            )
        return sums

    def settle(
        self, term_topics: np.ndarray, smoothing: float, iterations: int
    ) -> np.ndarray:
        """Infer each note's topic proportions by iterating from a uniform start, with ``term_topics`` held fixed."""
        term_topics, n_topics = np.ascontiguousarray(term_topics), term_topics.shape[1]
        note_topics = np.empty((len(self.block.notes), n_topics))
        for notes, _, terms, counts in self._note_tiles:
            vectors = term_topics.take(terms, axis=0)
            normaliser = counts.sum(axis=1, keepdims=True) + smoothing
            proportions = np.full((len(terms), n_topics), 1 / n_topics)
            for _ in range(iterations):
                topic_counts = proportions * _batched_weighted_sum(
                    counts / _batched_dot(vectors, proportions), vectors
                )
                proportions = (topic_counts + smoothing / n_topics) / normaliser
            note_topics[notes] = proportions
        return note_topics

    @cached_property
    def _note_tiles(self) -> list[tuple[slice, slice, np.ndarray, np.ndarray]]:
        columns = self.block.columns
        counts = self.block.counts
        return [
            (
                notes,
                entries,
                columns[entries].reshape(-1, length),
                counts[entries].reshape(-1, length),
            )
            for notes, entries, length in _tiles(self.block.lengths)
        ]

    def _term_tiles(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the term indices and entry indices of each tile, one chunk at a time."""
        for start in range(0, len(self.block.columns), CHUNK_ENTRIES):
            chunk = slice(start, start + CHUNK_ENTRIES)
            lengths = np.bincount(self.block.columns[chunk])
            order = self.block.term_order[chunk].astype(np.intp)
            terms = np.flatnonzero(lengths)
            terms = terms[np.argsort(lengths[terms], kind="stable")]
            for rows, entries, length in _tiles(lengths[terms]):
                yield terms[rows], order[entries].reshape(-1, length)


def _tiles(lengths: np.ndarray) -> Iterator[tuple[slice, slice, int]]:
    """Yield ``(row slice, entry slice, row length)`` per tile of equal-length rows. ``lengths`` must be ascending."""
    row_start = entry_start = 0
    for length, n_rows in np.transpose(np.unique(lengths, return_counts=True)).tolist():
        rows_per_tile = max(1, _TILE_ENTRIES // length)
        for offset in range(0, n_rows, rows_per_tile):
            size = min(rows_per_tile, n_rows - offset)
            yield slice(row_start, row_start + size), slice(
                entry_start, entry_start + size * length
            ), length
            row_start = row_start + size
            entry_start = entry_start + size * length


def _batched_dot(vectors: np.ndarray, note_topics: np.ndarray) -> np.ndarray:
    return (vectors @ note_topics[:, :, None])[:, :, 0]


def _batched_weighted_sum(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (weights[:, None, :] @ vectors)[:, 0, :]
