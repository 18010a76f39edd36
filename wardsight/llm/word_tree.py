"""Binary trees for a hierarchical softmax (Morin and Bengio, 2005), with one leaf per vocabulary word.

Words are identified by integer IDs. Consecutive words with the same class and count are split into blocks
whose sizes are powers of two. Each class has a Huffman tree over its blocks, and each block is an implicit
perfect binary tree that needs no storage. A corpus of n words has fewer than sqrt(2n) distinct counts, so
the number of blocks stays small.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardsight.llm import words as W

# Word IDs below this limit are mapped to blocks with a lookup table instead of a binary search.
_COMMON_WORDS = 2**17


@dataclass(frozen=True)
class WordTree:
    """The trees for all classes. A branch is encoded as ``2 * parent_node_id + child_index``.

    bounds, classes, depths: each block's first word ID, class and leaf depth.
    turns: the incoming branch of each block, then of each Huffman node in descending order of weight.
    log_odds: the count-based log-odds of branch 1 at each Huffman node. The last entry is 0 and is shared
        by all nodes inside blocks.
    """

    bounds: np.ndarray
    classes: np.ndarray
    depths: np.ndarray
    turns: np.ndarray
    log_odds: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(
        cls, sizes: np.ndarray, counts: np.ndarray, classes: np.ndarray
    ) -> "WordTree":
        """Build the trees from runs of ``sizes[i]`` words with count ``counts[i]`` and class ``classes[i]``."""
        runs, bits = np.nonzero(sizes[:, None] >> np.arange(63) & 1)
        classes, weights = classes[runs], counts[runs] << bits
        merges = [
            merge
            for class_id in np.unique(classes)
            for merge in _huffman_merges(weights, np.flatnonzero(classes == class_id))
        ]
        merges = sorted(merges, key=lambda merge: merge[0] + merge[2])[::-1]

        # Traverse top-down. Each subtree shares its ID with its left child, so the ID ends up referring to one block.
        branches = np.zeros(len(runs) + len(merges), np.int64)
        depths = np.zeros(len(runs), np.int16)
        for node_id, (_, left, _, right) in enumerate(merges):
            branches[len(runs) + node_id] = branches[left]
            branches[left], branches[right] = 2 * node_id, 2 * node_id + 1
            depths[left] = depths[right] = depths[left] + 1
        log_odds = np.log(
            [
                *(
                    right_weight / left_weight
                    for left_weight, _, right_weight, _ in merges
                ),
                1,
            ]
        ).astype(np.float32)
        depths += bits.astype(np.int16)
        return cls(
            W.offsets_from_counts(1 << bits),
            classes,
            depths,
            branches,
            log_odds,
            np.bincount(classes, weights),
        )

    @property
    def n_words(self) -> int:
        """The vocabulary size, which equals the number of leaves."""
        return int(self.bounds[-1])

    @property
    def n_forks(self) -> int:
        """The exclusive upper bound on internal node IDs."""
        return len(self.log_odds) + self.n_words

    def blocks(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the block ID of each word."""
        blocks = self._common_blocks.take(word_ids, mode="clip")
        rare = np.flatnonzero(word_ids >= len(self._common_blocks))
        blocks[rare] = np.searchsorted(self.bounds[1:], word_ids.take(rare), "right")
        return blocks

    def climb(self, word_ids: np.ndarray, blocks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the branches on the words' paths, one step at a time from leaf to root.

        Words must be sorted by descending depth. Each array covers the words that have not yet reached their root.
        """
        offsets = (word_ids - self.bounds.take(blocks)).astype(self._paths.dtype)
        for step, n_active in enumerate(
            len(word_ids) - np.cumsum(np.bincount(self.depths.take(blocks)))[:-1]
        ):
            yield self._paths[step].take(blocks[:n_active]) + (
                offsets[:n_active] >> step
            )

    @cached_property
    def _common_blocks(self) -> np.ndarray:
        return W.owners(np.diff(np.minimum(self.bounds, _COMMON_WORDS)))

    @cached_property
    def _paths(self) -> np.ndarray:
        """The leaf-to-root branches of each block's first word. Other words' paths are derived from their offsets."""
        dtype = np.promote_types(np.int32, np.min_scalar_type(-2 * self.n_forks))
        paths = np.empty((self.depths.max(), len(self.classes)), dtype)
        nodes = np.arange(len(self.classes))
        level_sizes = np.diff(self.bounds)
        branch_offsets = 2 * (len(self.log_odds) + self.bounds[:-1])
        for branches in paths:
            in_block = level_sizes > 1
            branches[:] = np.where(
                in_block,
                branch_offsets + level_sizes,
                self.turns.take(nodes, mode="clip"),
            )
            nodes = np.where(in_block, nodes, len(self.classes) + (branches >> 1))
            level_sizes = level_sizes >> 1
        return paths


def _huffman_merges(
    weights: np.ndarray, blocks: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(left_weight, left_id, right_weight, right_id)`` for each merge, in ascending order of weight.

    A merged subtree takes the ID of its left child (branch 0).
    """
    subtrees = sorted(zip(weights[blocks].tolist(), blocks.tolist(), strict=True))
    while len(subtrees) > 1:
        left = heapq.heappop(subtrees)
        right = heapq.heappop(subtrees)
        heapq.heappush(subtrees, (left[0] + right[0], left[1]))
        yield *left, *right
