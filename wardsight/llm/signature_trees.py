"""Similarity join of two blocks of sets within a task, using dual-tree traversal of signature trees.

Each node stores the bitwise OR of its sets' bitmaps and the range of their sizes. A node pair is pruned
if the upper bound on its overlap is below the threshold, and linked in bulk if the lower bound meets
it. Only the remaining pairs are expanded, and the list of linked pairs is never materialized.
"""

from dataclasses import dataclass

import numpy as np

from wardsight.llm import words as W

FAN_OUT = 4

# Bitmap budget per element of an average-sized set: dedicated bits for the most frequent elements
# (one each), and shared bits that all other elements are hashed into.
_OWN_BITS = 6
_SHARED_BITS = 2

# Node pairs are processed in batches whose bitmaps total about this many 64-bit words.
_BATCH_WORDS = 2**18


def link_sets(
    elements: np.ndarray,
    sizes: np.ndarray,
    copies: np.ndarray,
    is_left: np.ndarray | None,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per set, the total ``copies`` of its linked sets and the lowest index in its connected component.

    The sets are concatenated in ``elements``. Two sets are linked if their Jaccard similarity is at least
    ``percent`` and exactly one is marked in ``is_left``. If ``is_left`` is None, this is a self-join.
    """
    signatures = _Signatures(elements, sizes)
    candidates = signatures.order[
        100 * signatures.n_common[signatures.order] >= percent * sizes[signatures.order]
    ]
    sides = (
        [candidates]
        if is_left is None
        else [candidates[is_left[candidates]], candidates[~is_left[candidates]]]
    )
    link_counts = np.zeros(len(sizes), np.int64)
    roots = np.arange(len(sizes))
    if len(candidates) < 2 or not all(map(len, sides)):
        return link_counts, roots

    trees = [[signatures.leaves(members, copies)] for members in sides]
    while any(len(tree[-1].first) > FAN_OUT for tree in trees):
        for tree in trees:
            tree.append(tree[-1].parents())
    _dual_tree_traverse(signatures, trees[0], trees[-1], percent, roots)

    for members, tree in zip(sides, trees, strict=True):
        for height, nodes in enumerate(tree):
            ancestors = np.arange(len(members)) // FAN_OUT**height
            is_linked = nodes.links[ancestors] > 0
            link_counts[members] += nodes.links[ancestors]
            _union_components(
                roots, members[is_linked], nodes.first[ancestors[is_linked]]
            )
    return link_counts, roots


@dataclass
class _Nodes:
    """One level of a signature tree.

    Each node stores bounds over its sets: the min and max size, the max number of elements that also occur
    in other sets, the max number hidden by bit collisions, and the min number of core elements.
    """

    bits: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_common: np.ndarray
    max_hidden: np.ndarray
    min_core: np.ndarray
    copies: np.ndarray
    first: np.ndarray

    def __post_init__(self):
        self.links = np.zeros(len(self.first), np.int64)

    def parents(self) -> "_Nodes":
        """Build the parent level by aggregating each group of ``FAN_OUT`` nodes."""
        group_starts = np.arange(0, len(self.first), FAN_OUT)
        return _Nodes(
            np.bitwise_or.reduceat(self.bits, group_starts),
            np.minimum.reduceat(self.min_size, group_starts),
            np.maximum.reduceat(self.max_size, group_starts),
            np.maximum.reduceat(self.max_common, group_starts),
            np.maximum.reduceat(self.max_hidden, group_starts),
            np.minimum.reduceat(self.min_core, group_starts),
            np.add.reduceat(self.copies, group_starts),
            self.first[group_starts],
        )


class _Signatures:
    """Bitmaps of the elements that occur in multiple sets. Core elements occur in more than half of the sets."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        _, element_ids, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        rank_by_id = np.empty(len(counts), np.int64)
        rank_by_id[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        n_distinct = np.count_nonzero(counts > 1)
        is_common = counts[element_ids] > 1
        self.ranks = rank_by_id[element_ids[is_common]]
        set_ids = W.owners(sizes)[is_common]
        self.n_common = np.bincount(set_ids, minlength=len(sizes))
        self.bounds = W.offsets_from_counts(self.n_common)
        self.core_size = np.count_nonzero(2 * counts > len(sizes))
        self.n_core = np.bincount(
            set_ids[self.ranks < self.core_size], minlength=len(sizes)
        )

        self.own_words = int(min(n_distinct, _OWN_BITS * sizes.mean())) // 64 + 1
        shared_words = (
            int(_SHARED_BITS * sizes.mean()) // 64 + 1
            if n_distinct > 64 * self.own_words
            else 1
        )
        bit_positions = np.minimum(
            self.ranks,
            64 * self.own_words
            + (self.ranks - 64 * self.own_words) % (64 * shared_words),
        )
        self.bits = np.zeros((len(sizes), self.own_words + shared_words), np.uint64)
        bitmasks = np.uint64(1) << (bit_positions & 63).astype(np.uint64)
        np.bitwise_or.at(
            self.bits.ravel(),
            set_ids * self.bits.shape[1] + (bit_positions >> 6),
            bitmasks,
        )

        # Sets with the same first common element tend to be similar, so grouping them keeps node bitmaps sparse.
        self.order = np.lexsort(
            (sizes, self.n_core, np.append(self.ranks, 0)[self.bounds[:-1]])
        )

    def leaves(self, members: np.ndarray, copies: np.ndarray) -> _Nodes:
        """Build the leaf level of a tree over the sets in ``members``."""
        bits = self.bits[members]
        sizes = self.sizes[members]
        n_common = self.n_common[members]
        return _Nodes(
            bits,
            sizes,
            sizes,
            n_common,
            n_common - _ones(bits),
            self.n_core[members],
            copies[members],
            members,
        )

    def overlap(self, left_id: int, right_id: int) -> int:
        """Return the exact intersection size of two sets."""
        ranks = (
            self.ranks[self.bounds[set_id] : self.bounds[set_id + 1]]
            for set_id in (left_id, right_id)
        )
        return len(np.intersect1d(*ranks, assume_unique=True))


def _dual_tree_traverse(
    signatures: _Signatures,
    left: list[_Nodes],
    right: list[_Nodes],
    percent: int,
    roots: np.ndarray,
) -> None:
    """For each fully linked node pair, add each node's ``copies`` to the other's ``links`` and union their first sets."""
    batch_size = max(_BATCH_WORDS // (signatures.bits.shape[1] * FAN_OUT**2), 1)
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(len(left) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (total_size - overlap)

    while stack:
        height, i, j = stack.pop()
        left_nodes = left[height]
        right_nodes = right[height]
        i, j = (FAN_OUT * i[:, None] + left_child).ravel(), (
            FAN_OUT * j[:, None] + right_child
        ).ravel()
        is_valid = (i < len(left_nodes.first)) & (j < len(right_nodes.first))
        if left is right:
            is_valid &= i <= j if height else i < j
        i, j = i[is_valid], j[is_valid]

        common_bits = left_nodes.bits[i] & right_nodes.bits[j]
        max_overlap = _ones(common_bits) + np.minimum(
            left_nodes.max_hidden[i], right_nodes.max_hidden[j]
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(left_nodes.max_common[i], right_nodes.max_common[j])
        )
        min_overlap = (
            left_nodes.min_core[i] + right_nodes.min_core[j] - signatures.core_size
            if height
            else _ones(common_bits[:, : signatures.own_words])
        )
        max_total_size = left_nodes.max_size[i] + right_nodes.max_size[j]
        is_linked = meets_threshold(min_overlap, max_total_size) & (
            left_nodes.first[i] != right_nodes.first[j]
        )
        candidates = np.flatnonzero(
            meets_threshold(
                max_overlap, left_nodes.min_size[i] + right_nodes.min_size[j]
            )
            & ~is_linked
        )
        if height:
            batches = (
                candidates[start : start + batch_size]
                for start in range(0, len(candidates), batch_size)
            )
            stack += [(height - 1, i[batch], j[batch]) for batch in batches]
        else:
            overlaps = np.fromiter(
                map(
                    signatures.overlap,
                    left_nodes.first[i[candidates]],
                    right_nodes.first[j[candidates]],
                ),
                np.int64,
            )
            is_linked[candidates] = meets_threshold(
                overlaps, max_total_size[candidates]
            )

        i, j = i[is_linked], j[is_linked]
        np.add.at(left_nodes.links, i, right_nodes.copies[j])
        np.add.at(right_nodes.links, j, left_nodes.copies[i])
        _union_components(roots, left_nodes.first[i], right_nodes.first[j])


def _ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _union_components(
    roots: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> None:
    """Union the components of each pair of sets in place. ``roots`` maps every set to its component's lowest index."""
    while (needs_merge := roots[left_ids] != roots[right_ids]).any():
        left_ids = roots[left_ids[needs_merge]]
        right_ids = roots[right_ids[needs_merge]]
        np.minimum.at(
            roots, np.maximum(left_ids, right_ids), np.minimum(left_ids, right_ids)
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
