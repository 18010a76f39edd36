"""Per-note term counts, packed into blocks for jobs that make many passes over a corpus.

A block is a sparse matrix of a few thousand hash-partitioned notes and only the terms they use, so its
size is independent of the corpus and vocabulary sizes. Each block is stored as one row of array columns.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from wardsight.operators.arrays import lists_from_matrix
from wardsight.operators.frames import select_with_copies
from wardsight.operators.keywords import count_words
from wardsight.operators.skew import repartition_evenly, lookup_join, spread
from wardsight.sources.scratch import checkpoint, cleanup_shuffle_files

# Text per block is capped to fit in a task's memory. A small corpus is still split into a few blocks, if
# each is large enough to justify a task. The number of blocks never depends on the cluster.
MAX_BLOCK_BYTES = 24 * 2**20
MIN_BLOCK_BYTES = 2 * 2**20
SMALL_BLOCK_COUNT = 8
_TEXT_BYTES_PER_ENTRY = 12

# Entries per chunk, sized so that the chunk's note vectors stay in the CPU cache while summing per term.
CHUNK_ENTRIES = 2**17

BLOCK_SCHEMA = (
    "block int, notes array<bigint>, copies array<bigint>, terms array<bigint>, "
    "lengths array<int>, columns array<int>, counts array<double>, term_order array<int>"
)


class Block(NamedTuple):
    """A sparse note-term matrix: term ``terms[columns[i]]`` occurs ``counts[i]`` times in note ``notes[rows[i]]``.

    Entries are grouped by note, and notes are sorted by their entry counts (``lengths``).
    ``term_order`` holds the indices that order each chunk of ``CHUNK_ENTRIES`` entries the same way by term.
    ``copies`` is each note's multiplicity.
    """

    notes: np.ndarray
    copies: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    term_order: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> "Block":
        """Build a block from one :class:`Corpus` row inside a task."""
        return cls(*(row[name][0].values.to_numpy() for name in cls._fields))

    @property
    def rows(self) -> np.ndarray:
        """The note index of each entry."""
        return np.repeat(np.arange(len(self.notes)), self.lengths)


@dataclass(frozen=True)
class Corpus:
    """A table with one row per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of_notes(
        cls, notes: DataFrame, tokens: Column, term_ids: DataFrame
    ) -> "Corpus":
        """Build a corpus from ``(note_id, text)`` rows, counting the ``tokens`` in the ``(term, term_id)`` lookup.

        Rows with the same id are treated as copies of one note.
        """
        text_bytes = notes.agg(F.sum(octet_length("text"))).first()[0] or 0
        counts = count_words(
            spread(select_with_copies(notes, "note_id", "text")), tokens
        )
        in_vocabulary = lookup_join(
            counts, term_ids.select("term", "term_id"), "term", costly=True
        )
        return cls._packed(
            in_vocabulary.selectExpr(
                "note_id", "copies", "term_id", "double(tf) AS count"
            ),
            text_bytes,
        )

    @classmethod
    def of_entries(cls, entries: DataFrame) -> "Corpus":
        """Build a corpus from ``(note_id, term_id, count)`` rows. Counts can be any numeric values."""
        text_bytes = entries.count() * _TEXT_BYTES_PER_ENTRY
        return cls._packed(
            select_with_copies(entries, "note_id", "term_id", "double(count) AS count"),
            text_bytes,
        )

    def by_block(self, df: DataFrame) -> GroupedData:
        """Group rows by ``block``. Re-aliasing the columns lets Spark cogroup two views of the same table."""
        return repartition_evenly(df.toDF(*df.columns), "block", self.n_blocks).groupBy(
            "block"
        )

    @classmethod
    def _packed(cls, entries: DataFrame, text_bytes: int) -> "Corpus":
        n_blocks = block_count(text_bytes)
        with_block_id = entries.withColumn("block", note_block_id(n_blocks))
        blocks = (
            repartition_evenly(with_block_id, "block", n_blocks)
            .groupBy("block")
            .applyInArrow(_build_block_row, BLOCK_SCHEMA)
        )
        checkpointed = checkpoint(blocks)
        cleanup_shuffle_files(blocks)
        return cls(checkpointed, n_blocks)


def note_block_id(n_blocks: int) -> Column:
    """Hash ``note_id`` to a block id."""
    return expr(f"int(pmod(xxhash64(note_id), {n_blocks:d}))")


def block_count(text_bytes: int) -> int:
    """Return the number of blocks for a corpus of ``text_bytes`` bytes."""
    return max(
        1,
        math.ceil(text_bytes / MAX_BLOCK_BYTES),
        min(SMALL_BLOCK_COUNT, text_bytes // MIN_BLOCK_BYTES),
    )


def _build_block_row(entries: pa.Table) -> pa.Table:
    """Pack a block's entries into one row. For a repeated note, deduplicate its entries and sum its copies."""
    (notes, rows), (terms, columns) = _factorize_ids(
        entries["note_id"]
    ), _factorize_ids(entries["term_id"])
    order = np.lexsort((columns, rows)).astype(np.int32)
    rows, columns = rows[order], columns[order]
    is_first = np.append(True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))
    row_ends = np.flatnonzero(np.append(rows[1:] != rows[:-1], True))
    is_last_term = columns == columns[row_ends][rows]
    copies = np.bincount(
        rows[is_last_term], _take_as_numpy(entries["copies"], order[is_last_term])
    ).astype(np.int64)
    order, rows, columns = order[is_first], rows[is_first], columns[is_first]

    lengths = np.bincount(rows).astype(np.int32)
    note_order = np.argsort(lengths, kind="stable")
    entry_order = np.argsort(lengths[rows], kind="stable").astype(np.int32)
    order, columns = order[entry_order], columns[entry_order]
    del rows, entry_order
    chunk_starts = range(0, len(columns), CHUNK_ENTRIES)
    term_order = np.concatenate(
        [
            start + _argsort_by_term(columns[start : start + CHUNK_ENTRIES])
            for start in chunk_starts
        ]
    )
    counts = _take_as_numpy(entries["count"], order)
    block = Block(
        notes[note_order],
        copies[note_order],
        terms,
        lengths[note_order],
        columns,
        counts,
        term_order,
    )
    arrays = {
        name: lists_from_matrix(values[None])
        for name, values in block._asdict().items()
    }
    return pa.table({"block": entries["block"][:1], **arrays})


def _argsort_by_term(columns: np.ndarray) -> np.ndarray:
    lengths = np.bincount(columns)
    return np.argsort(lengths[columns] * len(lengths) + columns, kind="stable").astype(
        np.int32
    )


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each input id's 32-bit index into them, without copying the input."""
    distinct = pc.unique(ids).sort()
    return distinct.to_numpy(zero_copy_only=False), np.concatenate(
        pc.index_in(ids, distinct).chunks
    )


def _take_as_numpy(column: pa.ChunkedArray, indices: np.ndarray) -> np.ndarray:
    """Take the values at ``indices``. Concatenating in NumPy frees memory at once; Arrow's pool would retain it."""
    return np.concatenate(column.chunks)[indices]
