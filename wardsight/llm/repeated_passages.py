"""Deduplicate passages across a corpus by exact counting of word windows.

As in k-mer counters (Deorowicz et al., 2015), windows are bucketed by minimiser: the smallest hash
among the short n-grams in the window. Identical windows share a minimiser, as do most adjacent ones.
Each such run is shuffled as one compressed string, a super-k-mer, so each word is shuffled about
three times instead of once for every window that covers it.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct, substring

from wardsight.llm import words as W
from wardsight.llm.documents import (
    KEY_COLUMNS,
    Columns,
    find_frequent_hashes,
    join_document_results,
    select_keyed_texts,
    flat_map_text_batches,
    settle,
    temp_column_name,
    with_text_batch_columns,
)
from wardsight.operators.frames import union_by_name

# A minimiser that occurs in this many distinct contexts is a hot key. To limit skew, windows under
# the hottest keys are partitioned individually by their own fingerprints.
HOT_KEY_THRESHOLD = 200
MAX_HOT_KEYS = 200_000

_SPANS_SCHEMA = "doc_id long, text_key long, start int, end int"
_COMPRESSION_DICT_BYTES = 2**15


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, minimiser: int = 4, n_passes: int = 2
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position, and all windows are evaluated against
    the original input. Each word is removed with its trailing whitespace. Adds ``n_words``, ``n_removed``
    and the ``removed`` word ranges. ``minimiser`` only affects performance. Buckets are processed in
    ``n_passes`` passes, which divides the shuffle's disk usage by that factor.

    Null texts stay null, and texts shorter than a window are unchanged. Null ids sort last, ties on id
    are broken by text fingerprint, and exact duplicate rows count as one document.
    """
    texts = select_keyed_texts(docs)
    deduplicator = _Windows(
        window,
        min(minimiser, window),
        pd.Index([], np.uint64),
        _build_compression_dict(texts),
    )
    deduplicator = replace(
        deduplicator,
        crowded=find_frequent_hashes(
            texts, deduplicator.buckets, HOT_KEY_THRESHOLD, MAX_HOT_KEYS
        ),
    )

    def find_repeated_spans(pass_index: int) -> DataFrame:
        pack = partial(deduplicator.pack, pass_index, n_passes)
        packed_df = flat_map_text_batches(
            texts, pack, f"{_SPANS_SCHEMA}, bucket long, packed binary"
        ).repartition("bucket")
        return settle(
            packed_df.sortWithinPartitions("bucket").mapInArrow(
                deduplicator.count, _SPANS_SCHEMA
            ),
            "spans",
        )

    spans_df = union_by_name(map(find_repeated_spans, range(n_passes)))
    doc_spans_df = spans_df.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )

    result_col = temp_column_name()
    joined_df = join_document_results(
        docs, settle(doc_spans_df, "repeated-spans"), result_col
    )
    schema = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
    return with_text_batch_columns(
        joined_df, _remove_spans, schema, col(result_col)["spans"]
    ).drop(result_col)


@dataclass(frozen=True)
class _ClassifiedWindows:
    """The windows in a batch of texts, with each one's word offset in the batch, row index and position
    in its document. Among identical windows, ``first`` marks the earliest and ``later`` the repeats.
    """

    starts: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    fingerprints: np.ndarray
    first: np.ndarray
    later: np.ndarray

    def runs(
        self, mask: np.ndarray, *labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of consecutive selected windows with the same row and labels."""
        indices = np.flatnonzero(mask)
        gaps_before = indices - np.arange(len(indices))
        run_firsts, run_lasts = W.find_equal_runs(
            gaps_before, *(column[indices] for column in (self.rows, *labels))
        )
        return indices[run_firsts], indices[run_lasts]


@dataclass(frozen=True)
class _Windows:
    width: int
    minimiser: int
    crowded: pd.Index
    dictionary: bytes

    def buckets(self, docs: pa.RecordBatch) -> np.ndarray:
        """Return the bucket of each super-k-mer in a batch of documents."""
        _, windows, buckets = self._deal(docs)
        return buckets[windows.runs(windows.first, buckets)[0]]

    def pack(self, pass_index: int, n_passes: int, docs: pa.RecordBatch) -> Columns:
        """Compress one pass's super-k-mers. The first pass also emits in-batch repeats as spans with no payload."""
        words, windows, buckets = self._deal(docs)
        run_firsts, run_lasts = windows.runs(
            windows.first & (buckets % n_passes == pass_index), buckets
        )
        compress = zstandard.ZstdCompressor(
            1, self._dictionary(), write_dict_id=False
        ).compress
        byte_starts = words.starts[windows.starts[run_firsts]]
        byte_ends = words.ends[windows.starts[run_lasts] + self.width - 1]
        content = words.data.tobytes()
        packed = [
            compress(content[start:end])
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
        ]

        repeat_firsts, repeat_lasts = windows.runs(windows.later & (pass_index == 0))
        spans = self._spans(
            docs,
            windows,
            np.append(run_firsts, repeat_firsts),
            np.append(run_lasts, repeat_lasts),
        )
        repeat_spans = spans[len(run_firsts) :]
        repeat_buckets = (
            repeat_spans["doc_id"].fill_null(0).to_numpy()
            ^ repeat_spans["text_key"].to_numpy()
        )
        return {
            **dict(zip(spans.column_names, spans.columns, strict=True)),
            "bucket": np.append(buckets[run_firsts].view(np.int64), repeat_buckets),
            "packed": packed + [None] * len(repeat_spans),
        }

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans in a stream of super-k-mers sorted by bucket.

        When a bucket crosses a batch boundary, only records containing a window's first occurrence are
        carried over, so memory doesn't grow with the number of duplicates. Single-record buckets are
        not decompressed.
        """
        decompress = zstandard.ZstdDecompressor(self._dictionary()).decompress
        carryover = []
        for batch in batches:
            yield batch.filter(batch["packed"].is_null()).drop_columns(
                ["bucket", "packed"]
            )
            records = pa.concat_batches(
                [*carryover, batch.filter(batch["packed"].is_valid())]
            )
            buckets = records["bucket"].to_numpy()
            candidate_indices = np.flatnonzero(W.duplicate_mask(buckets))
            candidates = records.take(candidate_indices)
            words = W.split_words(
                pa.array(map(decompress, candidates["packed"].to_pylist()), pa.binary())
            )
            windows = self._judge(
                words, words.hashes(), candidates, candidates["start"].to_numpy()
            )
            yield self._spans(candidates, windows, *windows.runs(windows.later))

            has_first_occurrence = np.ones(len(records), bool)
            has_first_occurrence[candidate_indices] = (
                np.bincount(windows.rows[windows.first], minlength=len(candidates)) > 0
            )
            carryover = [
                records.filter(has_first_occurrence & (buckets == buckets[-1:]))
            ]

    def _deal(
        self, docs: pa.RecordBatch
    ) -> tuple[W.TokenizedTexts, _ClassifiedWindows, np.ndarray]:
        """Tokenize a batch of documents and return its words, its windows and each window's bucket."""
        words = W.split_words(docs["text"])
        hashes = words.hashes()
        windows = self._judge(words, hashes, docs, np.zeros(len(docs), np.int64))
        min_hashes = W.window_hashes(hashes, self.minimiser)
        n_covered = 1
        n_ngrams = self.width - self.minimiser + 1
        while step := min(n_covered, n_ngrams - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        min_hashes = min_hashes[windows.starts]
        return (
            words,
            windows,
            np.where(
                self.crowded.get_indexer(min_hashes) < 0,
                min_hashes,
                windows.fingerprints,
            ),
        )

    def _judge(
        self,
        words: W.TokenizedTexts,
        hashes: np.ndarray,
        keys: pa.RecordBatch,
        offsets: np.ndarray,
    ) -> _ClassifiedWindows:
        """Classify windows as first occurrences or repeats.

        Windows are sorted by fingerprint and corpus position, then compared word by word with the first
        in their group to rule out hash collisions.
        """
        starts = words.window_starts(self.width)
        rows = words.owners()[starts]
        positions = starts + (offsets - words.bounds[:-1])[rows]
        fingerprints = W.window_hashes(hashes, self.width)[starts]
        sort_keys = _document_sort_keys(keys)[rows] << 32 | positions
        is_first = np.ones(len(starts), bool)
        is_repeat = np.zeros(len(starts), bool)

        candidates = np.flatnonzero(W.duplicate_mask(fingerprints))
        candidates = candidates[
            np.lexsort((sort_keys[candidates], fingerprints[candidates]))
        ]
        word_mask = _coverage_mask(
            len(hashes), starts[candidates], starts[candidates] + self.width
        )
        word_ids = np.zeros(len(hashes), np.int32)
        word_strings = W.extract_substrings(
            words.data, words.starts[word_mask], words.ends[word_mask]
        )
        word_ids[word_mask] = word_strings.dictionary_encode().indices
        while len(candidates):
            is_head = W.change_mask(fingerprints[candidates])
            members = candidates[~is_head]
            heads = candidates[is_head][np.cumsum(is_head)[~is_head] - 1]
            member_starts, head_starts = starts[members], starts[heads]
            is_match = np.logical_and.reduce(
                [
                    word_ids[shift:][member_starts] == word_ids[shift:][head_starts]
                    for shift in range(self.width)
                ]
            )
            is_first[members], is_repeat[members] = ~is_match, is_match & (
                sort_keys[members] > sort_keys[heads]
            )
            candidates = members[~is_match]
        return _ClassifiedWindows(
            starts, rows, positions, fingerprints, is_first, is_repeat
        )

    def _spans(
        self,
        keys: pa.RecordBatch,
        windows: _ClassifiedWindows,
        run_firsts: np.ndarray,
        run_lasts: np.ndarray,
    ) -> pa.RecordBatch:
        spans = keys.select(KEY_COLUMNS).take(windows.rows[run_firsts])
        spans = spans.append_column(
            "start", pa.array(windows.positions[run_firsts], pa.int32())
        )
        return spans.append_column(
            "end", pa.array(windows.positions[run_lasts] + self.width, pa.int32())
        )

    def _dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def _build_compression_dict(texts: DataFrame) -> bytes:
    """Train a zstd dictionary for short strings. It only affects compression ratio, so a small sample is enough."""
    sample_rows = (
        texts.where("text IS NOT NULL")
        .select(substring("text", 1, 4000))
        .limit(500)
        .collect()
    )
    content = "\n".join(text for (text,) in sample_rows).encode()
    if len(content) < 4 * _COMPRESSION_DICT_BYTES:
        return b""
    chunks = [content[start : start + 200] for start in range(0, len(content), 200)]
    return zstandard.train_dictionary(
        _COMPRESSION_DICT_BYTES, chunks, k=200, d=8, level=1
    ).as_bytes()


def _document_sort_keys(keys: pa.RecordBatch) -> np.ndarray:
    """Return each row's dense rank by ``doc_id`` (nulls last), then ``text_key``."""
    doc_ids = keys["doc_id"]
    columns = (
        keys["text_key"].to_numpy(),
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    )
    order = np.lexsort(columns)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(W.change_mask(*(column[order] for column in columns)))
    return ranks


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = W.split_words(texts)
    flat_spans = spans.flatten()
    offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = _coverage_mask(
        len(words.starts),
        offsets + flat_spans.field("start").to_numpy(),
        offsets + flat_spans.field("end").to_numpy(),
    )
    word_rows = words.owners()
    run_firsts, run_lasts = (
        indices[is_removed[indices]]
        for indices in W.find_equal_runs(is_removed, word_rows)
    )
    rows = word_rows[run_firsts]

    # Keep the byte ranges between the removed runs, excluding the newline separator after each text.
    text_ends = words.text_bounds[1:] - 1
    run_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_lasts + 1], text_ends[rows]
    )
    boundaries = np.sort(
        np.concatenate(
            [
                [0],
                words.starts[run_firsts],
                run_byte_ends,
                text_ends,
                text_ends[:-1] + 1,
            ]
        )
    )
    n_runs = np.bincount(rows, minlength=len(texts))
    cleaned_texts = pc.binary_join(
        W.to_list_array(
            W.extract_substrings(words.data, boundaries[0::2], boundaries[1::2]),
            n_runs + 1,
        ),
        "",
    )
    removed_ranges = run_firsts - words.bounds[rows], run_lasts + 1 - words.bounds[rows]
    return {
        "text": pc.if_else(texts.is_null(), None, cleaned_texts),
        "n_words": words.counts,
        "n_removed": W.segment_sums(is_removed.astype(np.int64), words.bounds),
        "removed": W.to_list_array(
            pa.StructArray.from_arrays(removed_ranges, ["start", "end"]), n_runs
        ),
    }
