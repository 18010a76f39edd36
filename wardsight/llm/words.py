"""Tokenize and hash batches of text inside a task without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in batches of about this size to keep a task's temporary arrays small.
BATCH_BYTES = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, stored as byte ranges of ``data``, where each text ends with a newline.

    Text i spans bytes ``text_bounds[i]:text_bounds[i + 1]`` and words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return owners(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Factorize the words into codes, distinct hashes and the index of one occurrence of each hash."""
        codes, hashes = pd.factorize(self.hashes())
        example_indices = np.empty(len(hashes), np.int64)
        example_indices[codes] = np.arange(len(codes))
        return codes, hashes, example_indices

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ~between(data, b"\t", b"\r")


def between(data: np.ndarray, lower: bytes, upper: bytes) -> np.ndarray:
    """Return a mask of the bytes between ``lower`` and ``upper``, inclusive."""
    return (data >= ord(lower)) & (data <= ord(upper))


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the newline-terminated texts as UTF-8 bytes, along with their offsets. Nulls are treated as empty."""
    joined = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    bounds = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1).astype(
        np.int64
    )
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space
) -> TokenizedTexts:
    """Split texts into maximal runs of bytes matching ``is_word_byte``, which must not match newlines."""
    data, text_bounds = encode_texts(texts)
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def split_normalized_words(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Split texts into lowercase words, dropping ASCII punctuation and typographic quotes, dashes and spaces."""

    def is_word_byte(data: np.ndarray) -> np.ndarray:
        mask = between(data, b"a", b"z") | (data >= 0x80)
        lead_positions = np.flatnonzero(data == 0xE2)
        general_punctuation = lead_positions[data[lead_positions + 1] == 0x80]
        mask[general_punctuation[:, None] + np.arange(3)] = False
        return mask | between(data, b"0", b"9") if digits else mask

    return split_words(pc.utf8_lower(texts), is_word_byte)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (
        splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) >> 3
    steps = positions_in_segments(n_extra_chunks) + 1
    spans = np.repeat(long_spans, n_extra_chunks)
    chunks = (
        uint64_view[starts[spans] + 8 * steps]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - 8 * steps, 8)]
    )
    hashes[long_spans] += segment_sums(
        splitmix64(chunks + steps.astype(np.uint64) * _HASH_MULTIPLIER),
        offsets_from_counts(n_extra_chunks),
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes, indexed by start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that maps nearby inputs to uncorrelated outputs."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges as strings. The ranges must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]).ravel(), len(data)).astype(
        np.int32
    )
    with_gaps = pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def count_code_points(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the code points in each range of UTF-8 bytes."""
    continuations = np.flatnonzero(between(data, b"\x80", b"\xbf"))
    return (
        ends
        - starts
        - np.searchsorted(continuations, ends)
        + np.searchsorted(continuations, starts)
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal rows."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.append(starts, len(columns[0]))[1:] - 1


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    sorted_values = np.sort(values)
    return pc.is_in(
        pa.array(values), pa.array(sorted_values[~change_mask(sorted_values)])
    ).to_numpy(zero_copy_only=False)


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_segments(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the segment lengths."""
    return concat_ranges(0, counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all i."""
    bounds = offsets_from_counts(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows in each of the segments that make up ``values``. Empty segments sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        offsets_from_counts(counts).astype(np.int32), values
    )


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices for consecutive batches of whole texts, each at most ``batch_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(offsets_from_counts(sizes)[:-1] // batch_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
