"""Tests for batched word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_on_whitespace
from wardsight.llm import words as W

TEXTS = st.lists(st.none() | st.text("ab é😀\x00\t\n\x0b\r ", max_size=60), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_match_whitespace_split_and_hashes_are_one_to_one(texts):
    words = W.split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        W.extract_substrings(words.data, words.starts, words.ends).to_pylist()
        == expected
    )
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_long_word_hashes_depend_on_chunk_order():
    words = W.split_words(
        pa.array(
            [
                "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc"
            ]
        )
    )
    assert len(set(words.hashes())) == 3


def test_windows_respect_text_boundaries_and_hashes_depend_on_word_order():
    words = W.split_words(pa.array(["a b a b", "a", "b a"]))
    starts = words.window_starts(2)
    assert starts.tolist() == [0, 1, 2, 5]
    ab, ba, ab_again, ba_again = W.window_hashes(words.hashes(), 2)[starts]
    assert ab == ab_again != ba == ba_again


def test_normalized_words_are_lowercased_without_punctuation():
    words = W.split_normalized_words(pa.array(["“Émile’s” 2nd—TRY, (ok)?"]))
    assert W.extract_substrings(words.data, words.starts, words.ends).to_pylist() == [
        "émile",
        "s",
        "2nd",
        "try",
        "ok",
    ]


def test_batch_slices_cover_all_texts_in_order():
    texts = pa.array(["a" * 30, None, "b" * 3, "c" * 3, "d" * 9, ""])
    assert [
        np.arange(6)[batch_slice].tolist()
        for batch_slice in W.iter_batch_slices(texts, 10)
    ] == [[0], [1, 2, 3, 4], [5]]
