"""Tests for token counting against the unigram models of Hugging Face Tokenizers and SentencePiece."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpora import (
    make_dataframe,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    read_rows,
    rows_of,
)
from wardsight.llm import queries, token_counting
from wardsight.llm.token_counting import PieceCounter, UnigramVocabulary, count_tokens

# A small set of possible pieces and integer scores make ties common.
PIECES = st.text("abé▁", min_size=1, max_size=4)
SCORES = st.dictionaries(
    PIECES, st.integers(-4, -1).map(float), min_size=1, max_size=14
)
TEXTS = st.text("abé▁😀", min_size=1, max_size=25)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return UnigramVocabulary.from_sentencepiece(model_file)


def make_unigram_model(scores, byte_fallback):
    reserved = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    return Unigram([*reserved, *scores.items()], unk_id=0, byte_fallback=byte_fallback)


def make_sentencepiece_model(scores, base_model_file=None):
    """Build a unigram model with the given scores, using the settings of `base_model_file` or minimal defaults."""
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    if base_model_file:
        model.ParseFromString(base_model_file.read_bytes())
    else:
        model.normalizer_spec.add_dummy_prefix = (
            model.normalizer_spec.remove_extra_whitespaces
        ) = False
        model.pieces.add(piece="<unk>", type="UNKNOWN")
        for piece in scores:
            model.pieces.add(piece=piece)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for entry in model.pieces:
        entry.score = scores.get(entry.piece, 0)
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0, "c": -9.0}
    assert PieceCounter(UnigramVocabulary(scores)).count("abcd") == len(
        ["a", "b", "cd"]
    )
    assert PieceCounter(UnigramVocabulary({**scores, "cd": -2.5})).count("abcd") == len(
        ["abc", "d"]
    )


@given(SCORES, TEXTS, st.booleans())
@settings(deadline=None, max_examples=1000)
def test_counts_match_hugging_face_tokenizers(scores, text, byte_fallback):
    counter = PieceCounter(UnigramVocabulary(scores, byte_fallback=byte_fallback))
    assert counter.count(text) == len(
        make_unigram_model(scores, byte_fallback).tokenize(text)
    )


@given(SCORES, TEXTS)
@settings(deadline=None, max_examples=300)
def test_counts_match_sentencepiece(scores, text):
    assert PieceCounter(UnigramVocabulary(scores)).count(text) == len(
        make_sentencepiece_model(scores).encode(text)
    )


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(token_counting, "_REMEMBERED_WORDS", 3)
    counter = PieceCounter(UnigramVocabulary({"▁": -1.0, "a": -1.0}))
    text = "".join("▁" + "a" * length for length in range(1, 60))
    assert counter.count(text) == len(text) and len(counter) <= 3


def test_counts_edge_cases_with_public_vocabulary(spark, vocabulary):
    model = make_unigram_model(vocabulary.scores, byte_fallback=True)
    documents = (
        make_documents(["Hello,   world! ", "  indented\n\tcode", "日本語 𓀀"])
        + make_edge_case_documents()
    )
    rows = rows_of(count_tokens(make_dataframe(spark, documents), vocabulary))
    assert len(rows) == len(documents)
    for row in rows:
        assert row["n_tokens"] == (
            len(model.tokenize("▁" + row["text"].replace(" ", "▁")))
            if row["text"]
            else 0
        )


def test_sample_corpus_counts_match_both_libraries(
    spark, small_tables, model_file, vocabulary
):
    hf_model = make_unigram_model(vocabulary.scores, byte_fallback=True)
    sentencepiece_model = make_sentencepiece_model(vocabulary.scores, model_file)
    rows = collect_by_doc_id(queries.token_counts(spark, small_tables))
    for row in read_rows(small_tables):
        n_tokens = rows[row["doc_id"]]["n_tokens"]
        text = row["text"]
        assert (
            n_tokens
            == len(hf_model.tokenize(vocabulary.normalise(text)))
            == len(sentencepiece_model.encode(text))
        )
