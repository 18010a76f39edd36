"""Tests for the conditional random field (CRF) and language identification on held-out texts."""

import itertools
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    make_dataframe,
    collect_by_doc_id,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    rows_of,
    write_corpus,
)
from wardsight.llm import chain_crf, queries
from wardsight.llm.languages import identify_languages, train_tagger


def labelled():
    return [
        make_document(doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40)
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(make_dataframe(spark, labelled()))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 3])
    potentials = rng.random((11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for word_indices in filter(len, np.split(np.arange(11), np.cumsum(lengths))):
        paths = np.array(list(itertools.product(range(3), repeat=len(word_indices))))
        weights = potentials[word_indices, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[word_indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert chain_crf.compute_marginals(
        potentials, transitions, lengths
    ) == pytest.approx(marginals)
    assert chain_crf.compute_expectations(potentials, transitions, lengths)[
        1
    ] == pytest.approx(transition_counts)


def test_segments_code_switched_text_by_language(spark, tagger):
    segments = {
        "south": generate_text("a", 30, "south").upper(),
        "east": generate_text("b", 10, "east"),
        "north": generate_text("c", 60),
    }
    (row,) = rows_of(
        identify_languages(
            make_dataframe(spark, make_documents(["; ".join(segments.values())])),
            tagger,
        )
    )
    assert [
        (passage["lang"], row["text"][passage["start"] : passage["end"]])
        for passage in row["passages"]
    ] == list(segments.items())
    assert (row["lang_pred"], row["score"]) == ("north", pytest.approx(0.6, abs=0.01))


def test_transitions_disambiguate_word_shared_by_two_languages(spark, tagger):
    texts = [
        f"{generate_text('a', 5, lang)} li {generate_text('b', 5, lang)}"
        for lang in ("north", "south")
    ]
    rows = collect_by_doc_id(
        identify_languages(make_dataframe(spark, make_documents(texts)), tagger)
    )
    assert [
        [passage["lang"] for passage in rows[doc_id]["passages"]] for doc_id in (0, 1)
    ] == [["north"], ["south"]]
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_case_rows_and_texts_without_letters(spark, tagger):
    documents = make_edge_case_documents() + make_documents(["😀 — ½ …"])
    rows = rows_of(identify_languages(make_dataframe(spark, documents), tagger))
    assert len(rows) == len(documents)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1)
            if has_letter
            else row["lang_pred"] == "und"
        )
    assert {
        row["lang_pred"] for row in rows if row["doc_id"] in (1010, 1013, 1015)
    } == {"north"}


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0)), ("only", ("only", 1))]
)
def test_tagger_with_zero_or_one_language(spark, lang, expected):
    docs = make_dataframe(spark, make_documents(["some words"], lang=lang))
    assert identify_languages(docs, train_tagger(docs)).select(
        "lang_pred", "score"
    ).collect() == [expected]


def test_training_sample_is_invariant_to_row_order_and_duplicates(spark):
    baseline, reordered = (
        train_tagger(make_dataframe(spark, rows), 5, 100, steps=5)
        for rows in (labelled(), labelled()[::-1] * 2)
    )
    assert (
        np.array_equal(baseline.weights, reordered.weights) and baseline.weights.any()
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id in range(120) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    documents = [
        {**row, "lang": "wrong"} if row["doc_id"] in held_out_ids else row
        for row in labelled()
    ]
    rows = collect_by_doc_id(
        queries.language_id(spark, write_corpus(tmp_path, documents))
    )
    assert {doc_id for doc_id, row in rows.items() if row["held_out"]} == held_out_ids
    assert all(rows[row["doc_id"]]["lang_pred"] == row["lang"] for row in labelled())


def test_held_out_accuracy_on_sample_corpus(spark, medium_tables):
    rows = collect_by_doc_id(queries.language_id(spark, medium_tables))
    held_out_rows = [
        row for row in read_rows(medium_tables) if rows[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [rows[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out_rows]
        )
        > 0.99
    )
