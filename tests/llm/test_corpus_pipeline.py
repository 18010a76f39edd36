"""Tests for the pipeline that turns raw documents into a training mix."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    make_dataframe,
    collect_by_doc_id,
    make_document,
    replace_random_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    rows_of,
    write_corpus,
)
from wardsight.llm.documents import settle

ITEM = generate_text("item", 30)
FOOTER = "Printed on recycled paper."


def make_synthetic_corpus():
    """Build a corpus that exercises every stage. IDs below 100 pass all filters; the rest should be dropped."""
    return [
        *make_documents(f"{generate_text(seed, 120)}\n{FOOTER}" for seed in range(20)),
        *make_documents(
            (generate_text(seed, 120, "south") for seed in range(20)),
            20,
            lang="south",
            source="books",
        ),
        make_document(40, generate_text(40, 200, "south"), lang=None),
        make_document(100, "12345 !!!"),
        make_document(101, generate_text(40, 200, "south"), lang="south"),
        make_document(
            102,
            replace_random_words(generate_text(40, 200, "south"), 2, 0),
            lang="south",
        ),
        make_document(103, f"{generate_text(103, 50)} {ITEM}"),
    ]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [ITEM])
    docs = make_dataframe(spark, make_synthetic_corpus())
    results = {}
    conflicting_columns = {
        name: lit("mine")
        for name in ("score", "lang_pred", "n_lines", "contaminated", "size", "key")
    }
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        docs = settle(
            stage(spark, docs.withColumns(conflicting_columns), data_dir), name
        )
        results[name] = collect_by_doc_id(docs)

    clean_ids = set(range(41))
    assert (
        set(results["language_id"])
        == set(results["line_dedup"])
        == clean_ids | {101, 102, 103}
    )
    assert results["language_id"][40]["lang"] == "south"
    assert [
        doc_id for doc_id, row in results["line_dedup"].items() if FOOTER in row["text"]
    ] == [0]
    assert all(
        row["n_chars"] == len(row["text"]) for row in results["line_dedup"].values()
    )
    assert set(results["jaccard_join"]) == clean_ids | {103}
    assert (
        set(results["benchmark_decontamination"])
        == clean_ids
        >= set(results["source_mix"])
    )
    word_counts = dict(docs.groupBy("source").sum("n_words").collect())
    assert word_counts["books"] / word_counts["web"] == pytest.approx(5 / 2, rel=0.01)


def test_language_id_passes_through_unlabelled_corpus(spark):
    docs = make_dataframe(spark, make_documents(["some words", None], lang=None))
    assert collect_by_doc_id(
        corpus_pipeline.identify_language(spark, docs, "")
    ) == collect_by_doc_id(docs)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    mix_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, make_synthetic_corpus() + make_edge_case_documents(), [ITEM, None]
        ),
    )
    doc_ids = {doc_id for (doc_id,) in mix_df.select("doc_id").distinct().collect()}
    assert {20, 1010, 1014} <= doc_ids and not doc_ids & {
        100,
        101,
        102,
        103,
        1000,
        1001,
        2**62,
    }


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [ITEM]))) == []
