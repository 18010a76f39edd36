"""Tests for quality metrics, quantile sketches and adaptive limits."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_dataframe,
    collect_by_doc_id,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    rows_of,
    split_on_whitespace,
)
from wardsight.llm import quality, queries


def reference_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def make_markup_text(seed):
    return generate_text(seed, 100).replace(" ", " <", 40)


def test_metrics_match_reference(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram}",
        f"{ngram} {ngram} a",
        ngram,
        "x\n \nx\n \nx \nx",
        "a|b <c> 5% $ #*&",
        generate_text(0, 19),
    ]
    boundary_texts = [
        " ".join(
            [generate_text(1, 15), generate_text(2, n_filler), generate_text(1, 15)]
        )
        for n_filler in (69, 70)
    ]
    documents = make_documents(texts + boundary_texts) + make_edge_case_documents()
    rows = rows_of(quality.assess_quality(make_dataframe(spark, documents)))
    assert len(rows) == len(documents)
    for row in rows:
        assert reference_metrics(row["text"]).items() <= row.items()
        assert row["kept"] is (not row["base_failed"] and not row["outliers"])


@pytest.mark.parametrize("way", ["broadcast", "as_if_large"])
def test_limits_are_per_source_with_fallback_for_small_groups(spark, request, way):
    if way != "broadcast":
        request.getfixturevalue(way)
    documents = [
        *make_documents(
            [generate_text(seed, 100) for seed in range(700)], source="news"
        ),
        *make_documents(
            [make_markup_text(seed) for seed in range(60)],
            700,
            lang="markup",
            source=None,
        ),
        make_document(800, make_markup_text("x"), source="news"),
        make_document(801, make_markup_text("x"), lang="markup", source=None),
        make_document(802, make_markup_text("x"), lang="markup", source="rare"),
        make_document(803, make_markup_text("x"), lang=None, source="rare"),
        make_document(804, generate_text("x", 100).upper(), source="news"),
    ]
    rows = collect_by_doc_id(quality.assess_quality(make_dataframe(spark, documents)))
    rejected = {
        doc_id: row["outliers"] for doc_id, row in rows.items() if not row["kept"]
    }
    assert rejected == {800: ["symbols"], 803: ["symbols"], 804: ["capitals"]}


def test_merged_sketches_match_full_sketch_and_approximate_exact_quantiles(spark):
    texts = [
        " ".join(word + "z" * (seed % 9) for word in generate_text(seed, 30).split())
        for seed in range(300)
    ]
    metrics_df = quality.add_quality_metrics(
        make_dataframe(spark, make_documents(texts))
    )
    partial_sketches = [
        quality.build_quantile_sketches(metrics_df.filter(predicate))
        for predicate in ("doc_id < 100", "doc_id >= 100")
    ]
    (merged,) = rows_of(
        quality.compute_adaptive_limits(
            partial_sketches[0].union(partial_sketches[1]), reach=1
        )
    )
    assert [merged] == rows_of(
        quality.compute_adaptive_limits(
            quality.build_quantile_sketches(metrics_df), reach=1
        )
    )
    mean_word_lengths = [
        np.mean([len(word) for word in text.split()]) for text in texts
    ]
    assert merged["limits"][:2] == pytest.approx(
        np.quantile(mean_word_lengths, [0.1, 0.9], method="inverted_cdf"), rel=0.01
    )


def test_quality_filter_agrees_with_sample_labels(spark, medium_tables):
    rows = collect_by_doc_id(queries.quality_rules(spark, medium_tables))
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_rows(medium_tables, "labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in labelled_rows
                if is_good and not row["base_failed"]
            ]
        )
        > 0.98
    )
    assert (
        np.mean([row["kept"] for is_good, row in labelled_rows if not is_good]) < 0.05
    )
