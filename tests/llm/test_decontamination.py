"""Tests for benchmark contamination detection and the latent space used for candidate search."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    make_dataframe,
    collect_by_doc_id,
    replace_random_words,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    rows_of,
)
from wardsight.llm import decontamination, latent_space, queries
from wardsight.llm import words as W
from wardsight.llm.decontamination import SearchConfig, find_contamination, weighted_lcs


def make_benchmark(spark, texts):
    return make_dataframe(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
        BENCHMARK_SCHEMA,
    )


def embed_in_random_text(passage, seed):
    return f"{generate_text(('before', seed), seed * 7 % 90)} {passage} {generate_text(('after', seed), seed * 5 % 60)}"


@given(st.text("abc", min_size=1, max_size=7), st.text("abc", min_size=1, max_size=9))
@settings(deadline=None)
def test_weighted_lcs_matches_brute_force(item, text):
    def is_subsequence_of_text(letters):
        remaining = iter(text)
        return all(letter in remaining for letter in letters)

    weights = {"a": 1.0, "b": 2.5, "c": 4.0}
    subsequences = (
        letters
        for size in range(len(item) + 1)
        for letters in itertools.combinations(item, size)
    )
    expected = max(
        sum(map(weights.get, letters))
        for letters in subsequences
        if is_subsequence_of_text(letters)
    )
    matches = np.array(list(item))[:, None] == np.array(list(text))
    assert (
        weighted_lcs(matches, np.array([weights[letter] for letter in item]))
        == expected
    )


def test_randomised_svd_matches_dense_svd(spark):
    rng = random.Random(0)
    terms = [f"t{i}" for i in range(60)]
    topics = [terms[i % 4 * 8 :][:8] for i in range(90)]
    texts = [
        " ".join(rng.choices(topic, k=20) + rng.choices(terms, k=2)) for topic in topics
    ]
    vocabulary = pd.Index(W.split_normalized_words(pa.array(terms)).hashes())
    corpus = make_dataframe(spark, make_documents(texts[:60]))
    items = make_dataframe(spark, make_documents(texts[60:]))
    space = latent_space.fit_latent_space(
        corpus, items, vocabulary, rank=4, fit_passages=1000, seed=0
    )

    counts = np.array(
        [[min(text.split().count(term), 2) for term in terms] for text in texts]
    )
    idf = 1 + np.log(91 / (1 + (counts > 0).sum(axis=0)))
    tfidf = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    tfidf[:60] *= np.sqrt(0.25 * 30 / 60)
    _, singular_values, right_vectors = np.linalg.svd(tfidf)
    actual_vectors = space.term_vectors[:-1] / idf[:, None]
    assert space.singular_values == pytest.approx(singular_values[:4], rel=1e-4)
    assert actual_vectors @ actual_vectors.T == pytest.approx(
        right_vectors[:4].T @ right_vectors[:4], abs=1e-3
    )


def test_pairwise_and_projection_fits_produce_same_space(spark, monkeypatch):
    texts = [generate_text(i, 3 * i) for i in range(40)]
    corpus = make_dataframe(spark, make_documents([*texts, None]))
    items = make_dataframe(spark, make_documents(texts[:12]))
    vocabulary = pd.Index(
        np.unique(W.split_normalized_words(pa.array(texts[:12])).hashes())
    )
    pairwise_space = latent_space.fit_latent_space(
        corpus, items, vocabulary, rank=4, fit_passages=None, seed=0
    )
    monkeypatch.setattr(latent_space, "MAX_PAIRED_TERMS", 0)
    projected_space = latent_space.fit_latent_space(
        corpus, items, vocabulary, rank=4, fit_passages=None, seed=0
    )
    assert pairwise_space.singular_values == pytest.approx(
        projected_space.singular_values, rel=1e-9
    )
    assert np.abs(pairwise_space.term_vectors) == pytest.approx(
        np.abs(projected_space.term_vectors), abs=1e-5
    )


def test_latent_space_is_fitted_on_large_corpus_without_sampling(spark):
    terms = [f"t{i}" for i in range(12)]
    texts = terms[1:] + [f"filler{i}" for i in range(50_000)]
    corpus, items = (
        spark.createDataFrame(pa.table({"text": column}))
        for column in (texts, terms[:1])
    )
    vocabulary = pd.Index(W.split_normalized_words(pa.array(terms)).hashes())
    config = SearchConfig()
    space = latent_space.fit_latent_space(
        corpus, items, vocabulary, config.rank, config.fit_passages, config.seed
    )
    assert space.singular_values == pytest.approx(
        [1] + [np.sqrt(0.25 / len(texts))] * 11, rel=1e-6
    )


def test_flags_quotes_and_paraphrases_but_not_word_overlap(spark):
    item = generate_text("item", 40)
    question = generate_text("question", 40)
    short_item = generate_text("short", 7)
    long_item = generate_text("long", 600)
    paraphrase = " ".join(
        word if i % 2 else "zz" for i, word in enumerate(question.split())
    )
    cases = {
        "quoted": (item, [0]),
        "recased": (item.upper().replace(" ", ",\n"), [0]),
        "reworded": (replace_random_words(item, 10, 0), [0]),
        "both": (f"{item} {short_item}", [0, 2]),
        "paraphrased with the answer": (f"{paraphrase} so it is Forty-Two", [1]),
        "paraphrased without it": (paraphrase, []),
        "only the answer": ("forty two", []),
        "words in another order": (" ".join(sorted(item.split())), []),
        "a phrase": (" ".join(item.split()[:6]), []),
        "part of a short item": (replace_random_words(short_item, 1, 0), []),
        "part of a long item": (" ".join(long_item.split()[300:345]), [3]),
        "a trivial item": ("ka ro", []),
    }
    texts = [
        embed_in_random_text(text, seed)
        for seed, (text, _) in enumerate(cases.values())
    ]
    items = [
        (0, item, None),
        (1, question, "forty two"),
        (2, short_item, ""),
        (3, long_item, None),
        (4, "ka ro", None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    rows = collect_by_doc_id(
        find_contamination(
            make_dataframe(
                spark,
                make_documents(texts + [generate_text(n, 200) for n in range(100)]),
            ),
            benchmark,
        )
    )
    actual = {
        name: [leak["item_id"] for leak in rows.pop(doc_id)["leaks"]]
        for doc_id, name in enumerate(cases)
    }
    assert actual == {name: expected_ids for name, (_, expected_ids) in cases.items()}
    assert not any(row["contaminated"] for row in rows.values())


def test_low_rank_search_has_high_recall_against_exhaustive_search(spark):
    items = [generate_text(("item", i), 15 + i % 40) for i in range(150)]
    paraphrases = [
        replace_random_words(item, i % 4 * len(item.split()) // 12, 0)
        for i, item in enumerate(items)
    ]
    texts = [embed_in_random_text(passage, i) for i, passage in enumerate(paraphrases)]
    docs = make_dataframe(spark, make_documents(texts[::2]))
    benchmark = make_benchmark(spark, items)
    approximate, exhaustive = (
        set(
            find_contamination(docs, benchmark, config)
            .selectExpr("doc_id", "explode(leaks.item_id)")
            .collect()
        )
        for config in (SearchConfig(rank=64), SearchConfig(rank=2, min_cosine=-2))
    )
    assert approximate <= exhaustive and len(exhaustive) == 75
    assert len(approximate) >= 0.98 * len(exhaustive)


def test_finds_all_partial_quotes_and_short_items_in_large_benchmark(spark):
    items = [
        generate_text(("item", i), 5 + i // 2 % 8 if i % 2 else 70) for i in range(1600)
    ]
    offsets = [0 if i % 2 else i // 2 % 58 for i in range(800)]
    quotes = [
        " ".join(items[i].split()[offset : offset + 13])
        for i, offset in enumerate(offsets)
    ]
    docs = make_dataframe(
        spark,
        make_documents(
            embed_in_random_text(quote, i) for i, quote in enumerate(quotes)
        ),
    )
    rows = collect_by_doc_id(find_contamination(docs, make_benchmark(spark, items)))
    missed_ids = [
        i for i in range(800) if i not in [leak["item_id"] for leak in rows[i]["leaks"]]
    ]
    assert Counter("short item" if i % 2 else "partial quote" for i in missed_ids) == {}


def test_handles_edge_case_rows_with_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    items = [
        (1, generate_text("shared", 30)),
        (2, generate_text("long", 180_000)[-200:]),
        (None, generate_text(1015, 20)),
    ]
    benchmark = spark.createDataFrame(
        items * 2 + [(4, None), (5, "?!")], "item_id long, text string"
    )
    rows = rows_of(
        find_contamination(make_dataframe(spark, make_edge_case_documents()), benchmark)
    )
    assert len(rows) == len(make_edge_case_documents())
    leak_counts = Counter(
        (row["doc_id"], leak["item_id"]) for row in rows for leak in row["leaks"]
    )
    assert leak_counts == {
        (-5, 1): 1,
        (2**62, 1): 1,
        (None, 1): 1,
        (1010, 2): 1,
        (1015, None): 3,
    }


def test_finds_item_with_invalid_utf8(spark):
    # Deliberately invalid UTF-8: the item and its answer end with the lead byte of a multi-byte character.
    invalid_utf8_expr = "concat(text, ' ', string(X'E2'))"
    benchmark = make_benchmark(spark, [generate_text("item", 30)]).selectExpr(
        "item_id", f"{invalid_utf8_expr} text", f"{invalid_utf8_expr} answer"
    )
    rows = collect_by_doc_id(
        find_contamination(
            make_dataframe(
                spark,
                make_documents(
                    [embed_in_random_text(generate_text("item", 30), 1), "clean"]
                ),
            ),
            benchmark,
        )
    )
    assert (rows[0]["contaminated"], rows[1]["contaminated"]) == (True, False)


@pytest.mark.parametrize("items", [[], [None, "", "..."]])
def test_benchmark_without_words_flags_nothing(spark, items):
    (row,) = rows_of(
        find_contamination(
            make_dataframe(spark, make_documents(["some text"])),
            make_benchmark(spark, items),
        )
    )
    assert (row["contaminated"], row["leaks"]) == (False, [])


def test_flags_only_sample_documents_that_quote_an_item(spark, medium_tables):
    items = [
        " ".join(item["text"].split()) for item in read_rows(medium_tables, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(row["text"].split()) for row in read_rows(medium_tables)
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = rows_of(queries.benchmark_decontamination(spark, medium_tables))
    assert (
        {row["doc_id"] for row in rows if row["contaminated"]} == expected_ids != set()
    )
