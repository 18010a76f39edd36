"""Tests for the window network, its training and pseudo-likelihood document scoring."""

import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import (
    make_dataframe,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
    rows_of,
    split_on_whitespace,
)
from tests.settings import changed_settings, capture_write_plans
from wardsight.llm import pseudo_likelihood, queries, window_network
from wardsight.llm.pseudo_likelihood import (
    TrainingConfig,
    score_corpus,
    score_documents,
    train_model,
)
from wardsight.llm.window_network import WindowNetwork
from wardsight.llm.word_tree import WordTree
from wardsight.operators.frames import create_local_df

SIZES, COUNTS, CLASSES = np.array([[1, 1, 3, 2, 6], [9, 7, 4, 2, 1], [0, 1, 2, 1, 2]])
TREE = WordTree.of(SIZES, COUNTS, CLASSES)
NETWORK = WindowNetwork(
    TREE, reach=2, n_hidden=4, n_own=2, n_hashed_words=3, n_hashed_forks=5
)
WEIGHTS = np.random.default_rng(0).normal(size=len(NETWORK.initial_weights(0)))
TOKENS = np.array([0, 3, 1, 12, 6, 9, 2, 7])
LENGTHS = np.array([5, 0, 1, 2])

SHARDED_TRAINING = TrainingConfig(shard_words=1500, n_steps=60)
SENTENCES = ["red fox runs", "red ant digs", "old dog runs", "old hen digs"]


def story(seed):
    """Generate a text in which predicting each animal word requires both its left and right context."""
    return " ".join(random.Random(seed).choices(SENTENCES, k=12))


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        make_dataframe(spark, make_documents(map(story, range(300)))), SHARDED_TRAINING
    )


def test_log_probabilities_match_masked_token_loop():
    embeddings, hidden_bias, class_weights, class_bias, node_weights = np.split(
        WEIGHTS, [128, 132, 144, 147]
    )
    classes = np.repeat(CLASSES, SIZES)
    input_ids = [
        0,
        1,
        *(
            [2, 3, 5][classes[word]] + word % [1, 2, 2][classes[word]]
            for word in range(2, 13)
        ),
    ]
    expected = []
    for text in np.split(TOKENS, np.cumsum(LENGTHS)):
        padded = [7, 7, *(input_ids[token] for token in text), 7, 7]
        for position, token in enumerate(text):
            context = (
                padded[position : position + 2] + padded[position + 3 : position + 5]
            )
            hidden = np.maximum(
                embeddings.reshape(4, 8, 4)[range(4), context].sum(axis=0)
                + hidden_bias,
                0,
            )
            exp_logits = np.exp(class_weights.reshape(3, 4) @ hidden + class_bias)
            probability = exp_logits[classes[token]] / exp_logits.sum()
            for (branch,) in TREE.climb(token[None], TREE.blocks(token[None])):
                node, side = divmod(branch, 2)
                vector = node_weights.reshape(7, 4)[
                    node if node < 2 else 2 + (node - 2) % 5
                ]
                exp_logits = np.exp(
                    [
                        0,
                        vector @ hidden
                        + TREE.log_odds[min(node, len(TREE.log_odds) - 1)],
                    ]
                )
                probability *= exp_logits[side] / exp_logits.sum()
            expected.append(np.log(probability))
    assert NETWORK.log_probabilities(WEIGHTS, TOKENS, LENGTHS) == pytest.approx(
        expected
    )


def test_word_probabilities_sum_to_one_and_respond_differently_to_context():
    def vocabulary_log_probs(left, right):
        texts = np.array([[left, word, right] for word in range(TREE.n_words)])
        return NETWORK.log_probabilities(
            WEIGHTS, texts.ravel(), np.full(len(texts), 3)
        )[1::3]

    log_probs_a = vocabulary_log_probs(0, 1)
    log_probs_b = vocabulary_log_probs(11, 5)
    assert (np.exp(log_probs_a).sum(), np.exp(log_probs_b).sum()) == pytest.approx(
        (1, 1)
    )
    assert np.diff(np.sort(log_probs_a - log_probs_b)).min() > 1e-6


def test_gradient_matches_finite_differences():
    def loss(weights):
        return -NETWORK.log_probabilities(weights, TOKENS, LENGTHS).mean()

    expected = [
        (loss(WEIGHTS + delta) - loss(WEIGHTS - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(WEIGHTS))
    ]
    assert NETWORK.gradient(WEIGHTS, *NETWORK.pad(TOKENS, LENGTHS)) == pytest.approx(
        expected, abs=1e-6
    )


def test_training_memory_is_limited_to_weights_gradient_moments_and_result():
    tree = WordTree.of(np.array([100, 50_000]), np.array([9, 1]), np.array([0, 1]))
    network = WindowNetwork(
        tree,
        reach=2,
        n_hidden=16,
        n_own=100,
        n_hashed_words=8000,
        n_hashed_forks=30_000,
    )
    weights = network.initial_weights(0)
    tracemalloc.start()
    try:
        network.trained(
            weights,
            np.arange(0, tree.n_words, 100),
            np.array([501]),
            n_steps=3,
            rate=0.03,
            seed=0,
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 5.5 * weights.nbytes


@pytest.mark.parametrize("n_hidden", [3, 4])
def test_chunked_training_matches_adam_on_finite_differences(n_hidden, monkeypatch):
    monkeypatch.setattr(window_network, "_WEIGHTS_AT_ONCE", 7)
    network = replace(NETWORK, n_hidden=n_hidden)
    initial_weights = WEIGHTS[: len(network.initial_weights(0))]

    def loss(weights):
        return -network.log_probabilities(weights, TOKENS, LENGTHS).mean()

    expected, first_moment, second_moment, deltas = (
        initial_weights,
        0,
        0,
        1e-6 * np.eye(len(initial_weights)),
    )
    for step, learning_rate in enumerate([0.03, 0.02, 0.01], start=1):
        gradient = np.array(
            [
                (loss(expected + delta) - loss(expected - delta)) / 2e-6
                for delta in deltas
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected = expected - learning_rate * np.sqrt(1 - 0.99**step) / (
            1 - 0.9**step
        ) * first_moment / (np.sqrt(second_moment) + 1e-4)
    assert network.trained(
        initial_weights, TOKENS, LENGTHS, n_steps=3, rate=0.03, seed=0
    ) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("depth", [2, 18, 40])
def test_tree_path_in_single_block_class_follows_word_index_bits(depth):
    tree = WordTree.of(np.array([1, 2**depth, 1]), np.array([3, 2, 1]), np.arange(3))
    words = np.array([2**depth - 1, 0, 2**depth + 1])
    assert tree.blocks(words).tolist() == [1, 0, 2]
    branches = [branch for (branch,) in tree.climb(words, tree.blocks(words))]
    assert branches == [4 + (2 ** (depth + 1) - 2 >> step) for step in range(depth)]


def test_held_out_texts_are_predicted_from_bidirectional_context(spark, model):
    texts = [
        story(-1),
        story(-1).replace("fox", "ant"),
        story(-1).replace("fox", "dog"),
        story(-1) + " unheard",
    ]
    rows = collect_by_doc_id(
        score_documents(make_dataframe(spark, make_documents(texts)), model)
    )
    assert rows[0]["perplexity"] < 1.05
    assert all(
        rows[doc_id]["log_likelihood"] < rows[0]["log_likelihood"] - 5
        for doc_id in (1, 2, 3)
    )


def test_model_is_independent_of_partitioning(spark, model):
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_model = train_model(
            make_dataframe(
                spark, make_documents(map(story, range(300)))[::-1]
            ).repartition(7),
            SHARDED_TRAINING,
        )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-4)


def test_shard_weights_are_averaged_by_word_count_without_object_hash_aggregate(
    spark, monkeypatch
):
    monkeypatch.setattr(pseudo_likelihood, "_WEIGHTS_PER_ROW", 50)
    plans = capture_write_plans(monkeypatch)
    initial_weights = NETWORK.initial_weights(0)
    texts = np.split(TOKENS, [5, 6])
    rows = [
        (shard, shard, text.astype(np.int32).tobytes(), [])
        for shard, text in enumerate(texts)
    ]
    shards_df = create_local_df(
        spark, rows, "shard int, text_key long, tokens binary, numbers array<long>"
    )
    averaged_weights = pseudo_likelihood._train_phase(
        shards_df, NETWORK, initial_weights, TrainingConfig(n_steps=3), 0
    )
    shard_weights = [
        NETWORK.trained(
            initial_weights, text, np.array([len(text)]), n_steps=3, rate=0.03, seed=0
        )
        for text in texts
    ]
    assert (
        averaged_weights.tolist()
        == np.average(shard_weights, axis=0, weights=[5, 1, 2])
        .astype(np.float32)
        .tolist()
    )
    assert plans and "ObjectHashAggregate" not in "".join(plans)


def test_shuffling_rare_words_of_same_shape_raises_perplexity(spark):
    def generate_phrases(seed):
        return [f"a{i}a b{i}b" for i in random.Random(seed).choices(range(100), k=30)]

    common_text = " ".join(f"c{i}c" for i in range(TrainingConfig.n_inputs))
    trained_model = train_model(
        make_dataframe(
            spark,
            make_documents(
                [common_text] * 150
                + [" ".join(generate_phrases(seed)) for seed in range(200)]
            ),
        )
    )
    texts = [" ".join(generate_phrases(seed)).split() for seed in range(200, 210)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in texts]
    rows = collect_by_doc_id(
        score_documents(
            make_dataframe(spark, make_documents(map(" ".join, texts + shuffled))),
            trained_model,
        )
    )
    assert all(
        2 * rows[doc_id]["perplexity"] < rows[doc_id + 10]["perplexity"]
        for doc_id in range(10)
    )


def test_within_class_priors_are_proportional_to_corpus_word_counts(spark):
    docs_df = make_dataframe(
        spark, make_documents(["a a a b b c d e"] * 3 + ["a a a b b c c f"])
    )
    trained_model = train_model(
        docs_df, TrainingConfig(n_listed=3, n_inputs=1, n_phases=1, n_steps=1)
    )
    untrained_model = replace(
        trained_model, weights=trained_model.network.initial_weights(0)
    )
    tree = trained_model.lexicon.tree
    counts = {"b": 8, "c": 5, "d": 3, "e": 3, "f": 1, "unseen": 1}
    rows = collect_by_doc_id(
        score_documents(make_dataframe(spark, make_documents(counts)), untrained_model)
    )
    probabilities = np.exp(
        [rows[doc_id]["log_likelihood"] for doc_id in range(len(counts))]
    )

    def within_class_prior(word):
        branches = np.array(
            [branch for (branch,) in tree.climb(word, tree.blocks(word))], int
        )
        return np.prod(
            1
            / (
                1
                + np.exp(
                    (-1) ** branches * tree.log_odds.take(branches // 2, mode="clip")
                )
            )
        )

    assert [
        within_class_prior(np.array([word])) for word in (0, 1, 2, 6)
    ] == pytest.approx([1, 8 / 21, 5 / 21, 1 / 21])
    assert probabilities / probabilities.sum() == pytest.approx(
        [count / 21 for count in counts.values()], rel=1e-5
    )


def test_word_counts_are_aggregated_across_batches_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "_COUNTING_RUN_BYTES", 500)
    texts = [*(generate_text(seed % 7, 100) for seed in range(10)), None, "", " "]
    counts_df = pseudo_likelihood._word_counts(
        make_dataframe(spark, make_documents(texts)).repartitionByRange(13, "doc_id")
    )
    expected = Counter(word for text in texts for word in split_on_whitespace(text))
    assert sorted(row["n"] for row in counts_df.collect()) == sorted(expected.values())


def test_scores_are_independent_of_broadcast_vocabulary_size(spark, as_if_large):
    corpus_df = make_dataframe(
        spark,
        make_documents(
            [*(generate_text(seed, 200) for seed in range(40)), "echo echo"]
        ),
    )
    config = TrainingConfig(n_inputs=30, n_phases=1, n_steps=5)
    full_model, split_model = (
        train_model(corpus_df, replace(config, n_listed=n_listed))
        for n_listed in (10**6, 10)
    )
    assert full_model.lexicon.unlisted is None and len(split_model.lexicon.words) == 30
    assert split_model.lexicon.unlisted.count() == len(full_model.lexicon.words) - 30

    results = (
        rows_of(
            score_documents(
                make_dataframe(spark, make_edge_case_documents()), trained_model
            )
        )
        for trained_model in (full_model, split_model)
    )
    expected, actual = (
        sorted((str(row["doc_id"]), row["log_likelihood"]) for row in rows)
        for rows in results
    )
    assert actual == [(doc_id, pytest.approx(score)) for doc_id, score in expected]


def test_score_corpus_matches_separate_training_and_scoring(spark):
    docs_df = make_dataframe(spark, make_edge_case_documents())
    config = TrainingConfig(n_listed=3000, n_phases=1, n_steps=5)
    results = map(
        rows_of,
        (
            score_documents(docs_df, train_model(docs_df, config)),
            score_corpus(docs_df, config),
        ),
    )
    expected, actual = (
        sorted((str(row["doc_id"]), row["log_likelihood"]) for row in rows)
        for rows in results
    )
    assert actual == [(doc_id, pytest.approx(score)) for doc_id, score in expected]


def test_trains_on_edge_cases_and_scores_them_without_truncation(spark):
    docs_df = make_dataframe(spark, make_edge_case_documents())
    rows = rows_of(
        score_documents(docs_df, train_model(docs_df, TrainingConfig(n_steps=20)))
    )
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        assert row["n_words"] == len(split_on_whitespace(row["text"]))
        expected = (
            pytest.approx(np.exp(-row["log_likelihood"] / row["n_words"]))
            if row["n_words"]
            else None
        )
        assert row["perplexity"] == expected and row["log_likelihood"] <= 0


def test_held_out_sample_documents_score_higher_than_shuffled_copies(
    spark, medium_tables
):
    documents = read_rows(medium_tables)
    trained_model = train_model(make_dataframe(spark, documents[:800]))
    texts = [
        split_on_whitespace(row["text"])
        for row in documents[800:]
        if len(set(split_on_whitespace(row["text"]))) > 50
    ]
    shuffled = [random.Random(0).sample(words, len(words)) for words in texts]
    rows = collect_by_doc_id(
        score_documents(
            make_dataframe(spark, make_documents(map(" ".join, texts + shuffled))),
            trained_model,
        )
    )
    scores = np.array(
        [rows[doc_id]["log_likelihood"] for doc_id in range(len(rows))]
    ).reshape(2, -1)
    assert np.mean(scores[0] > scores[1]) > 0.95


def test_every_sample_document_has_finite_perplexity(spark, small_tables):
    rows = rows_of(queries.lm_scores(spark, small_tables))
    assert len(rows) == 200 and all(1 < row["perplexity"] < np.inf for row in rows)
