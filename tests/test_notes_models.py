"""End-to-end tests for models trained on notes, using synthetic tables with a known signal."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.invented import make_synthetic_study, words
from wardsight.plans.recipe import Recipe
from wardsight.streaming import models

RECIPE = Recipe(n_topics=6, topic_iterations=20)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def early_note_tokens(hours=24) -> dict[int, list[list[str]]]:
    """Return the vocabulary tokens of each admission's early notes. Each synthetic admission has one stay."""
    tables, tokens = make_synthetic_study(), {}
    stays = {stay["hadm_id"]: stay for stay in tables["icustays"]}
    for note in tables["noteevents"]:
        stay = stays[note["hadm_id"]]
        if (
            note["charttime"]
            < stay["intime"] + timedelta(hours=hours)
            < stay["outtime"]
        ):
            tokens.setdefault(note["hadm_id"], []).append(
                [word for word in note["text"].split() if word != "the"]
            )
    return tokens


def assert_feature_sums(pdf, train_hadm_ids):
    """Assert that each token adds its term's corpus count to a note's feature sum, regardless of the topics."""
    tokens = early_note_tokens()
    corpus_counts = Counter(
        word for hadm_id in train_hadm_ids for note in tokens[hadm_id] for word in note
    )
    expected = [
        np.mean([sum(corpus_counts[word] for word in note) for note in tokens[hadm_id]])
        for hadm_id in sorted(tokens)
    ]
    assert list(pdf.index) == sorted(tokens)
    np.testing.assert_allclose(np.stack(pdf.features).sum(axis=1), expected, rtol=1e-10)


def assert_evaluation_metrics(pdf):
    test_pdf = pdf[pdf.split == "test"]
    np.testing.assert_allclose(
        pdf.auroc, brute_force.brute_force_auroc(test_pdf.score, test_pdf.label)
    )
    assert pdf.auroc.min() > 0.75


def assert_optimal_fit(pdf):
    """Assert that the scores are linear in the features and the weights are optimal for the training set."""
    features = np.stack(pdf.features)
    is_training = (pdf.split == "train").to_numpy()
    weights = np.linalg.lstsq(features, pdf.score, rcond=None)[0]
    np.testing.assert_allclose(features @ weights, pdf.score, atol=1e-7)
    training_data = features[is_training], pdf.label.to_numpy()[is_training]
    assert brute_force.svm_optimality_gap(*training_data, weights, 0.01) < 1e-3
    assert_evaluation_metrics(pdf)


@pytest.mark.parametrize(
    "settings", [{"hours": 0}, {"pooling": "max"}, {"solver": "guess"}, {"penalty": 0}]
)
def test_pipeline_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Recipe(**settings)
