"""Tests that the classifiers converge to the minimum of their objective."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from wardsight.operators import note_blocks, subgradient
from wardsight.operators.frames import create_local_df
from wardsight.operators.sparse_svm import fit_term_weights
from wardsight.operators.svm import SvmTask, fit_svm, fit_svms

FEATURES = ["gender_code", "age_years", "sapsii"]


def make_examples(spark, features, labels):
    return create_local_df(
        spark,
        zip(labels.tolist(), features.tolist(), strict=True),
        "label int, features array<double>",
    )


def make_noisy_dataset(n_rows, n_features, scale):
    """Return noisy labels with non-negative, strongly correlated features that mimic topic features."""
    rng = np.random.default_rng(n_rows)
    features = rng.gamma(2, size=(n_rows, 1)) * (1 + rng.random((n_rows, n_features)))
    labels = (
        features[:, 0] - features[:, 1] + rng.normal(0, 0.4, n_rows) > 0.3
    ).astype(int)
    return features * scale, labels


@pytest.mark.parametrize(
    ("n_rows", "width", "scale"), [(400, 6, 1.0), (400, 6, 1e9), (12, 20, 1e5)]
)
def test_newton_converges_at_any_feature_scale(spark, n_rows, width, scale):
    features, labels = make_noisy_dataset(n_rows, width, scale)
    model = fit_svm(make_examples(spark, features, labels), SvmTask(range(width)))
    assert brute_force.svm_optimality_gap(features, labels, model.weights, 0.01) < 1e-3
    assert model.n_iterations < 25


def test_fit_converges_with_many_duplicate_examples(spark):
    features, labels = (
        np.concatenate([array, *[array[:1]] * 100])
        for array in make_noisy_dataset(200, 3, 50.0)
    )
    model = fit_svm(make_examples(spark, features, labels), SvmTask(range(3)))
    assert brute_force.svm_optimality_gap(features, labels, model.weights, 0.01) < 1e-3


def test_batched_tasks_are_fitted_independently(spark, as_if_large):
    features, labels = make_noisy_dataset(300, 4, np.array([1, 1, 1e4, 0]))
    tasks = [
        SvmTask(range(1, 3), col("features")[0] > 2, penalty=0.1),
        SvmTask(range(4), standardise=True, balance_classes=True),
        SvmTask(range(4), lit(False)),
    ]
    subset_model, balanced_model, empty_model = fit_svms(
        make_examples(spark, features, labels), tasks
    )

    subset = (features[features[:, 0] > 2, 1:3], labels[features[:, 0] > 2])
    assert brute_force.svm_optimality_gap(*subset, subset_model.weights, 0.1) < 1e-3

    sample_weights = 0.5 / np.bincount(labels)[labels]
    penalties = 0.01 * features.var(axis=0, ddof=1)
    hinge_loss = np.maximum(
        0,
        1
        - (2 * labels - 1)
        * (features @ balanced_model.weights + balanced_model.intercept),
    )
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    min_objective = brute_force.minimum_svm_objective(
        design_matrix, labels, np.append(penalties, 0), sample_weights
    )
    assert (
        sample_weights @ hinge_loss + penalties @ np.square(balanced_model.weights) / 2
        < min_objective + 1e-3
    )
    assert balanced_model.weights[3] == 0
    assert empty_model.weights == (0, 0, 0, 0)


@pytest.mark.parametrize("standardise", [False, True])
def test_fit_supports_single_class(spark, standardise):
    features = np.array([[1.0, 5.0], [2.0, 5.0]])
    labels = np.zeros(2, dtype=int)
    model = fit_svm(
        make_examples(spark, features, labels),
        SvmTask(range(2), standardise=standardise),
    )
    assert (features @ model.weights + model.intercept < -0.99).all()


def test_fit_rejects_null_feature(spark):
    examples_df = create_local_df(
        spark, [(1, [1.0, None])], "label int, features array<double>"
    )
    with pytest.raises(ValueError, match="finite"):
        fit_svm(examples_df, SvmTask(range(2)))


@pytest.mark.parametrize("small_histogram", [0, 1000])
def test_two_subgradient_steps_match_hand_computed_weights(
    spark, monkeypatch, small_histogram
):
    monkeypatch.setattr(subgradient, "SMALL_HISTOGRAM_VALUES", small_histogram)
    examples_df = make_examples(
        spark, np.array([[1.0, 0], [0, 1]] * 3), np.array([1, 0] * 3)
    )
    model = subgradient.fit_by_subgradient(examples_df, 2, max_steps=2)
    assert model.weights == pytest.approx((0.850018, -0.850018), abs=1e-6)


def test_subgradient_stops_early_on_convergence(spark):
    model = subgradient.fit_by_subgradient(
        make_examples(spark, np.ones((2, 1)), np.array([1, 0])), 1
    )
    assert (model.weights, model.n_iterations) == ((0,), 2)


def make_sparse_dataset(spark):
    rng = np.random.default_rng(1)
    features = rng.poisson(3 / np.arange(1, 81), (1200, 80)) / 2
    labels = (features @ rng.normal(size=80) + rng.normal(size=1200) > 0).astype(int)
    entries = [
        (int(row), int(column), features[row, column])
        for row, column in np.argwhere(features)
    ]
    values_df = create_local_df(
        spark, entries, "hadm_id bigint, term_id bigint, value double"
    )
    return (
        features,
        labels,
        create_local_df(spark, enumerate(labels.tolist()), "hadm_id bigint, label int"),
        values_df,
    )


@pytest.mark.parametrize("n_blocks", [1, 4, 32])
def test_sparse_fit_converges_for_any_block_count(spark, monkeypatch, caplog, n_blocks):
    monkeypatch.setattr(note_blocks, "block_count", lambda _: n_blocks)
    features, labels, *input_dfs = make_sparse_dataset(spark)
    weights = np.array(
        [weight for _, weight in sorted(fit_term_weights(*input_dfs, 500).collect())]
    )
    assert brute_force.svm_optimality_gap(features, labels, weights, 0.01) < 2e-4
    assert "converged" not in caplog.text


def test_sparse_fit_logs_non_convergence_at_iteration_limit(spark, caplog):
    fit_term_weights(*make_sparse_dataset(spark)[2:], 3)
    assert "had not converged after 3 iterations" in caplog.text
