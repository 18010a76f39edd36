"""Tests for topic models, using a dense reference implementation and synthetic notes with known topics."""

from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_table
from tests.invented import make_edge_case_tables, make_dataframes, make_synthetic_study
from tests.settings import changed_settings
from wardsight.operators import cohort, keywords, lda, note_blocks, vocabulary
from wardsight.operators.topic_model import TopicModel, folded_features
from wardsight.plans.recipe import Recipe
from wardsight.session import run_concurrently
from wardsight.sources.scratch import materialise
from wardsight.sources.tables import Tables


@pytest.fixture(scope="module")
def stored():
    """Return the term count matrix of the edge-case notes and the weights of the edge-case topic model."""
    tables = make_edge_case_tables()
    notes = sorted(tables["noteevents"], key=lambda note: note["row_id"])
    model = tables["topic_weights"]
    terms, weights = zip(
        *sorted((row["term"], row["weights"]) for row in model), strict=True
    )
    return brute_force.count_matrix([note["text"] for note in notes], terms), np.array(
        weights
    )


def collect_matrix(df, width=35):
    return np.array([row[-1] for row in sorted(df.collect())]).reshape(-1, width)


def test_weighted_notes_match_duplicated_notes(spark, as_if_large):
    rows = make_edge_case_tables()
    rows["icustays"] += [{**rows["icustays"][0], "row_id": 1000 + i} for i in range(5)]
    tables = Tables(spark, make_dataframes(spark, **rows))
    model = TopicModel.from_table(tables.topic_weights)
    term_ids = vocabulary.assign_term_ids(model.matrix.select("term"))
    duplicated_df = materialise(cohort.early_notes(tables.notes, tables.stays), "pairs")
    weighted_df = Recipe().observed_notes(tables)
    transforms = [
        lambda notes: keywords.term_scores(notes, tables.stop_words),
        lambda notes: vocabulary.build_vocabulary(
            notes, tables.stop_words, n_keywords=4
        ),
        lambda notes: vocabulary.mean_term_counts(notes, term_ids),
        lambda notes: folded_features(notes, model).selectExpr(
            "hadm_id", "n_notes", "posexplode(features)"
        ),
        lambda notes: lda.refit_topics(notes, model, iterations=2).entries(),
    ]

    def assert_same_result(transform):
        assert_same_table(
            transform(weighted_df).toArrow(), transform(duplicated_df).toArrow()
        )

    assert weighted_df.count() < duplicated_df.count() / 2
    run_concurrently(
        spark, *[partial(assert_same_result, transform) for transform in transforms]
    )


@pytest.mark.parametrize(
    ("n_blocks", "broadcast_threshold", "iterations"),
    [(1, "10m", 50), (4, "10m", 50), (16, "10m", 8), (16, "-1", 8)],
)
def test_fit_matches_dense_em_regardless_of_partitioning(
    spark, study_tables, monkeypatch, n_blocks, broadcast_threshold, iterations
):
    monkeypatch.setattr(note_blocks, "block_count", lambda _: n_blocks)
    tables = Tables(spark, study_tables)
    notes = tables.notes.repartition(n_blocks + 1, "text")
    terms = Recipe().vocabulary(tables.notes, tables.stop_words)
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        model = lda.fit_topics(notes, terms, [4], iterations).model
    terms, _, weights = zip(*sorted(model.matrix.collect()), strict=True)
    counts = brute_force.count_matrix(
        [note["text"] for note in make_synthetic_study()["noteevents"]], terms
    )
    expected = brute_force.fit_em_weights(
        counts, brute_force.random_initial_weights(terms, 4, 11), iterations
    )
    np.testing.assert_allclose(weights, expected, rtol=1e-9)
