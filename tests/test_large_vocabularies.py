"""Tests that topic projection broadcasts a bounded subset of the topic matrix and still counts every token."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode

from tests.test_notes_models import RECIPE
from wardsight.operators import topic_model
from wardsight.operators.frames import create_local_df
from wardsight.operators.topic_model import TopicModel, topic_sums

SMALL_WEIGHT_LIMIT = 10 * RECIPE.n_topics


@pytest.fixture
def broadcast_weights(monkeypatch) -> list[int]:
    """Spy on F.broadcast and return a list that records the number of topic weights in each broadcast table."""
    sizes, original_broadcast = [], broadcast

    def record_broadcast(df):
        if "weights" in df.columns:
            sizes.append(df.select(explode("weights")).count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    return sizes


@pytest.fixture
def ten_common_terms(monkeypatch):
    monkeypatch.setattr(topic_model, "BROADCAST_WEIGHTS", SMALL_WEIGHT_LIMIT)


def collect_by_admission(df) -> pd.DataFrame:
    return df.toPandas().set_index("hadm_id").sort_index()


def test_broadcast_size_does_not_grow_with_vocabulary(spark, broadcast_weights):
    # Each term encodes its id as letters (a = 0, b = 1, ...), and that id is its weight in every topic.
    notes_df = create_local_df(
        spark, [(1, "b djjjj c b unknown"), (2, "bc")], "hadm_id bigint, text string"
    )
    term_expr = "translate(string(id), '0123456789', 'abcdefghij') AS term"
    for n_terms in (40_000, 80_000):
        model = TopicModel(
            spark.range(n_terms).selectExpr(
                term_expr, "array_repeat(double(id), 35) AS weights"
            ),
            (35,),
        )
        assert sorted(topic_sums(notes_df, model, "hadm_id").collect()) == [
            (1, 1, [40_003] * 35),
            (2, 1, [12] * 35),
        ]
    assert broadcast_weights[0] == broadcast_weights[1] <= 2**20


@pytest.mark.parametrize("without_broadcasts", [False, True])
def test_topic_sums_are_unchanged_when_rare_terms_are_not_broadcast(
    spark, monkeypatch, request, without_broadcasts
):
    weights = [
        ("aa", [64.0, 32.0]),
        ("bb", [16.0, 8.0]),
        ("bb", [1.0, 0.5]),
        ("cc", [2.0, None]),
        ("dd", None),
    ]
    weights += [("ee", [0.25, 4.0]), ("ee", [0.25, 4.0]), (None, [1.0, 1.0])]
    model = TopicModel(
        create_local_df(spark, weights, "term string, weights array<double>"), (2,)
    )
    note_rows = [
        (1, 2, "cc aa cc"),
        (1, 1, "bb ee Aa"),
        (2, 3, None),
        (3, 1, "dd zz"),
        (None, 2, "ee aa"),
        (4, 1, ""),
    ]
    note_rows += [(hadm_id, 1, "cc") for hadm_id in range(10, 40)]
    notes_df = create_local_df(
        spark, note_rows, "hadm_id bigint, copies bigint, text string"
    )
    expected_df = topic_sums(notes_df, model, "hadm_id")
    expected = expected_df.orderBy("hadm_id").collect()

    if without_broadcasts:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(topic_model, "BROADCAST_WEIGHTS", 4)
    actual_df = topic_sums(notes_df, model, "hadm_id")
    assert actual_df.schema == expected_df.schema
    assert actual_df.orderBy("hadm_id").collect() == expected
