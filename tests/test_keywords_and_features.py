"""Example-based tests for keywords, term counts, topic features and the stores built on them."""

import math
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from tests.invented import (
    timestamp_at,
    make_edge_case_tables,
    make_dataframes,
    make_notes,
)
from tests.settings import physical_plan
from wardsight.plans import keywords, keywords_sql, topic_features, topic_features_sql
from wardsight.sources.store import StoredTable

MATRIX = {
    "cough": [2.0, 1.0],
    "fever": [0.5, 1.5],
    "ray": [1.0, 0.0],
    "sepsis": [0.0, 0.0],
}


@pytest.fixture
def source(spark):
    notes = make_notes(
        (10, "Fever fever and cough"),
        (10, "fever, B12 x-ray"),
        (10, "the Sepsis"),
        (20, "cough cough"),
        (30, "123 !"),
    )
    weights = [{"term": term, "weights": row} for term, row in MATRIX.items()]
    return make_dataframes(
        spark,
        noteevents=notes,
        stop_words=[{"term": "the"}, {"term": "and"}],
        topic_weights=weights,
    )


def test_keyword_tfidf_is_computed_per_admission(spark, source):
    single_occurrence_score = pytest.approx(1 + math.log(3 / 2))
    assert sorted(
        keywords.admission_keywords(spark, source, n_keywords=3).collect()
    ) == [
        (10, "cough", single_occurrence_score, 2),
        (10, "fever", 3.0, 1),
        (10, "ray", single_occurrence_score, 3),
        (20, "cough", pytest.approx(2 * (1 + math.log(1 / 2))), 1),
    ]


def test_capped_vocabulary_keeps_most_frequent_keywords(spark, source):
    vocabulary_df = keywords.capped_vocabulary(spark, source, max_terms=2)
    assert sorted(vocabulary_df.collect()) == [("cough", 0, 2), ("fever", 1, 1)]


@pytest.mark.parametrize(
    ("lowercase", "first_note", "third_note"),
    [(False, ([0, 1], [1, 1]), ([], [])), (True, ([0, 1], [1, 2]), ([3], [1]))],
)
def test_capitalised_words_are_counted_only_when_lowercasing(
    spark, source, lowercase, first_note, third_note
):
    bags = {
        row.note_id: row[2:]
        for row in keywords.note_bag_of_words(
            spark, source, lowercase=lowercase
        ).collect()
    }
    assert bags == {
        1: first_note,
        2: ([1, 2], [1, 1]),
        3: third_note,
        4: ([0], [2]),
        5: ([], []),
    }


def test_term_counts_do_not_truncate_long_notes(spark):
    source = make_dataframes(
        spark, noteevents=make_notes((1, "ab abc " * 100_000 + "x" * 50_000))
    )
    counts = {
        row.term: row.tf for row in keywords.note_term_counts(spark, source).collect()
    }
    assert counts == {"ab": 100_000, "abc": 100_000, "x" * 50_000: 1}


def test_terms_are_not_shuffled_for_unskewed_admissions(spark, small_tables):
    assert "Exchange" not in physical_plan(
        keywords.note_term_counts(spark, small_tables)
    )
    assert (
        physical_plan(keywords.admission_keywords(spark, small_tables)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_projection_multiplies_counts_by_raw_topic_matrix(spark, source):
    rows = sorted(topic_features.note_topic_projection(spark, source).collect())
    assert [row.feature for row in rows] == [2.5, 2.5, 1.5, 1.5, 0, 0, 4, 2, 0, 0]


def test_topic_mean_supports_many_topics(spark):
    weights = [{"term": "a", "weights": [float(topic) for topic in range(131)]}]
    source = make_dataframes(
        spark,
        noteevents=make_notes((1, "a b a"), (1, None), (2, "b")),
        topic_weights=weights,
    )
    rows = sorted(topic_features.admission_topic_mean(spark, source).collect())
    assert rows == [(1, topic, 2, topic) for topic in range(131)] + [
        (2, topic, 1, 0) for topic in range(131)
    ]


def test_topic_fold_matches_recurrence_for_small_and_large_note_counts(spark):
    values = {
        1: [9],
        2: [9, 0],
        3: [9, 0, 3],
        4: [5] + [0] * 80,
        5: [5] + [0] * 400,
        6: list(range(7)) * 60,
    }
    notes = make_notes(
        *[(hadm_id, "a " * value) for hadm_id in values for value in values[hadm_id]]
    )
    source = make_dataframes(
        spark, noteevents=notes[::-1], topic_weights=[{"term": "a", "weights": [1.0]}]
    )
    expected = {}
    for hadm_id, (acc, *rest) in values.items():
        for value in rest:
            acc = (acc + value) / (len(rest) + 1)
        expected[hadm_id] = acc if acc >= 1e-200 else 0
    pooled = {
        row.hadm_id: row.feature
        for row in topic_features.admission_topic_fold(spark, source).collect()
    }
    assert pooled == pytest.approx(expected, rel=1e-12, abs=0)
    assert pooled[3] == pytest.approx(2)


def test_topic_report_has_one_line_per_topic(spark, tmp_path):
    weights = [
        {"term": term, "weights": [weight, 0.0]}
        for term, weight in [("b", 1.0), ("a", 1.0), ("c", 2.0)]
    ]
    topic_features.topic_report(
        spark, make_dataframes(spark, topic_weights=weights), str(tmp_path), n_terms=2
    )
    (report_path,) = tmp_path.rglob("*.txt")
    assert report_path.read_text().splitlines() == [
        "topic 0: c 0.5, a 0.25",
        "topic 1:",
    ]


def test_overwriting_one_horizon_preserves_other_partitions(spark, awkward, tmp_path):
    initial_rows = topic_features.labelled_feature_store(
        spark, awkward, str(tmp_path), horizons=[12, 24]
    ).collect()
    other_files = sorted(tmp_path.glob("feature_store/hours=12/**/*"))
    rewritten_rows = topic_features.labelled_feature_store(
        spark, awkward, str(tmp_path), horizons=[24]
    ).collect()
    assert sorted(rewritten_rows) == sorted(
        row for row in initial_rows if row.horizon_hours == 24
    )
    assert sorted(tmp_path.glob("feature_store/hours=12/**/*")) == other_files
    assert StoredTable(
        spark, tmp_path / "feature_store/hours=24"
    ).read().count() * 35 == len(rewritten_rows)


def test_refresh_is_idempotent_and_writes_only_changed_admissions(
    spark, awkward, tmp_path
):
    topic_features.late_note_feature_refresh(spark, awkward, str(tmp_path))
    refreshed_df = topic_features.late_note_feature_refresh(
        spark, awkward, str(tmp_path)
    )
    assert_matches_sql(refreshed_df, awkward, topic_features_sql.REFRESHED_FEATURES)
    _, delta_path = sorted(Path(tmp_path, "admission_features").glob("*-delta-*"))
    changed_df = (
        refreshed_df.filter("status <> 'unchanged'").select("hadm_id").distinct()
    )
    assert sorted(
        spark.read.parquet(str(delta_path)).select("hadm_id").collect()
    ) == sorted(changed_df.collect())


def test_incremental_refresh_merges_new_notes(spark, awkward, tmp_path):
    tables = make_edge_case_tables()
    initial_notes = [
        note
        for note in tables["noteevents"]
        if (note["storetime"] or timestamp_at(0)) <= timestamp_at(90)
    ]
    initial_source = make_dataframes(spark, **{**tables, "noteevents": initial_notes})
    topic_features.late_note_feature_refresh(spark, initial_source, str(tmp_path))
    refreshed_df = topic_features.late_note_feature_refresh(
        spark, awkward, str(tmp_path)
    )
    assert_matches_sql(refreshed_df, awkward, topic_features_sql.REFRESHED_FEATURES)


def run_refresh(spark, output_dir, *storetime_hours):
    """Run a refresh on one admission's notes, with feature values 1, 2, 3, ... and the given storetime offsets."""
    notes = make_notes(*[(1, "a " * (i + 1)) for i in range(len(storetime_hours))])
    notes = [
        {**note, "storetime": timestamp_at(hours)}
        for note, hours in zip(notes, storetime_hours, strict=True)
    ]
    source = make_dataframes(
        spark, noteevents=notes, topic_weights=[{"term": "a", "weights": [1.0]}]
    )
    return topic_features.late_note_feature_refresh(
        spark, source, str(output_dir)
    ).collect()


@pytest.mark.parametrize(
    "saved_at", [0, 60, 100, None], ids=["old", "earlier", "equal", "null"]
)
def test_late_arriving_note_is_merged_regardless_of_storetime(
    spark, tmp_path, saved_at
):
    run_refresh(spark, tmp_path, 0, 100)
    assert run_refresh(spark, tmp_path, 0, 100, saved_at) == [(1, 0, 3, 2.0, "updated")]


@pytest.mark.parametrize("last_write", ["merged_notes", "admission_features"])
def test_interrupted_refresh_does_not_lose_or_duplicate_notes(
    spark, tmp_path, last_write
):
    original_write = StoredTable._write

    def write_then_fail(table, *args):
        original_write(table, *args)
        if table.folder.endswith(last_write):
            raise InterruptedError("stopped by the test")

    run_refresh(spark, tmp_path, 0, 100)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", write_then_fail)
        run_refresh(spark, tmp_path, 0, 100, 60)
    assert run_refresh(spark, tmp_path, 0, 100, 60, 100, None) == [
        (1, 0, 5, 3.0, "updated")
    ]


def test_vocabulary_extension_is_idempotent(spark, awkward, tmp_path):
    keywords.vocabulary_extension(spark, awkward, str(tmp_path))
    rerun_df = keywords.vocabulary_extension(spark, awkward, str(tmp_path))
    assert_matches_sql(rerun_df, awkward, keywords_sql.EXTENDED_VOCABULARY)
