"""Tests for the resource usage of multi-block iterations: collected data, shuffle files and peak memory."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.invented import make_synthetic_study
from wardsight.operators import lda, note_blocks, skew
from wardsight.operators.block_sums import BlockSums
from wardsight.operators.frames import create_local_df
from wardsight.operators.token_spreading import TokenTopicAllocator
from wardsight.sources.tables import Tables


@pytest.fixture
def study(spark, study_tables):
    """Return the synthetic notes, their vocabulary, its sorted terms and the document-term count matrix."""
    texts = [note["text"] for note in make_synthetic_study()["noteevents"]]
    terms = sorted({word for text in texts for word in text.split() if word.isalpha()})
    vocabulary_df = create_local_df(spark, zip(terms), "term string")
    return (
        Tables(spark, study_tables).notes,
        vocabulary_df,
        terms,
        brute_force.count_matrix(texts, terms),
    )


def reference_weights(terms, counts, n_topics, seed, iterations):
    return brute_force.fit_em_weights(
        counts, brute_force.random_initial_weights(terms, n_topics, seed), iterations
    )


def collect_weights(fit):
    return np.array([row.weights for row in sorted(fit.model.matrix.collect())])


def test_total_collected_bytes_stay_below_broadcast_threshold(study, monkeypatch):
    notes_df, vocabulary_df, terms, counts = study
    collected = []
    original_to_arrow = type(notes_df).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(notes_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(note_blocks, "block_count", lambda _: 3)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    fit = lda.fit_topics(notes_df, vocabulary_df, [4], iterations=4)
    assert sum(table.nbytes for table in collected) < skew.BROADCAST_BYTES
    np.testing.assert_allclose(
        collect_weights(fit), reference_weights(terms, counts, 4, 11, 4), rtol=1e-9
    )


def test_models_are_fitted_sequentially_and_stale_shuffle_files_are_removed(
    spark, study, monkeypatch
):
    notes_df, vocabulary_df, terms, counts = study
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    widths = []
    new_shuffle_counts = []
    original_iterate = BlockSums.iterate

    def get_shuffle_ids():
        return set(
            re.findall(
                r"shuffle_(\d+)_", disk_block_manager.getAllFiles().mkString(" ")
            )
        )

    def spy_iterate(block_sums, step, max_steps):
        widths.append(block_sums.width)
        initial_shuffle_ids = get_shuffle_ids()
        return original_iterate(
            block_sums,
            step,
            max_steps,
            lambda _: new_shuffle_counts.append(
                len(get_shuffle_ids() - initial_shuffle_ids)
            ),
        )

    monkeypatch.setattr(BlockSums, "iterate", spy_iterate)
    monkeypatch.setattr(note_blocks, "block_count", lambda _: 9)
    fit = lda.fit_topics(notes_df, vocabulary_df, [2, 3], iterations=3)
    assert widths == [2, 3]

    # Allow one shuffle for the initial totals and two for the current step.
    assert max(new_shuffle_counts) <= 1 + 2
    expected = [
        reference_weights(terms, counts, 2, 11, 3),
        reference_weights(terms, counts, 3, 12, 3),
    ]
    np.testing.assert_allclose(collect_weights(fit), np.hstack(expected), rtol=1e-9)


def random_entries(n_notes, terms_per_note):
    """Generate sparse document-term entries in which every note has term 0 plus random other terms."""
    note_ids = np.arange(n_notes).repeat(terms_per_note)
    increments = np.random.default_rng(0).integers(1, 9, (n_notes, terms_per_note))
    term_ids = (increments.cumsum(axis=1) - increments).ravel()
    ones = np.ones(len(note_ids), np.int64)
    return pa.table(
        {
            "block": ones,
            "note_id": note_ids,
            "term_id": term_ids,
            "copies": ones,
            "count": increments.ravel() * 1.0,
        }
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_building_block_uses_less_memory_than_its_entries():
    entries = random_entries(5_000, 40)
    assert (
        measure_peak_memory(lambda: note_blocks._build_block_row(entries))
        < entries.nbytes
    )


def test_topic_allocation_avoids_copying_entries_and_sums_terms_across_tiles():
    block = note_blocks.Block.of(
        note_blocks._build_block_row(random_entries(9_000, 40))
    )
    rng = np.random.default_rng(1)
    term_weights = rng.random((len(block.terms), 3))
    note_weights = rng.random((len(block.notes), 3))
    assert (
        measure_peak_memory(
            lambda: TokenTopicAllocator(block).spread(term_weights, note_weights)
        )
        < 3 * block.counts.nbytes
    )

    counts = np.zeros((len(note_weights), len(term_weights)))
    counts[block.rows, block.columns] = block.counts
    ratios, (term_sums, note_sums, _) = counts / (
        note_weights @ term_weights.T
    ), TokenTopicAllocator(block).spread(term_weights, note_weights)
    np.testing.assert_allclose(
        term_sums, ratios.T @ note_weights * term_weights, rtol=1e-12
    )
    np.testing.assert_allclose(
        note_sums, ratios @ term_weights * note_weights, rtol=1e-12
    )
