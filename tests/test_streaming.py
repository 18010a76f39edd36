"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.comparing import assert_matches_sql
from tests.invented import (
    append_parquet_file,
    make_malformed_exports,
    make_edge_case_tables,
    make_notes,
    write_tables,
)
from wardsight.plans import cohorts_sql, ingestion_sql, keywords_sql
from wardsight.sources import store
from wardsight.sources.buckets import BucketedTable
from wardsight.sources.exports import ExportError
from wardsight.sources.store import StoredTable
from wardsight.sources.tables import Source
from wardsight.streaming import feeds, feeds_sql, models, models_sql
from wardsight.streaming.runner import TriggerConfig


def run_and_stop_before_commit(run):
    """Run a stream and fail it right after its next write, before Spark commits the micro-batch."""
    original_write = StoredTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_write", write_then_fail)
        run()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (feeds.stream_first_stays, "icustays", cohorts_sql.FIRST_ICU_STAYS),
        (feeds.stream_early_notes, "noteevents", feeds_sql.ROUTED_NOTES),
        (feeds.stream_note_feed_windows, "noteevents", feeds_sql.DAILY_FEED),
        (models.stream_admission_keywords, "noteevents", keywords_sql.KEYWORDS),
        (models.stream_risk_scores, "noteevents", models_sql.RISK_SCORES),
    ],
    ids=["first stays", "early notes", "feed", "keywords", "risk scores"],
)
def test_stream_matches_batch_with_out_of_order_rows_and_restart(
    spark, tmp_path, job, table, statement
):
    tables = make_edge_case_tables()
    rows = random.Random(1).sample(tables[table], len(tables[table]))
    folder = write_tables(tmp_path / "in", **{**tables, table: rows[0::3]})
    run = partial(
        job, spark, folder, str(tmp_path / "out"), TriggerConfig(files_per_batch=1)
    )
    run()
    append_parquet_file(folder, table, rows[1::3])
    append_parquet_file(folder, table, rows[2::3])
    run_and_stop_before_commit(run)
    assert_matches_sql(run(), folder, statement)


def test_exports_are_ingested_incrementally(spark, awkward, tmp_path):
    (tmp_path / "in").mkdir()
    run = partial(
        feeds.stream_note_dump_ingest,
        spark,
        Source({}, exports=str(tmp_path / "in")),
        str(tmp_path / "out"),
    )
    assert run().isEmpty()
    for name, lines in reversed(make_malformed_exports().items()):
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
        if name.startswith("b"):
            run_and_stop_before_commit(run)
    assert_matches_sql(run(), awkward, ingestion_sql.PARSED_NOTES)


def test_multipart_export_is_rejected_when_files_per_batch_is_set(
    spark, tmp_path, caplog
):
    (tmp_path / "in" / "file_name=a").mkdir(parents=True)
    (tmp_path / "in" / "_hidden.txt").write_text("")
    lines = make_malformed_exports()["a.txt"]
    for name, part in {"part-1": lines[:4], "part-2": lines[4:]}.items():
        (tmp_path / "in" / "file_name=a" / name).write_text("\n".join(part) + "\n")
    run = partial(
        feeds.stream_note_dump_ingest, spark, Source({}, exports=str(tmp_path / "in"))
    )
    with pytest.raises(ExportError, match="in parts"):
        run(str(tmp_path / "out"), TriggerConfig(files_per_batch=1))
    assert run(str(tmp_path / "out")).count() == 6
    assert "_hidden.txt is not ingested" in caplog.text


def test_stream_with_interval_trigger_runs_until_stopped(spark, tmp_path):
    stays = make_edge_case_tables()["icustays"]
    folder = write_tables(tmp_path / "in", icustays=stays[1::2])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            feeds.stream_first_stays,
            spark,
            folder,
            str(tmp_path / "out"),
            TriggerConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet_file(folder, "icustays", stays[0::2])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), folder, cohorts_sql.FIRST_ICU_STAYS)


def test_term_entering_top_keywords_retains_earlier_counts(spark, tmp_path):
    first, second = make_notes(
        (1, "fever fever fever cough cough"), (1, "cough cough cough cough")
    )
    folder = write_tables(tmp_path / "in", noteevents=[first])
    run = partial(
        models.stream_admission_keywords,
        spark,
        folder,
        str(tmp_path / "out"),
        n_keywords=1,
    )
    assert [row.term for row in run().collect()] == ["fever"]
    append_parquet_file(folder, "noteevents", [second])
    assert run().collect() == [(1, "cough", pytest.approx(6 * (1 + np.log(2 / 3))), 1)]


def test_keyword_stream_prunes_and_compacts_buckets(spark, tmp_path, monkeypatch):
    reads = []
    original_folders = BucketedTable.folders
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    monkeypatch.setattr(
        BucketedTable,
        "folders",
        lambda *args: reads.append(original_folders(*args)) or reads[-1],
    )
    notes = make_notes(*[(1 + i % 2, "fever " + "cough " * i) for i in range(8)])
    folder = write_tables(tmp_path / "in", noteevents=notes[:1])
    for note in notes[1:]:
        append_parquet_file(folder, "noteevents", [note])
    result = models.stream_admission_keywords(
        spark, folder, str(tmp_path / "out"), TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result, folder, keywords_sql.KEYWORDS)
    buckets = [{path.rpartition("=")[2] for path in paths} for paths in reads]
    assert (
        max(map(len, reads)) == 2
        and max(map(len, buckets)) == 1
        and len(set.union(*buckets)) == 2
    )


def test_topic_model_decays_and_updates_exactly_once_per_batch(spark, tmp_path):
    tables = make_edge_case_tables()
    batches = [tables["noteevents"][:100], tables["noteevents"][100:]]
    model = tables["topic_weights"]
    folder = write_tables(tmp_path / "in", noteevents=batches[0], topic_weights=model)
    run = partial(
        models.stream_topic_model_update,
        spark,
        folder,
        str(tmp_path / "out"),
        half_life_notes=200,
    )
    run_and_stop_before_commit(run)
    append_parquet_file(folder, "noteevents", batches[1])

    terms, weights = zip(
        *sorted((row["term"], row["weights"]) for row in model), strict=True
    )
    weights = np.array(weights)
    for batch in batches:
        counts = brute_force.count_matrix([note["text"] for note in batch], terms)
        mixtures = brute_force.infer_topic_mixtures(counts, weights)
        allocations = brute_force.allocate_tokens_to_topics(
            counts, brute_force.term_probabilities(weights), mixtures
        )
        weights = weights * 0.5 ** (len(batch) / 200) + allocations.sum(axis=0)
    np.testing.assert_allclose(
        [row.weight for row in sorted(run().collect())], weights.ravel(), rtol=1e-9
    )
