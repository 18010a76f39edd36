"""Tests for reading, validating and storing tables."""

import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparing import assert_matches_sql
from tests.invented import make_dataframes
from wardsight.operators.frames import create_local_df
from wardsight.plans import cohorts, cohorts_sql, data_quality
from wardsight.session import run_concurrently
from wardsight.sources import scratch, store
from wardsight.sources.database import Database
from wardsight.sources.files import exists
from wardsight.sources.schemas import CLINICAL_TABLES, SchemaError, conform_to_schema
from wardsight.sources.store import StoredTable
from wardsight.sources.tables import MissingTableError, Source, Tables


def pairs(spark, *rows):
    return create_local_df(spark, rows, "key int, value string")


def test_replace_supersedes_old_version_without_deleting_it(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    previous_df = table.replace(pairs(spark, (1, "a")))
    table.replace(pairs(spark, (2, "b")))
    assert StoredTable(spark, tmp_path).read().collect() == [(2, "b")]
    assert previous_df.collect() == [(1, "a")]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "00000001-full"
    ]


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["key"])
    table.merge(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.merge(pairs(spark, (1, "e"), (None, "f"), (None, "g")))
    assert sorted(row.value for row in table.read().collect()) == ["c", "e", "f", "g"]
    assert sorted(
        row.value for row in table.read_matching(pairs(spark, (None, "x"))).collect()
    ) == ["f", "g"]


def test_batch_merge_is_idempotent_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = StoredTable(spark, tmp_path, ["key"])
    for batch_id in ("first/1", "second", "third", "first/1"):
        table.merge(pairs(spark, (1, batch_id)), batch_id)
    assert table.read().collect() == [(1, "third")]
    assert len(table.superseded_folders()) == 3


@pytest.mark.parametrize("key", [[], ["key"]], ids=["appended", "upserted"])
def test_compaction_limits_active_folder_count(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = StoredTable(spark, tmp_path, key)
    rows = [(i % 5, str(i)) for i in range(14)]
    table.replace(pairs(spark, *rows[:1]))
    for row in rows[1:]:
        table.merge(pairs(spark, row), row[1])
    assert len(list(tmp_path.iterdir())) - len(table.superseded_folders()) == 4
    assert sorted(table.read().collect()) == sorted(dict(rows).items() if key else rows)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.merge(pairs(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(2).selectExpr(
                "int(id) AS key", "string(raise_error('stopped')) AS value"
            ),
            "next",
        )
    assert table.read().collect() == [(1, "a")]
    table.merge(pairs(spark, (2, "b")), "next")
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialise(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_folder = scratch.create_scratch_folder(spark, "outside")
    with scratch.scratch_scope():
        (inner_folder,) = run_concurrently(
            spark, lambda: scratch.create_scratch_folder(spark, "inside")
        )
        assert exists(spark, inner_folder)
    assert exists(spark, outer_folder)
    assert not exists(spark, inner_folder)


def test_scratch_scope_deletes_its_checkpoints(spark):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    outer_df = scratch.checkpoint(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        inner_df = scratch.checkpoint(outer_df)
        assert set(checkpoint_dir.iterdir()) - paths_before and inner_df.count() == 3
    assert set(checkpoint_dir.iterdir()) <= paths_before and outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_schema_accepts_narrower_types_and_uppercase_names(spark):
    stays = spark.sql(
        "SELECT 1 ROW_ID, 2S subject_id, 3 hadm_id, DATE'2201-01-01' intime, now() outtime"
    )
    dtypes = [dtype for _, dtype in conform_to_schema(stays, "icustays").dtypes]
    assert dtypes == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "timestamp_ntz",
        "timestamp_ntz",
    ]


def test_schema_error_lists_all_invalid_columns(spark):
    source = make_dataframes(spark, **{name: [] for name in CLINICAL_TABLES})
    source["icustays"] = (
        source["icustays"].drop("intime").withColumn("hadm_id", lit("7"))
    )
    with pytest.raises(
        SchemaError,
        match=r"'icustays'.*'hadm_id' is string but must be bigint.*'intime'.*is missing",
    ):
        data_quality.source_integrity_report(spark, source)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="patients"):
        Tables(spark, str(tmp_path)).read("patients")


def test_stop_words_load_verbatim_from_file_or_use_spark_defaults(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("the\n And\n\n")
    stop_words_df = Tables(
        spark, Source({}, stop_words=str(tmp_path / "stop.txt"))
    ).stop_words
    assert [row.term for row in stop_words_df.collect()] == ["the", " And", ""]
    assert ("the",) in Tables(spark, {}).stop_words.collect()


@pytest.fixture(scope="module")
def database(spark, awkward):
    """Load the edge-case tables into an in-memory Derby database in the session's JVM."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:ward{uuid.uuid4().hex};create=true"
    for name in CLINICAL_TABLES:
        Tables(spark, awkward).read(name).write.jdbc(url, name)
    return Database(url, schema="app", connections=3)


def test_job_reads_from_jdbc_source(spark, awkward, database):
    assert_matches_sql(
        cohorts.early_notes(spark, database), awkward, cohorts_sql.EARLY_NOTES
    )


def test_jdbc_partitions_are_balanced_despite_outlier_id(spark, database):
    partition_counts = (
        database.read(spark, "admissions").groupBy(spark_partition_id()).count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert len(sizes) == 3
    assert max(sizes) < 2 * min(sizes)


def test_repr_omits_connection_settings():
    # The host and password are dummy values.
    assert "made-up" not in repr(
        Source(Database("jdbc:postgresql://made-up/ward", {"password": "made-up"}))
    )
