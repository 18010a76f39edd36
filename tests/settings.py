"""Test helpers for temporarily overriding settings and inspecting query plans."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardsight.operators import note_blocks, partial_sums, skew


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the given Spark settings and restore the previous values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def handled_like_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: non-broadcast joins, hot keys, many partitions and blocks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_ROWS", 20)
        patch.setattr(skew, "MAX_HOT_KEYS", 5)
        patch.setattr(note_blocks, "MAX_BLOCK_BYTES", 1_500)
        patch.setattr(partial_sums, "FAN_IN", 3)
        yield


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects the physical plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
