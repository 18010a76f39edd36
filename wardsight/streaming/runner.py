"""Read incoming files as a stream and process each micro-batch with ``foreachBatch``."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardsight.sources.files import is_file, join_path
from wardsight.sources.schemas import get_schema_ddl
from wardsight.sources.scratch import scratch_scope
from wardsight.sources.store import StoredTable
from wardsight.sources.tables import Tables


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    files_per_batch: the maximum number of files per micro-batch, or None for no limit.
    interval: the processing-time trigger interval, such as '1 minute'. If set, the job runs until stopped.
        If None, it processes the files available at startup and exits.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the configured file limit."""
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )

        # By default Spark ignores files more than a week older than the latest file it has seen.
        return spark.readStream.options(maxFileAge="36500d", **rate_limit_options)


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    tables: Tables, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a source table's Parquet files as a stream, using the table's declared schema."""
    path = tables.path(table_name)
    if is_file(tables.spark, path):
        # File streams don't accept a path to a single file, so use a glob that matches only that file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return (
        trigger_config.reader(tables.spark)
        .schema(get_schema_ddl(table_name))
        .parquet(path)
    )


def run_foreach_batch(
    target_table: StoredTable,
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> DataFrame:
    """Call ``batch_fn(batch_df, batch_name)`` for each micro-batch and return the rows of the table it updates.

    After a restart, Spark may replay the last batch under the same name, so ``batch_fn`` must be
    idempotent. The streaming checkpoint is stored in the table's folder to keep it with the data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, f"batch-{batch_id}")

    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_kwargs)
    )
    query = writer.option(
        "checkpointLocation", join_path(target_table.folder, "_progress")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.exists():
        batch_fn(target_table.spark.createDataFrame([], stream.schema), "no-input")
    return target_table.read()
