"""Streaming jobs that update the stay and note tables and monitor the note feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date

from wardsight.functions.clinical import add_hours
from wardsight.functions.text import has_no_terms
from wardsight.operators import cohort, dump
from wardsight.sources.exports import (
    ExportError,
    has_multipart_exports,
    list_hidden_exports,
    add_line_numbers,
    scan_exports,
)
from wardsight.sources.scratch import checkpoint, materialise, resolve_output_folder
from wardsight.sources.store import StoredTable
from wardsight.sources.tables import MissingTableError, SourceLike, Tables
from wardsight.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_foreach_batch,
    read_table_stream,
)

logger = logging.getLogger(__name__)

# A note is late if it is saved more than this many hours after it was charted.
WATERMARK_DELAY_HOURS = 24


def stream_note_dump_ingest(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse export files as they arrive in ``Source.exports`` and append their notes to a versioned table.

    Exports must be moved into the folder atomically. Multipart exports are rejected when
    ``pace.files_per_batch`` is set, because their parts could land in different micro-batches. Files
    starting with ``_`` or ``.`` may be uploads in progress, so they are skipped with a warning.
    """
    folder = Tables(spark, source).source.exports
    if folder is None:
        raise MissingTableError("The source names no folder of exports to watch.")
    target_table = StoredTable(
        spark, resolve_output_folder(spark, output, "live", "exported_notes")
    )
    warned_paths = set()

    def validate_exports() -> None:
        if pace.files_per_batch and has_multipart_exports(spark, folder):
            raise ExportError(
                "An export in parts can't be read with a limit on files per batch."
            )
        for path in sorted(set(list_hidden_exports(spark, folder)) - warned_paths):
            logger.warning(
                "%s is not ingested as long as its name begins with _ or a dot.", path
            )
            warned_paths.add(path)

    def append_notes(batch_df: DataFrame, batch_name: str) -> None:
        validate_exports()
        target_table.merge(
            dump.parse_notes(add_line_numbers(batch_df, folder)), batch_name
        )

    validate_exports()
    return run_foreach_batch(
        target_table, scan_exports(pace.reader(spark), folder), append_notes, pace
    )


def stream_first_stays(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each patient's first stay, handling late and out-of-order records."""
    target_table = StoredTable(
        spark,
        resolve_output_folder(spark, output, "live", "first_stays"),
        ["subject_id"],
    )

    def upsert_stays(batch_df: DataFrame, batch_name: str) -> None:
        candidates_df = cohort.first_stays(
            batch_df.withColumnRenamed("row_id", "stay_id")
        )
        if target_table.exists():
            incoming_df = checkpoint(candidates_df)
            candidates_df = cohort.first_stays(
                incoming_df.unionByName(target_table.read_matching(incoming_df))
            )
        target_table.merge(candidates_df, batch_name)

    return run_foreach_batch(
        target_table,
        read_table_stream(Tables(spark, source), "icustays", pace),
        upsert_stays,
        pace,
    )


def stream_early_notes(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    hours: int = cohort.OBSERVATION_HOURS,
) -> DataFrame:
    """Append incoming notes that fall within a first stay's observation window to the modelling table."""
    tables = Tables(spark, source)
    stays_df = materialise(cohort.observed_stays(tables.stays, hours), "observed-stays")
    target_table = StoredTable(
        spark,
        resolve_output_folder(spark, output, "live", "early_notes", f"hours={hours}"),
    )

    def append_early_notes(batch_df: DataFrame, batch_name: str) -> None:
        early_notes_df = cohort.join_notes_before_cutoff(
            batch_df.withColumnRenamed("row_id", "note_id"), stays_df, hours
        )
        target_table.merge(
            early_notes_df.select("note_id", "stay_id", "hadm_id", "charttime", "text"),
            batch_name,
        )

    notes_stream = read_table_stream(tables, "noteevents", pace).select(
        "row_id", "hadm_id", "charttime", "text"
    )
    return run_foreach_batch(target_table, notes_stream, append_early_notes, pace)


def stream_note_feed_windows(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count notes per day and category, along with how many are late, have no admission ID or contain no terms.

    No watermark is set, because late data must be able to update any day. The streaming state is four
    counters per day and category.
    """
    notes_stream = read_table_stream(Tables(spark, source), "noteevents", pace).filter(
        col("charttime").isNotNull()
    )
    window_start = to_date("charttime").cast("timestamp_ntz").alias("window_start")
    counts_stream = notes_stream.groupBy(window_start, "category").agg(
        count("*").alias("n_notes"),
        count_if(
            col("storetime") > add_hours("charttime", WATERMARK_DELAY_HOURS)
        ).alias("n_late"),
        count_if(col("hadm_id").isNull()).alias("n_unlinked"),
        count_if(has_no_terms("text")).alias("n_wordless"),
    )
    target_table = StoredTable(
        spark,
        resolve_output_folder(spark, output, "live", "note_feed"),
        ["window_start", "category"],
    )

    # Update mode emits the full counts for each changed key, so replaying a batch is idempotent.
    return run_foreach_batch(
        target_table,
        counts_stream,
        lambda df, _: target_table.merge(df),
        pace,
        mode="update",
    )
