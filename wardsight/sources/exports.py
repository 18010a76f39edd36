"""Read a folder of text exports as numbered lines.

An export is a file, identified by its path relative to the folder. An export too large for a single
file may instead be a ``file_name=<name>`` subfolder of part files, ordered by path.
Spark skips names that begin with ``_`` or ``.``, so those are reported instead of silently ignored.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wardsight.sources.files import depth, find_matching_paths
from wardsight.sources.scratch import materialise

# Metadata and temporary files that Spark and Hadoop create in output folders.
_METADATA_PATH_PATTERN = re.compile(
    r".*/(_SUCCESS|_temporary(/.*)?|_spark_metadata(/.*)?|\.[^/]*\.crc)"
)


class ExportError(ValueError):
    """Raised when the exports in a folder can't be read completely."""


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, line_no, line_text)`` for every line of every export in the folder."""
    if hidden := list_hidden_exports(spark, folder):
        raise ExportError(
            f"Spark skips names that begin with _ or a dot. Rename {len(hidden)}, such as {hidden[0]}."
        )
    return add_line_numbers(scan_exports(spark.read, folder), folder)


def list_hidden_exports(spark: SparkSession, folder: str) -> list[str]:
    """List the files and subfolders that Spark would skip as hidden, excluding Spark and Hadoop metadata."""
    return [
        path
        for path in find_matching_paths(spark, folder, "[_.]*")
        if not _METADATA_PATH_PATTERN.fullmatch(path)
    ]


def has_multipart_exports(spark: SparkSession, folder: str) -> bool:
    """Return whether any export in the folder is a subfolder of part files."""
    return bool(find_matching_paths(spark, folder, "file_name=*"))


def scan_exports(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read a folder's lines as a batch or a stream, each with its file path and split offset."""
    lines = reader.option("recursiveFileLookup", "true").text(str(folder))
    return lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("line_text"),
    )


def add_line_numbers(raw_lines: DataFrame, folder: str) -> DataFrame:
    """Number the lines of each export from 1, without shuffling an export into a single partition.

    A task reads each file split in order, so only the number of lines in the preceding splits is
    needed. That is computed from an aggregate with one row per split.
    """
    lines = materialise(
        raw_lines.withColumn("position", monotonically_increasing_id()), "export-lines"
    )
    splits = lines.groupBy("path", "offset").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    export_window = Window.partitionBy("file_name").orderBy("path", "offset")
    lines_before = F.sum("size").over(export_window) - col("size")
    named_splits = splits.withColumn(
        "file_name", _export_name(depth(raw_lines.sparkSession, folder))
    )
    line_offsets = named_splits.withColumn("shift", lines_before + 1 - col("first"))
    line_no = col("position") + col("shift")
    return lines.join(line_offsets, ["path", "offset"]).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def _export_name(folder_depth: int) -> Column:
    relative_path = regexp_replace(
        "path", f"^[^:]+:(//[^/]*)?(/[^/]+){{0,{folder_depth}}}/", ""
    )

    # Paths are percent-encoded, and partition values are encoded a second time.
    partition_value = regexp_extract(
        _url_decode(relative_path), "^file_name=([^/]+)/", 1
    )
    return _url_decode(
        when(partition_value != "", partition_value).otherwise(relative_path)
    )


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
