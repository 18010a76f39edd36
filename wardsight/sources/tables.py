"""Resolve and load a job's input tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from wardsight.sources.database import Database
from wardsight.sources.exports import read_export_lines
from wardsight.sources.files import exists, join_path
from wardsight.sources.schemas import CLINICAL_TABLES, conform_to_schema
from wardsight.sources.scratch import materialise
from wardsight.sources.store import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """Input locations for a job. Jobs also accept the ``tables`` value directly.

    tables: a folder with one ``<name>.parquet`` per table, a database snapshot folder,
        a database, or a mapping of table names to DataFrames.
    stop_words: a text file with one stop word per line; overrides the ``stop_words`` table.
    exports: a folder of note export files; overrides the ``note_dump`` table.
    topic_model: the folder of a saved topic model; overrides the ``topic_weights`` table.
    notes: the folder of a versioned notes table; overrides ``noteevents`` in batch jobs.
    """

    tables: str | Database | Mapping[str, DataFrame]
    stop_words: str | None = None
    exports: str | None = None
    topic_model: str | None = None
    notes: str | None = None


SourceLike = Source | str | Database | Mapping[str, DataFrame]


class MissingTableError(LookupError):
    """Raised when a required table is missing from the source."""


class Tables:
    """A job's input tables, loaded lazily and validated against the expected schemas."""

    def __init__(self, spark: SparkSession, source: SourceLike):
        self.spark = spark
        self.source = source if isinstance(source, Source) else Source(source)

    def read(self, table_name: str) -> DataFrame:
        """Read a table, using the column names of the clinical schema."""
        tables = self.source.tables
        if isinstance(tables, Database):
            if table_name in CLINICAL_TABLES:
                return tables.read(self.spark, table_name)
        elif isinstance(tables, Mapping):
            if table_name in tables:
                return conform_to_schema(tables[table_name], table_name)
        elif exists(self.spark, self.path(table_name)):
            return conform_to_schema(
                self.spark.read.parquet(self.path(table_name)), table_name
            )
        elif (
            snapshot := StoredTable(self.spark, join_path(tables, table_name))
        ).exists():
            return conform_to_schema(snapshot.read(), table_name)
        raise MissingTableError(f"The source has no table '{table_name}'.")

    def path(self, table_name: str) -> str:
        """Return the path to a table's Parquet file or directory in the source folder."""
        if isinstance(self.source.tables, Database | Mapping):
            raise MissingTableError(f"Table '{table_name}' isn't kept in a folder.")
        return join_path(self.source.tables, f"{table_name}.parquet")

    @cached_property
    def patients(self) -> DataFrame:
        """One row per patient."""
        return self._for_many_reads("patients")

    @cached_property
    def admissions(self) -> DataFrame:
        """One row per hospital admission."""
        return self._for_many_reads("admissions")

    @cached_property
    def stays(self) -> DataFrame:
        """One row per registered ICU stay, keyed by ``stay_id``."""
        return self._for_many_reads("icustays").withColumnRenamed("row_id", "stay_id")

    @cached_property
    def severity(self) -> DataFrame:
        """SAPS II severity scores for ICU stays."""
        return self._for_many_reads("sapsiiicu")

    @cached_property
    def notes(self) -> DataFrame:
        """One row per saved note, keyed by ``note_id``."""
        if self.source.notes is None:
            notes_df = self._for_many_reads("noteevents")
        else:
            notes_df = conform_to_schema(
                StoredTable(self.spark, self.source.notes).read(), "noteevents"
            )
        return notes_df.withColumnRenamed("row_id", "note_id")

    @cached_property
    def export_lines(self) -> DataFrame:
        """The lines of the note exports, with line numbers."""
        if self.source.exports is not None:
            return read_export_lines(self.spark, self.source.exports)
        return self.read("note_dump")

    @cached_property
    def stop_words(self) -> DataFrame:
        """The source's stop words without normalisation, or Spark's English list if the source has none."""
        if self.source.stop_words is not None:
            return self.spark.read.text(str(self.source.stop_words)).toDF("term")
        try:
            return self.read("stop_words")
        except MissingTableError:
            logger.warning(
                "The source has no stop words, so Spark's English list is used."
            )
            default_stop_words = lit(StopWordsRemover.loadDefaultStopWords("english"))
            return self.spark.range(1, numPartitions=1).select(
                explode(default_stop_words).alias("term")
            )

    @cached_property
    def topic_weights(self) -> DataFrame:
        """The term-by-topic matrix of a stored topic model."""
        if self.source.topic_model is not None:
            return conform_to_schema(
                StoredTable(self.spark, self.source.topic_model).read(), "topic_weights"
            )
        return self.read("topic_weights")

    def _for_many_reads(self, table_name: str) -> DataFrame:
        """Read a table, staging database tables as Parquet so that repeated scans don't query the live database."""
        df = self.read(table_name)
        return (
            materialise(df, table_name)
            if isinstance(self.source.tables, Database)
            else df
        )
