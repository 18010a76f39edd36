"""Versioned result tables that stay readable when a job is interrupted or rerun.

Each write goes to a new numbered subfolder and is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so readers always see a consistent snapshot.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wardsight.sources.files import list_child_names, exists, join_path

# A tier with more than this many deltas is compacted into one delta of the next tier. This keeps the
# number of active folders small as the table grows, and each row is rewritten only once per tier.
COMPACT_AFTER = 8

_VERSION_NAME_PATTERN = re.compile(r"([0-9]{8})-(?:full|delta([0-9]*))(?:-(.+))?")
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class _Version:
    """A single write. It supersedes the lower-tier versions directly before it; full snapshots have infinite tier."""

    path: str
    number: int
    tier: float
    batch: str | None


class StoredTable:
    """A table stored in a folder as a full snapshot plus subsequent deltas. Supports one writer at a time.

    With a ``key``, a delta replaces all earlier rows for the keys it contains. Without one, it appends rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = str(folder)
        self.key = list(key)
        self.file_format = file_format
        self._schema = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def has_batch(self, batch: str) -> bool:
        """Return whether a write with this batch name has been committed."""
        return any(
            version.batch == batch and self._is_finished(version)
            for version in self._versions()
        )

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._scan([self._write(df, "full", batch)])

    def merge(self, df: DataFrame, batch: str | None = None) -> None:
        """Append or upsert ``df``, compacting as needed. A named batch that is already committed is skipped."""
        if batch is not None and self.has_batch(batch):
            return
        self._write(df, "delta", batch)
        while True:
            active = self._current()
            tier_versions = [
                version for version in active if version.tier == active[-1].tier
            ]
            if len(tier_versions) <= COMPACT_AFTER:
                return
            self._write(
                self._overlay(tier_versions), f"delta{active[-1].tier + 1}", batch
            )

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if not (active := self._current()):
            raise FileNotFoundError(f"No finished table in {self.folder}")
        return self._overlay(active)

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``, using null-safe equality."""
        keys_df = df.select(self._key_value().alias("_wanted")).distinct()
        return self.read().join(
            keys_df, self._key_value() == col("_wanted"), "left_semi"
        )

    def superseded_folders(self) -> list[str]:
        """List the version folders that are no longer read. Deleting their data files is left to a retention policy."""
        active = self._current()
        earlier = [
            version
            for version in self._versions()
            if active and version.number < active[-1].number
        ]
        return [version.path for version in earlier if version not in active]

    def _overlay(self, versions: list[_Version]) -> DataFrame:
        paths = [version.path for version in versions]
        if not self.key or len(paths) == 1:
            return self._scan(paths)
        version_dfs = [
            self._scan([path]).withColumn("_layer", lit(index))
            for index, path in enumerate(paths)
        ]
        deltas_df = reduce(DataFrame.unionByName, version_dfs[1:])
        latest_version_df = deltas_df.groupBy(self._key_value().alias("_key")).agg(
            F.max("_layer").alias("_newest")
        )
        is_superseded = (self._key_value() == col("_key")) & (
            col("_layer") < col("_newest")
        )
        return (
            version_dfs[0]
            .unionByName(deltas_df)
            .join(latest_version_df, is_superseded, "left_anti")
            .drop("_layer")
        )

    def _key_value(self) -> Column:
        return struct(*self.key)

    def _versions(self) -> list[_Version]:
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch,
                list_child_names(self.spark, self.folder),
            ),
        )
        return [
            _Version(
                path=join_path(self.folder, name),
                number=int(number),
                tier=math.inf if tier is None else int(tier or 0),
                batch=batch and unquote(batch),
            )
            for name, number, tier, batch in (
                match.group(0, 1, 2, 3) for match in matches
            )
        ]

    def _is_finished(self, version: _Version) -> bool:
        return exists(self.spark, join_path(version.path, "_SUCCESS"))

    def _current(self) -> list[_Version]:
        active = []
        for version in reversed(self._versions()):
            if (not active or version.tier >= active[-1].tier) and self._is_finished(
                version
            ):
                active.append(version)
                if version.tier == math.inf:
                    break
        return active[::-1]

    def _write(self, df: DataFrame, kind: str, batch: str | None) -> str:
        next_version = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        suffix = f"-{quote(batch, safe='')}" if batch else ""
        path = join_path(self.folder, f"{next_version:08d}-{kind}{suffix}")
        df.write.format(self.file_format).options(**_WRITE_OPTIONS).save(path)
        self._schema = df.schema
        return path

    def _scan(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.load(paths, self.file_format, self._schema)
        self._schema = df.schema
        return df
