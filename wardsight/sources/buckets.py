"""A hash-bucketed table of counts that supports appends and key lookups without a full scan."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from wardsight.sources import store
from wardsight.sources.files import list_child_names, join_path
from wardsight.sources.reports import read_record, write_record

N_BUCKETS = 64


class BucketedTable:
    """A table bucketed by a hash of ``key``, whose rows may be aggregated with ``combine`` at any time.

    An index lists each bucket's folders and is committed last, so an interrupted write has no effect.
    Each bucket is compacted independently once it has too many folders. The bucket count is fixed by the
    first write; with more buckets, a batch touches less of the table. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        n_buckets: int = N_BUCKETS,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self._index_folder = join_path(folder, "index")
        self._index = read_record(spark, self._index_folder) or {
            "batch": None,
            "buckets": [[]] * n_buckets,
        }
        self._bucket = pmod(xxhash64(key), lit(len(self._index["buckets"])))

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted ids of the buckets that the keys in ``df`` hash to."""
        return sorted(
            bucket for (bucket,) in df.select(self._bucket).distinct().collect()
        )

    def folders(self, buckets: Iterable[int]) -> list[str]:
        """Return the current data folders of the given buckets. Unreferenced folders are left to a retention policy."""
        bucket_folders = self._index["buckets"]
        return [
            join_path(self.folder, name, f"bucket={bucket}")
            for bucket in buckets
            for name in bucket_folders[bucket]
        ]

    def read(self, buckets: Iterable[int]) -> DataFrame:
        """Read the rows in the given buckets."""
        return self.spark.read.schema(self.schema).parquet(*self.folders(buckets))

    def add(self, df: DataFrame, batch: str) -> None:
        """Append a named batch of rows, skipping it if it is the most recently committed batch."""
        if batch == self._index["batch"]:
            return
        bucket_folders = self._index["buckets"]
        folder_name = f"rows-{uuid.uuid4().hex}"
        to_compact = {
            bucket
            for bucket, names in enumerate(bucket_folders)
            if len(names) >= store.COMPACT_AFTER
        }
        if to_compact:
            df = df.unionByName(self.combine(self.read(to_compact)))
        bucketed = df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        bucketed.write.partitionBy("bucket").parquet(
            join_path(self.folder, folder_name)
        )

        written = set(list_child_names(self.spark, join_path(self.folder, folder_name)))
        buckets = [
            ([] if bucket in to_compact else names)
            + ([folder_name] if f"bucket={bucket}" in written else [])
            for bucket, names in enumerate(bucket_folders)
        ]
        write_record(
            self.spark, {"batch": batch, "buckets": buckets}, self._index_folder
        )
        self._index = {"batch": batch, "buckets": buckets}
