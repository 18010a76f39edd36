"""Intermediate results and checkpoints kept on shared storage so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from wardsight.sources.files import join_path, resolve_hadoop_path

_scratch_root_lock = threading.Lock()
_scoped_paths: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    If that setting is missing, fall back to a temporary folder. The fallback is only allowed in local
    mode, because remote executors could not access the folder.
    """
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get("spark.checkpoint.dir", None)
            if folder is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            if folder is None:
                folder = Path(tempfile.mkdtemp(prefix="wardsight-")).as_uri()
                fs, hadoop_path = resolve_hadoop_path(spark, folder)
                fs.deleteOnExit(hadoop_path)
            sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application or the enclosing scratch scope exits."""
    folder = join_path(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _register_for_cleanup(fs, hadoop_path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders and checkpoints on exit, so long-running jobs don't accumulate them."""
    cleanup_paths = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for fs, hadoop_path in cleanup_paths:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def resolve_output_folder(
    spark: SparkSession, output: str | None, *path_parts: str
) -> str:
    """Return a path under ``output``, or under a new scratch folder if no output folder is given."""
    return join_path(output or create_scratch_folder(spark, "output"), *path_parts)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitions and truncating its lineage."""
    get_scratch_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_for_cleanup(*_get_checkpoint_folder(checkpointed_df))
    return checkpointed_df


def cleanup_shuffle_files(checkpointed_df: DataFrame) -> None:
    """Delete a checkpointed DataFrame's shuffle files to free disk space without waiting for garbage collection."""
    checkpointed_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


class RddCheckpoints:
    """Context manager that checkpoints RDDs and deletes any remaining checkpoints on exit."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, {}

    def __enter__(self) -> "RddCheckpoints":
        get_scratch_root(self._spark)
        return self

    def __exit__(self, *_) -> None:
        for rdd in list(self._folders):
            self.remove(rdd)

    def keep(self, rdd: RDD) -> RDD:
        """Eagerly checkpoint an RDD, preserving its partitioning."""
        rdd.checkpoint()

        # Any job triggers the checkpoint write. Run one on zero partitions to avoid computing the RDD twice.
        rdd.context.runJob(rdd, iter, partitions=[])
        self._folders[rdd] = resolve_hadoop_path(self._spark, rdd.getCheckpointFile())
        return rdd

    def remove(self, rdd: RDD) -> None:
        """Delete a checkpoint created by :meth:`keep`."""
        fs, hadoop_path = self._folders.pop(rdd)
        fs.delete(hadoop_path, True)


class RollingCheckpointer:
    """Checkpoints the steps of an iterative job, retaining only the latest ``length`` checkpoints."""

    def __init__(self, length: int):
        self._length, self._folders = length, []

    def __call__(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame and delete the oldest checkpoint if the retention limit is exceeded."""
        checkpointed_df = checkpoint(df)
        self._folders.append(_get_checkpoint_folder(checkpointed_df))
        if len(self._folders) > self._length:
            fs, hadoop_path = self._folders.pop(0)
            fs.delete(hadoop_path, True)
        return checkpointed_df


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch folder as Parquet and read it back.

    Unlike a checkpoint, the result has size statistics and supports column pruning.
    """
    spark = df.sparkSession
    path = join_path(create_scratch_folder(spark, prefix), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_folder(df: DataFrame):
    return resolve_hadoop_path(
        df.sparkSession,
        df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get(),
    )


def _register_for_cleanup(fs, hadoop_path) -> None:
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append((fs, hadoop_path))
