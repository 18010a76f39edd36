"""Path and listing utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

# Looking up a JVM class by its fully qualified name is much faster than resolving each package in turn.
_PATH_CLASS = "org.apache.hadoop.fs.Path"


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a folder, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def find_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively find the paths under a folder whose basename matches a glob pattern, shallowest first."""
    matches, parent_glob = [], re.sub(r"([*?\[\]{}\\])", r"\\\1", str(folder))
    while len(_glob(spark, join_path(parent_glob, "*"))):
        matches += [
            status.getPath().toString()
            for status in _glob(spark, join_path(parent_glob, pattern))
        ]
        parent_glob = join_path(parent_glob, "*")
    return matches


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []
