"""Create a Spark session and run independent jobs on it concurrently."""

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The jobs chain many query plans, so enlarge the codegen cache, disable call-site capture for
# column expressions, and let Spark clean up unreferenced checkpoints. Results only depend on
# lowercasing ASCII letters, so the slow-loading ICU case mappings aren't needed.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library runs on any session and requires none of these settings."""
    builder = SparkSession.builder.appName("wardsight")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, overlapping their short stages to reduce executor idle time."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [
            pool.submit(contextvars.copy_context().run, target)
            for target in thread_targets
        ]
        return [future.result() for future in futures]
