"""Skew-aware joins and grouping that keep tasks balanced when one key holds much of the data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from wardsight.sources.scratch import materialise

# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = 128 * 2**20

# A key with more than HOT_ROWS rows is hot. Only the MAX_HOT_KEYS largest get skew handling;
# the rest are processed normally, and none of them can hold more than 1 / MAX_HOT_KEYS of the rows.
HOT_ROWS = 1_000
MAX_HOT_KEYS = 100_000

# Spark doesn't split a file into scan tasks below 4 MiB, but tokenising 256 KiB already justifies a task.
_SCAN_TASK_BYTES = 4 * 2**20
_TEXT_TASK_BYTES = 2**18

# Target uncompressed partition size when repartitioning by key. Exploding the rows into words takes about 20x as much.
GATHERED_BYTES = 8 * 2**20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a smaller lookup table; ``how`` is inner, left, left_semi or left_anti.

    The lookup is broadcast if it is small enough. Otherwise the join keys are counted, and a
    :func:`salted_join` is used if any are hot. Set ``costly`` for rows that are expensive to compute,
    such as tokenised text, to materialise them first so that the count doesn't recompute them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    return skew_aware_join(
        materialise(rows, "to-look-up") if costly else rows, lookup, keys, how
    )


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Count rows per join key, then use a :func:`salted_join` if any key is hot and a regular join otherwise."""
    hot_key_counts = hot_keys(rows, keys, count("*").alias("n_rows"))
    return (
        rows.join(lookup, keys, how)
        if hot_key_counts is None
        else salted_join(rows, lookup, keys, hot_key_counts, how)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run one shuffle join, salting hot keys across several tasks and replicating their lookup rows per salt.

    ``key_counts`` has at most one row per key, with its ``n_rows``; it may omit keys that aren't hot.
    """
    top_keys = (
        key_counts.filter(col("n_rows") > HOT_ROWS)
        .orderBy(desc("n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = least(
        ceil(col("n_rows") / HOT_ROWS), lit(_max_task_count(rows.sparkSession))
    ).cast("int")

    # Struct comparison is null-safe, so skewed null keys are salted too.
    salt_counts = broadcast(
        top_keys.select(struct(*keys).alias("_hot"), n_salts.alias("_n_salts"))
    )

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined = df.join(salt_counts, struct(*keys) == col("_hot"), "left")
        return joined.withColumn("_salt", salt_fn(coalesce("_n_salts", lit(1)))).drop(
            "_hot", "_n_salts"
        )

    # Salting by partition id distributes even identical rows, and is stable across task retries.
    salted_rows = add_salt(rows, lambda n_salts: spark_partition_id() % n_salts)
    replicated_lookup = add_salt(
        lookup, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def apply_per_group(
    rows: DataFrame, key: str, size: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add each group's row count as column ``size`` and apply ``transform``, which must treat keys independently.

    If there is a ``copies`` column, the row count is weighted by it.

    Non-hot groups are repartitioned by key first. Anything ``transform`` then explodes, aggregates or ranks
    within a key needs no further shuffle, so texts are shuffled instead of their many exploded words.
    Hot groups stay distributed across the cluster and are combined by partial aggregation.
    """
    rows, group_size_sql = rows.filter(col(key).isNotNull()), (
        "sum(copies)" if "copies" in rows.columns else "count(*)"
    )

    def transform_non_hot_groups(df: DataFrame) -> DataFrame:
        partitioned = repartition_by_key(df, key)
        return transform(
            partitioned.withColumn(
                size, expr(f"{group_size_sql} OVER (PARTITION BY `{key}`)")
            )
        )

    hot_keys_df = hot_keys(rows, [key], expr(group_size_sql).alias(size))
    if hot_keys_df is None:
        return transform_non_hot_groups(rows)
    hot_keys_df = broadcast(hot_keys_df)
    return transform_non_hot_groups(
        rows.join(hot_keys_df, key, "left_anti")
    ).unionByName(transform(spread(rows.join(hot_keys_df, key))))


def hot_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` of the largest hot keys with their ``aggregates``, or None if no key is hot."""
    counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"), *aggregates)
        .filter(col("_rows") > HOT_ROWS)
    )
    top_keys = counts.orderBy(desc("_rows"), *keys).limit(MAX_HOT_KEYS).drop("_rows")
    collected = top_keys.toArrow()
    return (
        rows.sparkSession.createDataFrame(collected, top_keys.schema)
        if collected.num_rows
        else None
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across the cores before expensive work. A large one is already split and left as is."""
    size = estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if not _TEXT_TASK_BYTES < size < cores * _SCAN_TASK_BYTES:
        return rows
    return rows.repartition(min(cores, math.ceil(size / _TEXT_TASK_BYTES)), *keys)


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by key before a step that multiplies rows. Larger inputs get more partitions, not larger ones."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(rows) < GATHERED_BYTES:
        return spread(rows.repartition(key), key)
    return rows.repartition(
        max(cores, math.ceil(measure_size_bytes(rows) / GATHERED_BYTES)), key
    )


def repartition_evenly(rows: DataFrame, column: str, n_values: int) -> DataFrame:
    """Distribute integer ids below ``n_values`` evenly across partitions. Hashing a few values would cause skew."""
    return rows.repartitionById(
        min(n_values, _max_task_count(rows.sparkSession)), column
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the stored size of the largest source table from plan statistics, without reading any data."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for a step that multiplies rows, for which Spark would use too few tasks."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        max(cores, estimate_input_bytes(rows) // _SCAN_TASK_BYTES),
        _max_task_count(rows.sparkSession),
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether the rows are small enough to broadcast, by Spark's own threshold or else by measured size."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= threshold or measure_size_bytes(rows) <= BROADCAST_BYTES


def measure_size_bytes(rows: DataFrame) -> int:
    """Measure the uncompressed size of rows with numeric, datetime, string and numeric array columns."""
    size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for name, dtype in rows.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8L * greatest(size(`{name}`), 0)")
    return rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _max_task_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
