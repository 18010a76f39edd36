"""Earliest-row, top-N and running-sum operators that never sort a whole table or hot key in one task."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardsight.sources.scratch import checkpoint

# Salt buckets per group, used when Spark can't apply the window group limit before the shuffle.
_RANKING_SALT_BUCKETS = 256


def get_earliest_rows(df: DataFrame, key: str, timestamp: Column) -> DataFrame:
    """Return each key's rows with the minimum ``timestamp``. Ties are kept; null keys and timestamps are dropped.

    The minimum is partially aggregated before the shuffle and the join can be split, so even a key whose
    rows all tie isn't sent to a single task, as it would be with a window function.
    """
    earliest = df.groupBy(col(key).alias("_key")).agg(
        F.min(timestamp).alias("_earliest")
    )
    return df.join(
        earliest,
        (col(key) == col("_key")) & (timestamp == col("_earliest")),
        "left_semi",
    )


def top_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return each key's first ``limit`` rows, ranked from 1 in ``rank_col``. The ordering must have no ties.

    Spark applies small limits within each partition before the shuffle. Larger limits are first applied
    within salted buckets of each group.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df, key, pmod(xxhash64(*df.columns), lit(_RANKING_SALT_BUCKETS))
        )
    return take_top_n(df, key)


def partition_by_range(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows by ``order_by`` and add the partition id as ``_range``."""
    return df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())


def add_global_running_sums(
    df: DataFrame, order_by: Column | str, value_cols: Mapping[str, Column | str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add running sums of integer columns and also return the grand totals. The ordering must have no ties.

    Range partitions are summed in parallel, each offset by the total of the preceding partitions.
    One row per partition is collected to the driver.
    """
    partitioned = checkpoint(partition_by_range(df, order_by))
    sums = partitioned.groupBy("_range").agg(
        *[F.sum(value_col).alias(name) for name, value_col in value_cols.items()]
    )
    range_sums = {row["_range"]: row for row in sums.collect()}
    range_ids = range(max(range_sums, default=0) + 1)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns, grand_totals = {}, {}
    for name, value_col in value_cols.items():
        subtotals = (
            range_sums[index][name] if index in range_sums else 0 for index in range_ids
        )
        *offsets, grand_totals[name] = itertools.accumulate(subtotals, initial=0)
        offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
        columns[name] = offset + F.sum(value_col).over(running_window)
    return partitioned.withColumns(columns).drop("_range"), grand_totals


def running_sums_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace ``value_cols`` with their running sums within each key. The ordering must have no ties.

    ``bucket`` is a coarser form of ``order_by``. Buckets are summed in parallel, each offset by the total of
    the preceding buckets, so no window partition holds more than one bucket or one row per bucket.
    """
    bucketed = checkpoint(df.withColumn("_span", bucket))
    bucket_keys = [*keys, "_span"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = bucketed.groupBy(*bucket_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in value_cols]
    ).alias("_start")
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: coalesce(col("_start")[name], lit(0)) + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        bucketed.join(totals.select(*bucket_keys, offsets), bucket_keys)
        .withColumns(sums)
        .select(*df.columns)
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Column | str | Sequence[Column | str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add consecutive global row numbers from ``start``. The ordering must have no ties.

    Each range partition is sorted and numbered locally, then offset to follow the preceding partitions.
    One row per partition is collected to the driver.
    """
    sort_keys = [order_by] if isinstance(order_by, Column | str) else order_by
    sorted_df = partition_by_range(df, *sort_keys).sortWithinPartitions(*sort_keys)
    numbered = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    range_stats = {
        index: stats
        for index, *stats in numbered.groupBy("_range")
        .agg(F.min(output_col), count("*"))
        .collect()
    }
    offsets = []
    for index in range(max(range_stats, default=0) + 1):
        min_id, n_rows = range_stats.get(index, (0, 0))
        offsets.append(f"{start - min_id:d}L")
        start += n_rows
    return numbered.withColumn(
        output_col, col(output_col) + expr(f"array({', '.join(offsets)})[_range]")
    ).drop("_range")
