"""Tree aggregation of a fixed-size numeric summary over all rows of a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

# Maximum number of partial sums merged at one node of the aggregation tree.
FAN_IN = 64


def sum_over_batches(
    df: DataFrame, n_partitions: int, summarise: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Return the flattened sum of ``summarise`` over all record batches, or None if there are no rows.

    Partial sums are tree-aggregated on the executors in partition order. Only the total is collected,
    so the amount an iterative fit sends to the driver doesn't grow with the data.
    """
    sums = _sum_per_partition(df, summarise).withColumn("place", spark_partition_id())
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        siblings = sums.withColumn("parent", expr(f"int(place div {FAN_IN:d})"))
        grouped = siblings.repartitionById(n_partitions, "parent").groupBy("parent")
        sums = grouped.applyInArrow(_merge_partial_sums, "sums binary, place int")
    buffers = [row["sums"] for row in sums.collect()]
    return _sum_buffers(buffers) if buffers else None


def _sum_per_partition(
    df: DataFrame, summarise: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summarise(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"sums": [total.astype(np.float64).tobytes()]})

    return df.mapInArrow(sum_batches, "sums binary")


def _merge_partial_sums(siblings: pa.Table) -> pa.Table:
    total = _sum_buffers(siblings.sort_by("place")["sums"].to_pylist())
    return pa.table({"sums": [total.tobytes()], "place": siblings["parent"][:1]})


def _sum_buffers(buffers: list[bytes]) -> np.ndarray:
    return sum(np.frombuffer(buffer, dtype=np.float64) for buffer in buffers)
