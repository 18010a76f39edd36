"""Helpers for processing document texts in batches and joining the results back to the source rows."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardsight.llm.words import BATCH_BYTES, iter_batch_slices
from wardsight.operators import skew
from wardsight.sources.files import join_path
from wardsight.sources.scratch import create_scratch_folder, scratch_scope

# Documents are keyed by id and text hash, so null or duplicate ids don't cause incorrect joins.
KEY_COLUMNS = ("doc_id", "text_key")

Columns = Mapping[str, np.ndarray | pa.Array | list]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select :data:`KEY_COLUMNS`, the text and any extra columns."""
    key_columns = [document_key()[name].alias(name) for name in KEY_COLUMNS]
    return docs.select(*key_columns, valid_utf8_text(), *extra_columns)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Return :data:`KEY_COLUMNS` as a struct. This makes a null-safe join key, as null struct fields compare equal."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_key")
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, result_col: str
) -> DataFrame:
    """Left join ``results``, which has at most one row per key, as a struct column that is null if unmatched."""
    join_key = temp_column_name()
    packed = results.select(
        struct(*KEY_COLUMNS).alias(join_key),
        struct(*results.drop(*KEY_COLUMNS).columns).alias(result_col),
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(packed, join_key, "left")
        .drop(join_key)
    )


def row_count() -> Column:
    """Return a row count aggregate aliased as ``n_rows``."""
    return count("*").alias("n_rows")


def join_back(
    rows: DataFrame, summary: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a summary with one row per key and its row count in ``n_rows``. Hot keys are salted."""
    materialized = settle(summary, "summary")
    if materialized.where(col("n_rows") > skew.HOT_ROWS).isEmpty():
        return rows.join(materialized.drop("n_rows"), list(keys), how)
    return skew.salted_join(rows, materialized.drop("n_rows"), keys, materialized, how)


def with_text_batch_columns(
    docs: DataFrame,
    batch_fn: Callable[..., Columns],
    schema: str,
    *extra_columns: Column,
    run_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to small batches of the text and any ``extra_columns``, and add the columns it returns."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            batch_fn(*(column[batch_slice] for column in columns))
            for batch_slice in iter_batch_slices(columns[0], run_bytes)
        )
        return pa.concat_arrays(
            [
                to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it a second time for a filter on its result.
    batch_udf = arrow_udf(process_batch, struct_type).asNondeterministic()
    result_col = temp_column_name()
    result_df = skew.spread(docs).withColumn(
        result_col, batch_udf(valid_utf8_text(), *extra_columns)
    )
    return result_df.withColumns(
        {field: col(result_col)[field] for field in struct_type.names}
    ).drop(result_col)


def flat_map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    run_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to small batches of documents. Each call may return any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], run_bytes):
                yield to_record_batch(batch_fn(batch[batch_slice]), arrow_schema)

    return skew.spread(docs).mapInArrow(process_partition, schema)


def find_frequent_hashes(
    docs: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    min_count: int,
    limit: int,
) -> pd.Index:
    """Return up to ``limit`` of the most frequent hashes produced by ``hash_fn``, in descending order of count.

    Only hashes that repeat within a batch are counted, so the long tail of rare values is never shuffled.
    The list is therefore approximate: use it for load balancing only, and never let results depend on it.
    """

    def count_duplicates(batch: pa.RecordBatch) -> Columns:
        values, counts = np.unique(hash_fn(batch), return_counts=True)
        return {"value": values[counts > 1].view(np.int64), "n": counts[counts > 1]}

    totals = (
        flat_map_text_batches(docs, count_duplicates, "value long, n long")
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
    )
    most_frequent = (
        totals.where(col("n") >= min_count).orderBy(desc("n"), "value").limit(limit)
    )
    return pd.Index(most_frequent.toArrow()["value"].to_numpy().view(np.uint64))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, using the schema's field order and types."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows in the shared scratch folder and delete their shuffle files immediately."""
    return materialize_and_clean_up(rows.sparkSession, lambda: rows, label)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` as :func:`settle` does, then delete the intermediate tables it wrote."""
    path = join_path(create_scratch_folder(spark, label), "rows")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with scratch_scope():
        df = build_df()
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(path)
