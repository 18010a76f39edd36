"""Small helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted weights, that can be read without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_with_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``copies``, the number of identical rows each row represents (1 if the column is absent)."""
    return df.selectExpr(
        *columns, "copies" if "copies" in df.columns else "1L AS copies"
    )


def add_placeholder_rows(
    df: DataFrame, column: str, values: Iterable[int]
) -> DataFrame:
    """Add an otherwise null row for each value, so that grouping by ``column`` includes every value."""
    placeholders = expr(
        f"explode(array({', '.join(f'{value:d}' for value in values)}))"
    ).alias(column)
    return union_by_name(
        [df, df.sparkSession.range(1, numPartitions=1).select(placeholders)]
    )
