"""Read full tables from a relational database over parallel JDBC connections."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wardsight.sources.schemas import validate_columns, conform_to_schema

# The integer column used to partition each table across JDBC connections.
PARTITION_COLUMNS = {
    "patients": "subject_id",
    "admissions": "hadm_id",
    "icustays": "row_id",
    "sapsiiicu": "subject_id",
    "noteevents": "row_id",
}

_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "2000"}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds Spark's JDBC options, such as the user and password."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 8

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read every row of a table exactly once, without time zone conversion."""
        qualified_name = f"{self.schema}.{table}" if self.schema else table
        properties = {**_READ_OPTIONS, **self.properties}
        df = spark.read.jdbc(self.url, qualified_name, properties=properties)
        validate_columns(df, table)
        partition_column = next(
            column
            for column in df.columns
            if column.lower() == PARTITION_COLUMNS[table]
        )
        if self.connections > 1 and (
            predicates := self._even_ranges(
                spark, qualified_name, partition_column, properties
            )
        ):
            df = spark.read.jdbc(
                self.url, qualified_name, predicates=predicates, properties=properties
            )
        return conform_to_schema(df, table)

    def _even_ranges(
        self, spark: SparkSession, table: str, column: str, properties: dict[str, str]
    ) -> list[str]:
        """Build partition predicates from the column's quantiles. Equal strides would cause skew if ids cluster."""
        quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)
        bounds_query = f"(SELECT MIN({quoted}) AS lowest, MAX({quoted}) AS highest FROM {table}) id_range"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        if min_id == max_id:
            return []
        ids = spark.read.jdbc(
            self.url,
            table,
            column,
            min_id,
            max_id,
            self.connections,
            properties=properties,
        )
        probabilities = [i / self.connections for i in range(1, self.connections)]
        boundaries = ids.approxQuantile(column, probabilities, 0.1 / self.connections)
        return range_predicates(quoted, sorted(set(map(int, boundaries))))


def range_predicates(column: str, boundaries: list[int]) -> list[str]:
    """Build range predicates from ascending boundaries. Every row matches exactly one, even with a null id."""
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {boundaries[-1]}",
    ]
