"""Arithmetic on array<double> columns of a known width.

Sums and dot products are spelled out element by element. That keeps them inside whole-stage code
generation and lets Spark combine the sums before the shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, transform


def vector_sum(vector_col: str, width: int, weight_col: str | None = None) -> Column:
    """Aggregate vectors into an element-wise sum, optionally weighting each row. Nulls count as zeros."""
    weight_sql = f" * `{weight_col}`" if weight_col else ""
    sums = (
        f"coalesce(sum(coalesce(get(`{vector_col}`, {index}){weight_sql}, 0D)), 0D)"
        for index in range(width)
    )
    return expr(f"array({', '.join(sums)})")


def dot(vector_col: str, weights: Iterable[float], start: int = 0) -> Column:
    """Return the dot product of constant weights and the vector elements from index ``start`` onwards."""
    products = (
        f"`{vector_col}`[{index}] * {float(weight)!r}D"
        for index, weight in enumerate(weights, start)
    )
    return expr(" + ".join(products))


def sum_elements(vector: Column | str) -> Column:
    """Return the sum of a vector's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def divide_elements(vector: Column | str, divisor_col: str) -> Column:
    """Divide each element by the value of another column."""
    return transform(vector, lambda x: x / col(divisor_col))


def slice_vector(vector: Column | str, indices: range) -> Column:
    """Return the elements in a contiguous range of zero-based indices."""
    return F.slice(vector, indices.start + 1, len(indices))
