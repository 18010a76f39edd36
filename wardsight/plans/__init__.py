"""Batch jobs. Each takes a SparkSession and a table source, and returns a DataFrame.

Jobs that write data also take an ``output`` directory, which defaults to a scratch directory that
lasts for the lifetime of the application. The ``*_sql`` modules contain equivalent DuckDB SQL
queries, which the tests use as reference implementations.
"""
