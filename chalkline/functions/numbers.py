"""Aggregation and arithmetic helpers with explicit null and zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def null_to_zero(column: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return F.coalesce(column, F.lit(0)).alias(column)


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, preserving its name. Empty or all-null input sums to 0."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def max_columns(*columns: str) -> list[Column]:
    """Return the maximum of each column, preserving its name and ignoring nulls."""
    return [F.max(column).alias(column) for column in columns]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)
