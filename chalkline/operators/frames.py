"""Small helpers for combining DataFrames and running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import sum_columns

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union and one aggregation can replace a chain of outer joins, and treat null keys as equal.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing a map type, which Spark cannot hash."""
    return [F.col(f"`{name}`") for name, dtype in df.dtypes if "map<" not in dtype]


def combine_totals_by_key(
    dfs: Mapping[str, DataFrame], key: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each DataFrame's measures by ``key`` as ``<name>_<measure>``, with 0 for missing keys."""
    combined_df = union_by_name(
        df.select(
            key, *(F.col(measure).alias(f"{name}_{measure}") for measure in measures)
        )
        for name, df in dfs.items()
    )
    columns = [f"{name}_{measure}" for measure in measures for name in dfs]
    return combined_df.groupBy(key).agg(*sum_columns(*columns))


def explode_variants(*variants: Mapping[str, Column | int | str]) -> Column:
    """Explode each row into one row per variant in a single scan. Plain values become literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def create_literal_rows(
    spark: SparkSession, *rows: Mapping[str, int | str]
) -> DataFrame:
    """Create literal rows to union with data, so that their groups exist even without input."""
    return spark.range(1, numPartitions=1).select(explode_variants(*rows))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
