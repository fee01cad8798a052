"""Helpers for reading scan and shuffle metrics from a query's executed plan."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_executed_plan(rows: DataFrame) -> JavaObject:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan()


def children(node: JavaObject) -> list[JavaObject]:
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if node.nodeName().endswith("QueryStage"):
        return [node.plan()]
    child_nodes = node.children()
    return [child_nodes.apply(i) for i in range(child_nodes.size())]


def nodes(plan: JavaObject, prefix: str) -> Iterator[JavaObject]:
    """Yield the plan nodes whose names start with `prefix`."""
    if plan.nodeName().startswith(prefix):
        yield plan
    for child in children(plan):
        yield from nodes(child, prefix)


def count_shuffled_rows(rows: DataFrame) -> int:
    return sum(
        _get_metric(node, "shuffleRecordsWritten")
        for node in nodes(get_executed_plan(rows), "Exchange")
    )


def rows_scanned(rows: DataFrame) -> int:
    """Return the number of rows read after Parquet row group and page skipping."""
    return sum(
        _get_metric(node, "numOutputRows")
        for node in nodes(get_executed_plan(rows), "Scan parquet")
    )


@contextmanager
def counted_scans(spark: SparkSession) -> Iterator[Callable[[str], int]]:
    """Record the Parquet scans planned by writes and collects within the context.

    Yields a function that counts the scans whose paths contain a given substring.
    """
    dataframe_cls = type(spark.range(0))
    scanned_paths = []
    original_collect = dataframe_cls.collect
    original_write = DataFrameWriter.parquet

    def record_scans(rows: DataFrame) -> DataFrame:
        for scan in nodes(rows._jdf.queryExecution().sparkPlan(), "Scan parquet"):
            scanned_paths.append(scan.relation().location().rootPaths().toString())
        return rows

    def record_scans_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_scans(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "collect", lambda rows: original_collect(record_scans(rows))
        )
        patch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
        yield lambda substring: sum(substring in paths for paths in scanned_paths)


def _get_metric(node: JavaObject, name: str) -> int:
    return node.metrics().apply(name).value()
