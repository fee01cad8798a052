"""Offset pagination of sorted reports, with row numbers and the total row count.

A sort spec is a column name, prefixed with ``-`` for descending order. Nulls sort lowest. The
report's key always breaks ties, so pages never overlap.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.sources.scratch import eager_checkpoint

PAGE_SIZE = 50
# Pages that end within this many rows are served as a top-k, without sorting the whole report.
TOP_K_ROWS = 10_000


def parse_sort_order(
    columns: Sequence[str], sort_by: str | None, key: Sequence[str]
) -> list[Column]:
    """Parse comma-separated sort specs into sort expressions, rejecting unknown columns."""
    order = []
    for term in sort_by.split(",") if sort_by else []:
        name = term.removeprefix("-")
        if name not in columns:
            raise ValueError(
                f"cannot sort by {name!r}; choose one of {', '.join(columns)}"
            )
        order.append(
            F.asc_nulls_first(name) if name == term else F.desc_nulls_last(name)
        )
    return [*order, *map(F.asc_nulls_first, key)]


def sort_report(
    report: DataFrame, sort_by: str | None, key: Sequence[str]
) -> DataFrame:
    """Sort the full report by ``sort_by``, breaking ties by ``key``."""
    return report.orderBy(*parse_sort_order(report.columns, sort_by, key))


def paginate_report(
    report: DataFrame,
    sort_by: str | None,
    key: Sequence[str],
    page: int = 1,
    pages: int | None = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``pages`` pages from ``page``, prepending ``page_no``, ``row_no`` and ``total_rows``.

    Page numbers are 1-based, and ``pages=None`` returns all remaining pages. A page past the end
    is empty.
    """
    if min(page, 1 if pages is None else pages, size) < 1:
        raise ValueError("page, pages and size must be at least 1")
    order = parse_sort_order(report.columns, sort_by, key)
    offset = (page - 1) * size
    last_row = 2**63 - 1 if pages is None else offset + pages * size
    if last_row <= TOP_K_ROWS:
        rows = eager_checkpoint(report)
        # Partitioning by the constant total gives a single window partition, bounded by the limit.
        page_df = (
            rows.orderBy(*order)
            .limit(last_row)
            .withColumn("total_rows", rows.agg(F.count("*")).scalar())
            .withColumn("row_no", _row_number(["total_rows"], order))
            .filter(F.col("row_no") > offset)
        )
    else:
        page_df = select_row_range(
            report, [], order, F.lit(offset + 1), F.lit(last_row)
        )
    page_no = F.ceil(F.col("row_no") / size).cast("int").alias("page_no")
    return page_df.select(page_no, "row_no", "total_rows", *report.columns).orderBy(
        "row_no"
    )


def build_sort_columns(
    sort_by: str, rows: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Build sort columns for groups that each have their own sort spec in the ``sort_by`` column.

    Returns one column per direction and data type, named ``asc_<type>`` or ``desc_<type>``. All
    are null except the one that matches the group's sort spec.
    """
    cases = defaultdict(list)
    for direction, prefix in (("asc", ""), ("desc", "-")):
        for name, dtype in rows.select(*columns).dtypes:
            cases[f"{direction}_{dtype}"].append(f"WHEN '{prefix}{name}' THEN {name}")
    return {
        name: F.expr(f"CASE {sort_by} {' '.join(when)} END")
        for name, when in cases.items()
    }


def with_row_numbers(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add each row's ``row_no`` within its group and the group's ``total_rows``."""
    return select_row_range(rows, group_by, order, F.lit(1), F.lit(2**63 - 1))


def select_row_range(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column],
    first: Column,
    last: Column,
) -> DataFrame:
    """Select rows ``first`` to ``last`` of each sorted group, with ``row_no`` and ``total_rows``.

    The bounds may depend on the grouping columns. To avoid processing a whole group in one task,
    rows are range-partitioned into blocks, offsets are computed from the block sizes, and only
    blocks that overlap the requested range are sorted. The checkpoint pins the partition
    boundaries, which Spark determines by sampling.
    """
    blocks = eager_checkpoint(
        rows.repartitionByRange(*group_by, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    block_keys = [*group_by, "_block"]
    group_window = Window.partitionBy(*group_by)
    target_blocks = (
        blocks.groupBy(*block_keys)
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_block")) - F.col("_size"),
        )
        .withColumn("total_rows", F.sum("_size").over(group_window))
        .filter(
            (F.col("_before") < last) & (F.col("_before") + F.col("_size") >= first)
        )
    )
    return (
        blocks.join(target_blocks, block_keys)
        .withColumn("row_no", F.col("_before") + _row_number(block_keys, order))
        .filter(F.col("row_no").between(first, last))
        .drop("_block", "_size", "_before")
    )


def _row_number(group_by: Sequence[str], order: Sequence[Column]) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order)).cast("long")
    )
