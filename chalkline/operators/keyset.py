"""Keyset pagination over a report that is sorted once and persisted.

A cursor encodes a row's sort values and key. It identifies a position in the sort order rather than
an offset, so readers neither skip nor repeat unchanged rows when the report is rewritten.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.paging import PAGE_SIZE, with_row_numbers, parse_sort_order
from chalkline.sources.stored import GROUP_ROWS, StoredTable

_GROUP_ROWS, _SECTION_ROWS = 2**12, 2**20
# This partition duplicates the last row of each row group, as a sparse index for locating cursors.
_BOUNDARY_PARTITION = -1


class StoredOrder:
    """Paginator for a sorted report at ``path``. Nulls sort lowest, and the key breaks ties."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path)

    def exists(self) -> bool:
        return self._table.exists()

    def write(self, report: DataFrame, sort_by: str | None, key: Sequence[str]) -> None:
        """Number the rows and write them in partitions of about a million, with small row groups."""
        numbered = with_row_numbers(
            report, [], parse_sort_order(report.columns, sort_by, key)
        )
        row_no = F.col("row_no")
        partition = F.expr(f"(row_no - 1) div {_SECTION_ROWS}")
        is_boundary = (row_no % _GROUP_ROWS == 0) | (row_no == F.col("total_rows"))
        partitions = F.array_compact(
            F.array(partition, F.when(is_boundary, _BOUNDARY_PARTITION))
        )
        partitioned = (
            numbered.select("row_no", "total_rows", *report.columns)
            .withColumn("section", F.explode(partitions))
            .repartition("section")
            .sortWithinPartitions("section", "row_no")
        )
        properties = {
            "order": ",".join(filter(None, [sort_by, *key])),
            GROUP_ROWS: _GROUP_ROWS,
        }
        self._table.rebuild(partitioned, "section", properties)

    def page(
        self, after: str | None = None, before: str | None = None, size: int = PAGE_SIZE
    ) -> DataFrame:
        """Return the ``size`` rows directly after or before a cursor, or the first page by default.

        Each row includes ``row_no``, ``total_rows`` and ``cursor``. At any page depth, this reads
        the boundary partition and up to three row groups, and sorts only the page itself. A cursor
        from a different sort order is rejected.
        """
        if size < 1 or (after and before):
            raise ValueError(
                "size must be at least 1, and only one cursor can be given"
            )
        if before:
            first = self._first_row(self._is_past(before, or_at=True)) - size
        else:
            first = self._first_row(self._is_past(after, or_at=False)) if after else 1
        values = F.struct(
            *(F.col(term.removeprefix("-")).alias(term) for term in self._terms())
        )
        cursor = F.hex(F.to_json(values, {"ignoreNullFields": "false"}))
        page_df = self._rows(max(first, 1), first + size - 1)
        return page_df.withColumn("cursor", cursor).orderBy("row_no").limit(size)

    def _terms(self) -> list[str]:
        return list(dict.fromkeys(self._table.properties["order"].split(",")))

    def _rows(self, first: int, last: int) -> DataFrame:
        partitions = range(
            (first - 1) // _SECTION_ROWS, (last - 1) // _SECTION_ROWS + 1
        )
        df = self._table.read(partitions).drop("section")
        return df.filter(F.col("row_no").between(first, last))

    def _first_row(self, predicate: Column) -> int:
        """Return the first row number matching a cursor predicate, or the row count + 1 if none."""
        min_row = F.min(F.when(predicate, F.col("row_no")))
        boundary, total = (
            self._table.read([_BOUNDARY_PARTITION])
            .agg(min_row, F.max("row_no"))
            .first()
        )
        if boundary is None:
            return (total or 0) + 1
        return (
            self._rows(boundary - (boundary - 1) % _GROUP_ROWS, boundary)
            .agg(min_row)
            .first()[0]
        )

    def _is_past(self, cursor: str, or_at: bool) -> Column:
        try:
            values = dict(json.loads(bytes.fromhex(cursor)))
        except (TypeError, ValueError) as error:
            raise ValueError(f"{cursor!r} is no cursor") from error
        if list(values) != self._terms():
            raise ValueError(
                f"the cursor is for the order {list(values)}, not {self._terms()}"
            )

        predicate = F.lit(or_at)
        for term, value in reversed(values.items()):
            column = F.col(term.removeprefix("-"))
            descending = term.startswith("-")
            if value is None:
                sorts_after = F.lit(False) if descending else column.isNotNull()
            else:
                sorts_after = (
                    (column < value) | column.isNull() if descending else column > value
                )
            predicate = sorts_after | (column.eqNullSafe(value) & predicate)
        return predicate
