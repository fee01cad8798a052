"""Helpers for writing small tables as a Parquet export that both Spark and DuckDB can read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chalkline.sources.schemas import SCHEMAS

Rows = Sequence[tuple | dict]


def ms(moment: str) -> int:
    """Convert an ISO date or datetime in UTC to epoch milliseconds."""
    return round(
        datetime.fromisoformat(moment).replace(tzinfo=timezone.utc).timestamp() * 1000
    )


def add_file(folder: Path | str, table: str, rows: Rows) -> None:
    """Append a Parquet file to a table. Rows are tuples in column order or dicts omitting nulls."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / file_name)


def write_export(
    folder: Path, tables: Mapping[str, Rows] | None = None, **overrides: Rows
) -> str:
    """Write all tables, leaving those without supplied rows empty, and return the export path."""
    rows_by_table = {**(tables or {}), **overrides}
    for table in SCHEMAS:
        add_file(folder, table, rows_by_table.get(table, []))
    return str(folder)
