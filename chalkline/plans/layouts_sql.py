"""DuckDB SQL for bucketed table row counts. Reports on these tables use the standard report SQL."""

from chalkline.sources.bucketed import BUCKETED_TABLES

BUCKETED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in BUCKETED_TABLES
)
