"""Name search: a substring search index and a user-level drilldown for matching schools."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import WEEK_END, WEEK_START
from chalkline.functions.dates import UTC
from chalkline.functions.search import NO_FILTER_VALUES, TRIM_CHARS
from chalkline.operators.frames import (
    create_literal_rows,
    explode_variants,
    union_by_name,
)
from chalkline.operators.name_index import NameIndex
from chalkline.operators.periods import day_window
from chalkline.operators.reports import find_schools_by_name
from chalkline.operators.school_metrics import school_user_contributions
from chalkline.sources.scratch import resolve_output_folder
from chalkline.sources.tables import Source, Tables, load_tables

# Maps each searchable table to its (id column, name column).
_NAME_COLUMNS_BY_TABLE = {
    "areas": ("area_id", "area_name"),
    "schools": ("school_id", "school_name"),
    "users": ("user_id", "full_name"),
}
# Maps each search form field to its (report kind, table to search).
_SEARCH_FIELDS = {
    "province": ("school", "areas"),
    "city": ("school", "areas"),
    "school": ("school", "schools"),
    "teacher": ("teacher", "users"),
}


def school_people_drilldown(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    province: str | None = "north",
    city: str | None = "PORT",
    school: str | None = " school",
) -> DataFrame:
    """Break down the school report's metrics by user for schools matching the name filters.

    Each school's rows sum to its report totals. Other users' events are not shuffled or
    aggregated. An empty string disables a filter.
    """
    tables = load_tables(spark, source)
    matched_schools = find_schools_by_name(tables, province, city, school)
    window = day_window(start, end, tz)
    return school_user_contributions(
        tables, window, tables.schools if matched_schools is None else matched_schools
    )


def name_search_index(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Index all area, school and user names, then look up every request's search terms.

    A rerun overwrites the index. Returns one row per request, ``search_field`` and matching name.
    Terms that are null, empty or ``0`` are skipped; teacher terms are trimmed after that check.
    """
    tables = load_tables(spark, source)
    index = _open_name_index(spark, resolve_output_folder(spark, target))
    index.write(_union_names(tables))
    return _matches(index, tables.report_requests)


def update_name_index(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Apply name inserts, updates and deletes to the stored index, then look up all search terms.

    Returns the same result as ``name_search_index`` without rewriting rows for unchanged names.
    """
    tables = load_tables(spark, source)
    index = _open_name_index(spark, target)
    index.update(_union_names(tables))
    return _matches(index, tables.report_requests)


def find_names_containing(
    spark: SparkSession, target: str, table: str, text: str
) -> DataFrame:
    """Return area, school or user names containing ``text``, with ids, from the stored index."""
    if table not in _NAME_COLUMNS_BY_TABLE:
        raise ValueError(
            f"table must be one of {', '.join(_NAME_COLUMNS_BY_TABLE)}, not {table!r}"
        )
    matches = _open_name_index(spark, target).search(
        create_literal_rows(spark, {"kind": table, "text": text})
    )
    return matches.select("id", "name").toDF(*_NAME_COLUMNS_BY_TABLE[table])


def _open_name_index(spark: SparkSession, folder: str) -> NameIndex:
    return NameIndex(spark, f"{folder}/name_index")


def _union_names(tables: Tables) -> DataFrame:
    return union_by_name(
        tables[table].select(F.lit(table), *columns).toDF("kind", "id", "name")
        for table, columns in _NAME_COLUMNS_BY_TABLE.items()
    )


def _matches(index: NameIndex, requests: DataFrame) -> DataFrame:
    matches = index.search(_extract_search_terms(requests))
    return matches.selectExpr(
        "request_id", "search_field", "id AS match_id", "name AS match_name"
    )


def _extract_search_terms(requests: DataFrame) -> DataFrame:
    fields = [
        {
            "search_field": field,
            "form": report_kind,
            "kind": table,
            "text": F.col(f"{field}_text"),
        }
        for field, (report_kind, table) in _SEARCH_FIELDS.items()
    ]
    text = F.col("text")
    is_teacher = F.col("search_field") == "teacher"
    return (
        requests.select("request_id", "report_kind", explode_variants(*fields))
        .filter((F.col("report_kind") == F.col("form")) & ~text.isin(*NO_FILTER_VALUES))
        .withColumn(
            "text", F.when(is_teacher, F.btrim(text, F.lit(TRIM_CHARS))).otherwise(text)
        )
    )
