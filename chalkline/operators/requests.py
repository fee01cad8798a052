"""Serve a batch of report requests, each with its own date range, filters, sort order and page.

Sources are read once per batch, and requests for the same date range share one report.
A request with invalid dates, an unknown sort column or a page past the end returns no rows and
does not affect the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import UTC
from chalkline.functions.search import name_matches
from chalkline.operators.activity import TEACHER_CLASS_KEYS
from chalkline.operators.joins import lookup_join
from chalkline.operators.paging import PAGE_SIZE, select_row_range, build_sort_columns
from chalkline.operators.periods import Periods, RequestedRanges
from chalkline.operators.reports import (
    SCHOOL_REPORT_COLUMNS,
    TEACHER_REPORT_COLUMNS,
    named_teacher_report,
    school_usage_report,
)
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import Tables

Report = Callable[[Tables, Periods], DataFrame]

_REPORT_COLUMNS = {"school": SCHOOL_REPORT_COLUMNS, "teacher": TEACHER_REPORT_COLUMNS}


def serve_school_requests(
    tables: Tables,
    requests: DataFrame,
    tz: str = UTC,
    report_fn: Report = school_usage_report,
) -> DataFrame:
    """Return the requested page of the school report for each ``school`` request."""
    ranges = RequestedRanges(
        requests.filter(_is_report_kind("school") & _has_valid_sort("school")), tz
    )
    name_lookup = tables.schools.select(
        "school_id", "school_name", "province_id", "city_id"
    )
    for level in ("province", "city"):
        areas = tables.areas.toDF(f"{level}_id", f"{level}_name")
        name_lookup = lookup_join(name_lookup, areas, f"{level}_id", "left").drop(
            f"{level}_id"
        )
    report_df = report_fn(tables, ranges).join(name_lookup, "school_id")
    matches_filters = (
        name_matches("province_name", F.col("province_text"))
        & name_matches("city_name", F.col("city_text"))
        & name_matches("school_name", F.col("school_text"))
    )
    return _fetch_requested_pages(
        report_df, ranges, matches_filters, SCHOOL_REPORT_COLUMNS, ["school_id"]
    )


def serve_teacher_requests(
    tables: Tables,
    requests: DataFrame,
    tz: str = UTC,
    report_fn: Report = named_teacher_report,
) -> DataFrame:
    """Return the requested page of the named teacher report for each ``teacher`` request."""
    ranges = RequestedRanges(
        requests.filter(_is_report_kind("teacher") & _has_valid_sort("teacher")), tz
    )
    report_df = report_fn(tables, ranges)
    matches_filters = name_matches("full_name", F.col("teacher_text"), trim=True)
    return _fetch_requested_pages(
        report_df, ranges, matches_filters, TEACHER_REPORT_COLUMNS, TEACHER_CLASS_KEYS
    )


def get_rejected_requests(
    requests: DataFrame, kinds: Sequence[str] = tuple(_REPORT_COLUMNS)
) -> DataFrame:
    """Return the requests whose sort column is not in their report."""
    is_rejected = F.lit(False)
    for kind in kinds:
        is_rejected |= _is_report_kind(kind) & ~_has_valid_sort(kind)
    return requests.filter(is_rejected).select("request_id", "report_kind", "sort_by")


def _is_report_kind(kind: str) -> Column:
    return F.col("report_kind") == kind


def _has_valid_sort(kind: str) -> Column:
    valid_sorts = [
        "",
        *(prefix + name for prefix in ("", "-") for name in _REPORT_COLUMNS[kind]),
    ]
    return F.col("sort_by").isNull() | F.col("sort_by").isin(valid_sorts)


def _fetch_requested_pages(
    report_df: DataFrame,
    ranges: RequestedRanges,
    matches_filters: Column,
    columns: Sequence[str],
    key_columns: Sequence[str],
) -> DataFrame:
    """Materialize the reports, rank only sort values and keys, then join measures to each page."""
    # A struct join key also matches rows where the teacher is null.
    report_df = materialize(report_df).withColumn(
        "row_key", F.struct(*key_columns, *ranges.keys)
    )
    sort_columns = build_sort_columns("sort_by", report_df, columns)
    page_no = F.greatest(F.col("page_no").cast("long"), F.lit(1))
    matched_df = (
        lookup_join(report_df, ranges.forms, ranges.keys)
        .filter(matches_filters)
        .withColumns({"last_row": page_no * PAGE_SIZE, **sort_columns})
        .select("request_id", "last_row", "row_key", *sort_columns)
    )
    sort_order = [
        F.desc(name) if name.startswith("desc") else F.asc(name)
        for name in sort_columns
    ]
    sort_order.append(F.asc("row_key"))
    last_row = F.col("last_row")
    pages = select_row_range(
        matched_df,
        ["request_id", "last_row"],
        sort_order,
        last_row - (PAGE_SIZE - 1),
        last_row,
    )
    return pages.join(report_df, "row_key").select(
        "request_id", "row_no", "total_rows", *columns
    )
