"""School and teacher reports: filtering, pagination, batch requests and per-period tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.defaults import (
    PLATFORM_TIMEZONE,
    TERM_END,
    TERM_START,
    WEEK_END,
    WEEK_END_S,
    WEEK_START,
    WEEK_START_S,
)
from chalkline.functions.dates import UTC
from chalkline.operators import reports
from chalkline.operators.activity import TEACHER_CLASS_KEYS
from chalkline.operators.paging import paginate_report
from chalkline.operators.periods import Calendar, day_window
from chalkline.operators.requests import (
    get_rejected_requests,
    serve_school_requests,
    serve_teacher_requests,
)
from chalkline.sources.scratch import resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import Source, Tables, load_tables


def school_usage_report(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    province: str | None = None,
    city: str | None = None,
    school: str | None = None,
) -> DataFrame:
    """Aggregate registrations, activations, assignments, submissions and gradings per school.

    ``province``, ``city`` and ``school`` are optional name substring filters, combined with AND.
    The report is empty if the start or end date is missing.
    """
    window = day_window(start, end, tz)
    return reports.school_usage_report(
        load_tables(spark, source), window, province, city, school
    )


def teacher_class_report(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    teacher: str | None = None,
) -> DataFrame:
    """Aggregate assignments, submissions and gradings per teacher and class.

    ``teacher`` is an optional name substring filter. The report is empty if either date is missing.
    """
    window = day_window(start, end, tz)
    return reports.teacher_class_report(load_tables(spark, source), window, teacher)


def school_report_local_time(
    spark: SparkSession,
    source: Source,
    start_s: int | None = WEEK_START_S,
    end_s: int | None = WEEK_END_S,
    tz: str = PLATFORM_TIMEZONE,
) -> DataFrame:
    """Build the school report for the local date range spanned by two timestamps.

    Both are epoch seconds, as sent by the search form. If either is missing or 0, the report is
    empty.
    """
    return reports.school_usage_report(
        load_tables(spark, source), day_window(start_s, end_s, tz)
    )


def school_report_by_names(
    spark: SparkSession,
    source: Source,
    province: str | None = "north",
    city: str | None = "PORT",
    school: str | None = " school",
) -> DataFrame:
    """Run a saved search of the default week's school report by province, city and school name."""
    return school_usage_report(
        spark, source, province=province, city=city, school=school
    )


def teacher_report_by_name(
    spark: SparkSession, source: Source, teacher: str | None = " VEL "
) -> DataFrame:
    """Run a saved search of the default week's teacher report by teacher name substring."""
    return teacher_class_report(spark, source, teacher=teacher)


def school_report_page(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    province: str | None = None,
    city: str | None = None,
    school: str | None = None,
    sort_by: str | None = "-submissions",
    page: int = 1,
    pages: int = 2,
) -> DataFrame:
    """Return sorted pages of the school report, 50 rows each, with the total row count."""
    report = school_usage_report(spark, source, start, end, tz, province, city, school)
    return paginate_report(report, sort_by, ["school_id"], page, pages)


def school_report_deep_page(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    sort_by: str | None = "-assigned_seats",
    page: int | None = None,
) -> DataFrame:
    """Return all pages of the sorted school report, or a single ``page`` at any offset.

    A leading ``-`` in ``sort_by`` sorts descending. Nulls are preserved and rank below any number.
    """
    report = school_usage_report(spark, source, start, end, tz)
    if page is None:
        return paginate_report(report, sort_by, ["school_id"], pages=None)
    return paginate_report(report, sort_by, ["school_id"], page)


def teacher_report_page(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    teacher: str | None = None,
    sort_by: str | None = "-submissions",
    page: int = 1,
    pages: int = 2,
) -> DataFrame:
    """Return sorted pages of the teacher report, 50 rows each, with the total row count."""
    report = teacher_class_report(spark, source, start, end, tz, teacher)
    return paginate_report(report, sort_by, TEACHER_CLASS_KEYS, page, pages)


def school_report_requests(
    spark: SparkSession, source: Source, target: str | None = None, tz: str = UTC
) -> DataFrame:
    """Serve all school report requests in one pass.

    Requests with an unknown sort column are written to the ``rejected_school_requests`` table.
    """
    tables = load_tables(spark, source)
    _write_rejected_requests(spark, tables, "school", target)
    return serve_school_requests(tables, tables.report_requests, tz)


def teacher_report_requests(
    spark: SparkSession, source: Source, target: str | None = None, tz: str = UTC
) -> DataFrame:
    """Serve all teacher report requests in one pass.

    Requests with an unknown sort column are written to the ``rejected_teacher_requests`` table.
    """
    tables = load_tables(spark, source)
    _write_rejected_requests(spark, tables, "teacher", target)
    return serve_teacher_requests(tables, tables.report_requests, tz)


def rejected_report_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report requests rejected because their sort column is unknown."""
    return get_rejected_requests(load_tables(spark, source).report_requests)


def school_usage_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = TERM_START,
    last: date = TERM_END,
    tz: str = UTC,
) -> DataFrame:
    """Write the school report for each day from ``first`` to ``last``, computed in one pass.

    A rerun overwrites only those days' partitions. Returns the stored table.
    """
    calendar = Calendar(first, last, tz)
    report = reports.school_usage_report(load_tables(spark, source), calendar)
    return _store_report(
        report, calendar, f"{resolve_output_folder(spark, target)}/school_usage_daily"
    )


def teacher_class_weekly(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = TERM_START,
    last: date = TERM_END,
    tz: str = UTC,
) -> DataFrame:
    """Write the teacher report for each Monday-to-Sunday week overlapping ``first`` to ``last``.

    A rerun overwrites only those weeks' partitions. Returns the stored table.
    """
    calendar = Calendar.of_weeks(first, last, tz)
    report = reports.teacher_class_report(load_tables(spark, source), calendar)
    return _store_report(
        report, calendar, f"{resolve_output_folder(spark, target)}/teacher_class_weekly"
    )


def _write_rejected_requests(
    spark: SparkSession, tables: Tables, kind: str, target: str | None
) -> None:
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, target)}/rejected_{kind}_requests"
    )
    table.replace_all(get_rejected_requests(tables.report_requests, [kind]))


def _store_report(report: DataFrame, calendar: Calendar, path: str) -> DataFrame:
    table = StoredTable(report.sparkSession, path, calendar.keys[0])
    table.replace(report, calendar.starts)
    return table.read()
