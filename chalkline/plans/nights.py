"""Local-time reports: the nightly merge and publish job, and the same rows for a date range."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import (
    CHANGE_LOG_END,
    PLATFORM_TIMEZONE,
    TERM_END,
    WEEK_END_S,
    WEEK_START_S,
)
from chalkline.functions.dates import (
    ONE_DAY,
    epoch_ms_to_date,
    date_range,
    midnight_ms,
    now_ms,
)
from chalkline.operators.frames import run_concurrently, union_by_name
from chalkline.operators.periods import day_window, previous_day
from chalkline.operators.reports import (
    SCHOOL_MEASURES,
    school_usage_report,
    teacher_class_report,
)
from chalkline.operators.scopes import prune_tables_by_periods
from chalkline.operators.student_metrics import (
    Memberships,
    located_memberships,
    student_daily_rollup,
)
from chalkline.plans.ingest import answer_changes_merge
from chalkline.plans.rollups import midnight_rollups
from chalkline.sources.scratch import resolve_output_folder, scratch_scope
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import Source, Tables, load_tables

_REPORTS = ("school", "teacher", "student")
_LEADING_COLUMNS = [
    *(
        "report_name",
        "stat_day",
        "province_id",
        "city_id",
        "county_id",
        "school_id",
        "grade_id",
    ),
    *("class_id", "teacher_id", "student_id", "phone", "subject_id"),
]
NIGHTLY_COLUMNS = [
    *_LEADING_COLUMNS,
    *SCHOOL_MEASURES,
    *(
        "assignments",
        "platform_assignments",
        "graded_count",
        "checked_ms",
        "created_ms",
    ),
]


def publish_nightly_reports(
    spark: SparkSession,
    source: Source,
    target: str,
    run_ms: int | None = None,
    tz: str = PLATFORM_TIMEZONE,
    *,
    memberships: Memberships | None = None,
) -> DataFrame:
    """Merge changes made before ``run_ms``, then publish the reports for the previous local day.

    Each report is written to a table partitioned by day. A day is committed to ``published_days``
    only after all three writes succeed, and is never rewritten. This makes the job idempotent and
    safe to retry after an interruption. ``run_ms`` defaults to now. Returns all published rows.
    """
    run_ms = now_ms() if run_ms is None else run_ms
    tables = load_tables(spark, source)
    day = previous_day(run_ms, tz)
    changes_df = tables.answer_changes.filter(F.col("changed_ms") < run_ms)
    merged_tables = tables.with_answers(
        answer_changes_merge(spark, tables.with_changes(changes_df), target)
    )

    window = day_window(day, day, tz)
    builders = {
        "school": lambda day_tables: school_usage_report(day_tables, window),
        "teacher": lambda day_tables: teacher_class_report(day_tables, window),
        "student": lambda day_tables: student_daily_rollup(
            day_tables, window, run_ms, memberships
        ),
    }

    def write_report(day_tables: Tables, name: str) -> None:
        with scratch_scope():
            report_df = builders[name](day_tables).withColumn("stat_day", F.lit(day))
            _report_table(spark, target, name).replace(report_df, [day])

    published_table = _published_days_table(spark, target)
    if day not in published_table.partitions():
        with scratch_scope():
            run_concurrently(
                spark,
                partial(write_report, prune_tables_by_periods(merged_tables, window)),
                _REPORTS,
            )
        commit_df = spark.range(1, numPartitions=1).select(
            F.lit(day), F.lit(run_ms).cast("long")
        )
        published_table.replace(commit_df.toDF("stat_day", "run_ms"), [day])
    return read_published_reports(spark, target)


def nightly_reports_run(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = TERM_END,
    last: date = CHANGE_LOG_END,
    tz: str = PLATFORM_TIMEZONE,
) -> DataFrame:
    """Backfill the days from ``first`` to ``last``, each as of the following local midnight."""
    tables = load_tables(spark, source)
    folder = resolve_output_folder(spark, target)
    days = date_range(first, last)
    unpublished_days = set(days) - set(
        _published_days_table(spark, folder).partitions()
    )
    with scratch_scope():
        memberships = located_memberships(tables) if unpublished_days else None
        for day in days:
            run_ms = midnight_ms(day + ONE_DAY, tz)
            publish_nightly_reports(
                spark, tables, folder, run_ms, tz, memberships=memberships
            )
    return read_published_reports(spark, folder)


def read_published_reports(spark: SparkSession, target: str) -> DataFrame:
    """Union the three reports for all published days, filling missing columns with null."""
    days = _published_days_table(spark, target).partitions()
    return union_by_name(
        _report_table(spark, target, name)
        .read(days)
        .withColumn("report_name", F.lit(name))
        for name in _REPORTS
    ).select(*NIGHTLY_COLUMNS)


def teacher_report_local_time(
    spark: SparkSession,
    source: Source,
    start_s: int | None = WEEK_START_S,
    end_s: int | None = WEEK_END_S,
    tz: str = PLATFORM_TIMEZONE,
) -> DataFrame:
    """Build the teacher report and daily student rollups for a local date range.

    The range runs from the day containing ``start_s`` to the day containing ``end_s``. Both are
    epoch seconds; if either is missing or 0, the result is empty. ``report_name`` is ``teacher`` or
    ``student``. Student rows have a ``stat_day`` and match the output of the following nightly run.
    Columns missing from a report are null.
    """
    tables = load_tables(spark, source)
    window = day_window(start_s, end_s, tz)
    if window.lo_ms <= window.hi_ms:
        days = date_range(
            epoch_ms_to_date(window.lo_ms, tz), epoch_ms_to_date(window.hi_ms, tz)
        )
        student_rollups_df = midnight_rollups(tables, days, tz)
    else:
        student_rollups_df = midnight_rollups(tables, [TERM_END], tz).limit(0)
    reports = {
        "teacher": teacher_class_report(tables, window),
        "student": student_rollups_df,
    }
    combined_df = union_by_name(
        df.withColumn("report_name", F.lit(name)) for name, df in reports.items()
    )
    return combined_df.select(
        *_LEADING_COLUMNS,
        *(
            "assignments",
            "submissions",
            "gradings",
            "graded_students",
            "platform_assignments",
        ),
        *("graded_count", "checked_ms", "created_ms"),
    )


def _report_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/nightly_{name}_report", "stat_day")


def _published_days_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/published_days", "stat_day")
