"""Individual report metrics, each exposed as a job over a local date range.

A range runs from 00:00:00 on ``start`` to 23:59:59.000 on ``end``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.defaults import WEEK_END, WEEK_START
from chalkline.functions.dates import UTC
from chalkline.operators import class_metrics, school_metrics, student_metrics
from chalkline.operators.periods import day_window
from chalkline.sources.tables import Source, load_tables


def school_assignments(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    schools: list[int] | None = None,
) -> DataFrame:
    """Count teachers who assigned homework and sum assigned seats, by the teacher's school."""
    tables = load_tables(spark, source)
    return school_metrics.school_assignments(
        tables, day_window(start, end, tz), schools
    )


def school_submissions(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    schools: list[int] | None = None,
) -> DataFrame:
    """Count submissions and distinct submitting students, by the student's school."""
    tables = load_tables(spark, source)
    return school_metrics.school_submissions(
        tables, day_window(start, end, tz), schools
    )


def school_gradings(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    schools: list[int] | None = None,
) -> DataFrame:
    """Count graded submissions and distinct graded students, by the student's school."""
    tables = load_tables(spark, source)
    return school_metrics.school_gradings(tables, day_window(start, end, tz), schools)


def school_parent_activations(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    schools: list[int] | None = None,
) -> DataFrame:
    """Count newly registered, activated parents, by their child's school."""
    tables = load_tables(spark, source)
    return school_metrics.school_parent_activations(
        tables, day_window(start, end, tz), schools
    )


def school_registrations(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    schools: list[int] | None = None,
) -> DataFrame:
    """Count new accounts per school."""
    tables = load_tables(spark, source)
    return school_metrics.school_registrations(
        tables, day_window(start, end, tz), schools
    )


def school_role_activations(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    schools: list[int] | None = None,
) -> DataFrame:
    """Count teachers and students who used their account for the first time, per school."""
    tables = load_tables(spark, source)
    return school_metrics.school_role_activations(
        tables, day_window(start, end, tz), schools
    )


def school_active_teachers(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Count teachers who assigned homework or graded submissions, per school."""
    tables = load_tables(spark, source)
    return school_metrics.school_active_teachers(tables, day_window(start, end, tz))


def class_assignments(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Count total and platform-provided assignments per teacher and class."""
    tables = load_tables(spark, source)
    return class_metrics.class_assignments(tables, day_window(start, end, tz))


def class_submissions(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Count submissions per teacher and class."""
    tables = load_tables(spark, source)
    return class_metrics.class_submissions(tables, day_window(start, end, tz))


def class_gradings(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Count graded answers and distinct graded students per teacher and class."""
    tables = load_tables(spark, source)
    return class_metrics.class_gradings(tables, day_window(start, end, tz))


def active_teacher_classes(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Return teacher-class pairs that have assignments or submissions, with grade and location."""
    tables = load_tables(spark, source)
    return class_metrics.active_teacher_classes(tables, day_window(start, end, tz))


def student_gradings(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Return the graded answer count and latest check time per student."""
    tables = load_tables(spark, source)
    return student_metrics.student_gradings(tables, day_window(start, end, tz))


def populated_schools(spark: SparkSession, source: Source) -> DataFrame:
    """Return schools that have at least one account, with their location."""
    return school_metrics.populated_schools(load_tables(spark, source))
