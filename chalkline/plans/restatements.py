"""Impact of the change log on previously published metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import ONE_WEEK_BEFORE_TERM_END, TERM_END
from chalkline.functions.dates import UTC, is_time_set, local_date
from chalkline.functions.flags import is_answer_graded
from chalkline.operators.changes import apply_changes, get_latest_changes
from chalkline.operators.frames import combine_totals_by_key
from chalkline.operators.periods import day_window
from chalkline.operators.reports import school_usage_report
from chalkline.sources.tables import Source, load_tables

_ANSWER_DERIVED_MEASURES = [
    "submissions",
    "active_students",
    "gradings",
    "active_teachers",
]


def school_report_restatement(
    spark: SparkSession,
    source: Source,
    start: date | None = ONE_WEEK_BEFORE_TERM_END,
    end: date | None = TERM_END,
    tz: str = UTC,
) -> DataFrame:
    """Return old and new metrics for schools whose report differs after merging the change log."""
    tables = load_tables(spark, source)
    window = day_window(start, end, tz)
    merged_tables = tables.with_answers(
        apply_changes(tables.answers, tables.answer_changes)
    )
    reports = {
        "old": school_usage_report(tables, window),
        "new": school_usage_report(merged_tables, window),
    }
    old, new = (
        F.array(*(f"{version}_{measure}" for measure in _ANSWER_DERIVED_MEASURES))
        for version in reports
    )
    return combine_totals_by_key(reports, "school_id", _ANSWER_DERIVED_MEASURES).filter(
        old != new
    )


def grading_lateness(spark: SparkSession, source: Source, tz: str = UTC) -> DataFrame:
    """Count change log gradings by the lag in days between grading and commit.

    The nightly job misses gradings that arrive a day or more late, so this shows the lookback
    window a repair needs. Only the latest change for each answer is counted.
    """
    changes = get_latest_changes(load_tables(spark, source).answer_changes)
    days_late = F.datediff(local_date("changed_ms", tz), local_date("checked_ms", tz))
    return (
        changes.filter(
            (F.col("change_kind") == "put")
            & is_answer_graded()
            & is_time_set("checked_ms")
        )
        .groupBy(days_late.alias("days_late"))
        .agg(
            F.count("*").alias("gradings"),
            F.count_distinct("student_id").alias("students"),
        )
    )
