"""Bucketed and clustered table layouts that let reports avoid a shuffle or skip most of a scan."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import TERM_END, TERM_START, WEEK_END, WEEK_START
from chalkline.functions.dates import ONE_DAY, UTC
from chalkline.functions.numbers import sum_columns
from chalkline.operators.frames import run_concurrently, explode_variants, union_by_name
from chalkline.operators.periods import Calendar, day_window
from chalkline.operators.reports import school_usage_report, teacher_class_report
from chalkline.sources.answer_copy import MergeOnReadAnswerTable
from chalkline.sources.bucketed import BUCKETED_TABLES, BUCKETS, BucketedTable
from chalkline.sources.day_store import LAYOUTS
from chalkline.sources.scratch import resolve_output_folder
from chalkline.sources.stored import GROUP_ROWS
from chalkline.sources.tables import Source, Tables, load_tables


def bucketed_tables_store(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write users, assignments and homeworks bucketed by id, and return their row counts.

    Jobs that use ``target`` as their source can then join these tables without shuffling them.
    ``source`` may be the same folder. ``buckets`` defaults to ``spark.sql.shuffle.partitions``.
    """
    folder = resolve_output_folder(spark, target)
    _write_bucketed_tables(
        spark, load_tables(spark, source), folder, BUCKETED_TABLES, buckets
    )
    bucketed_tables = load_tables(spark, folder)
    return union_by_name(
        bucketed_tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in BUCKETED_TABLES
    )


def school_report_from_buckets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Build the school report from bucketed tables in ``target``, writing any missing ones."""
    tables = _load_with_bucketed_tables(spark, source, target, ["users", "assignments"])
    return school_usage_report(tables, day_window(start, end, tz))


def teacher_report_from_buckets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Build the teacher report from bucketed tables in ``target``, writing any missing ones."""
    tables = _load_with_bucketed_tables(spark, source, target, BUCKETED_TABLES)
    return teacher_class_report(tables, day_window(start, end, tz))


def store_clustered_answers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = TERM_START,
    last: date = TERM_END,
) -> DataFrame:
    """Write the answers clustered by upload and check time, and return data-skipping statistics.

    For each ``layout`` (upload or check) and each week from ``first`` to ``last``, ``rows_wanted``
    counts rows with that timestamp in the week, and ``rows_read`` counts rows in row groups that
    cannot be skipped. If ``source`` is the same folder, the existing table is compacted, which
    preserves its record of merged changes.
    """
    answer_table = MergeOnReadAnswerTable(
        spark, folder := resolve_output_folder(spark, target)
    )
    if source in (folder, f"{folder}/") and answer_table.exists():
        answer_table.compact()
    else:
        answer_table.rebuild(load_tables(spark, source).answers)
    row_group = F.expr(
        f"_metadata.row_index div {answer_table.base.properties[GROUP_ROWS]}"
    ).alias("group")
    clustered_df = answer_table.base.read().select(
        "_metadata.file_path", row_group, *LAYOUTS
    )
    weeks = Calendar.of_weeks(first, last)
    windows = {start: day_window(start, start + 6 * ONE_DAY) for start in weeks.starts}

    def compute_scan_stats(time_col: str) -> DataFrame:
        row_count = F.col("rows_stored")
        min_ms = F.col("lowest")
        max_ms = F.col("highest")
        weekly_read_flags = [
            {
                "week_start": start,
                "is_read": (min_ms <= week.hi_ms) & (max_ms >= week.lo_ms),
            }
            for start, week in windows.items()
        ]
        row_groups_df = (
            clustered_df.groupBy("file_path", "group")
            .agg(F.count("*"), F.min(time_col), F.max(time_col))
            .toDF("file_path", "group", "rows_stored", "lowest", "highest")
            .select(row_count, explode_variants(*weekly_read_flags))
            .withColumn("rows_read", F.when(F.col("is_read"), row_count))
        )
        matching_df = weeks.tag(clustered_df, time_col).select(
            "week_start", F.lit(1).alias("rows_wanted")
        )
        return union_by_name([row_groups_df, matching_df]).withColumn(
            "layout", F.lit(LAYOUTS[time_col])
        )

    stats_by_week = union_by_name(map(compute_scan_stats, LAYOUTS)).groupBy(
        "layout", "week_start"
    )
    return stats_by_week.agg(*sum_columns("rows_wanted", "rows_read", "rows_stored"))


def school_report_from_clustered(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Build the school report from the clustered answers in ``target``, writing them if missing."""
    tables = load_tables(spark, source)
    answer_table = MergeOnReadAnswerTable(spark, resolve_output_folder(spark, target))
    if not answer_table.exists():
        answer_table.rebuild(tables.answers)
    return school_usage_report(
        tables.with_answers(answer_table.read()), day_window(start, end, tz)
    )


def _write_bucketed_tables(
    spark: SparkSession,
    tables: Tables,
    folder: str,
    names: Iterable[str],
    buckets: int | None,
) -> None:
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_table(name: str) -> None:
        BucketedTable(spark, f"{folder}/{name}").fill(tables[name], buckets)

    run_concurrently(spark, write_table, names)


def _load_with_bucketed_tables(
    spark: SparkSession, source: Source, target: str | None, names: Iterable[str]
) -> Tables:
    tables = load_tables(spark, source)
    folder = resolve_output_folder(spark, target)
    properties = {
        name: BucketedTable(spark, f"{folder}/{name}").properties for name in names
    }
    _write_bucketed_tables(
        spark,
        tables,
        folder,
        [n for n in properties if BUCKETS not in properties[n]],
        None,
    )
    bucketed_tables = load_tables(spark, folder)
    return Tables(
        lambda name: bucketed_tables[name] if name in properties else tables[name]
    )
