"""Incrementally sessionize teacher grading activity from the answers stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import DAY_MS, MINUTE_MS, is_time_set, local_epoch_units
from chalkline.functions.flags import is_answer_graded
from chalkline.functions.numbers import max_columns, indicator, sum_columns
from chalkline.operators.joins import lookup_join
from chalkline.sources.scratch import materialize, resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import load_tables, stream_table
from chalkline.streaming.runner import run_batches

SESSION_GAP_MS = 30 * MINUTE_MS

_SESSIONS_SCHEMA = "teacher_id bigint, start_ms bigint, end_ms bigint, gradings bigint, end_week bigint"


def stream_grading_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Group each teacher's grading events into sessions, split on gaps longer than 30 minutes.

    A late event may extend a stored session or merge two. The table is partitioned by session end
    week, so sessions that ended well before a batch are neither read nor rewritten.
    """
    path = f"{resolve_output_folder(spark, target)}/live_grading_sessions"
    table = StoredTable(spark, path, "end_week", _SESSIONS_SCHEMA, keep_versions)

    def upsert(gradings: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        assignments = load_tables(spark, source).assignments
        teachers = assignments.select("assignment_id", "teacher_id").dropna()
        intervals = materialize(
            _preaggregate_intervals(lookup_join(gradings, teachers, "assignment_id"))
        )
        end_week = local_epoch_units("end_ms", 7 * DAY_MS)
        if batch_weeks := table.partitions_of(intervals, end_week):
            min_week = min(batch_weeks) - 1
            weeks = {
                *batch_weeks,
                *(week for week in table.partitions() if week >= min_week),
            }
            sessions = merge_sessions(
                table.read(weeks).drop("end_week").unionByName(intervals)
            )
            table.replace(sessions.withColumn("end_week", end_week), weeks, batch_id)

    answers = stream_table(spark, source, "answers", files_per_batch)
    stream = answers.filter(is_answer_graded() & is_time_set("checked_ms")).select(
        "assignment_id", "checked_ms"
    )
    run_batches(stream, upsert, path, every)
    return table.read().drop("end_week")


def _preaggregate_intervals(gradings: DataFrame) -> DataFrame:
    """Aggregate grading events into one interval per teacher and half-hour bucket.

    No gap within a bucket can end a session. This leaves at most 48 rows per teacher per day to
    sort, regardless of event volume.
    """
    half_hour = F.floor(F.col("checked_ms") / SESSION_GAP_MS).alias("half_hour")
    return (
        gradings.groupBy("teacher_id", half_hour)
        .agg(
            F.min("checked_ms").alias("start_ms"),
            F.max("checked_ms").alias("end_ms"),
            F.count("*").alias("gradings"),
        )
        .drop("half_hour")
    )


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each teacher's grading intervals that overlap or are at most ``SESSION_GAP_MS`` apart."""
    teacher_window = Window.partitionBy("teacher_id").orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        teacher_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", indicator(F.col("start_ms") - prev_max_end > SESSION_GAP_MS)
        )
        .withColumn("session", F.sum("opens").over(teacher_window))
        .groupBy("teacher_id", "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            *max_columns("end_ms"),
            *sum_columns("gradings"),
        )
        .drop("session")
    )
