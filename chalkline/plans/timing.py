"""Activity counts by local day in multiple time zones and by hour of the week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import SCHOOL_TIMEZONE
from chalkline.functions.dates import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    epoch_day_to_date,
    day_end_ms,
    local_epoch_day,
    day_start_ms,
    is_time_set,
    local_epoch_units,
)
from chalkline.functions.flags import is_answer_graded, is_answer_uploaded
from chalkline.functions.numbers import indicator, sum_columns
from chalkline.operators.frames import explode_variants, union_by_name
from chalkline.sources.tables import Source, Tables, load_tables

_HOURS_PER_WEEK = 7 * 24
# 1970-01-01 was a Thursday, three days into its week.
_EPOCH_HOUR_OF_WEEK = 3 * 24


def local_day_activity(
    spark: SparkSession,
    source: Source,
    zones: Sequence[str] = ("UTC", "Asia/Shanghai", "America/New_York"),
) -> DataFrame:
    """Count daily submissions and gradings per time zone, using the reports' day boundaries.

    A report day ends at 23:59:59.000; the ``lost_*`` columns count events after that cutoff. Zone
    offsets are whole minutes, so events are pre-aggregated by minute, with a separate bucket for
    each minute's last 999 ms, and only the aggregates are converted to local time.
    """
    offset_ms = F.col("ms") % MINUTE_MS
    cutoff_ms = MINUTE_MS - SECOND_MS
    bucket_start = (
        F.col("ms") - offset_ms + (cutoff_ms + 1) * indicator(offset_ms > cutoff_ms)
    )
    measures = ["submissions", "gradings"]
    in_bounds = F.coalesce(F.col("ms") <= F.col("hi_ms"), F.lit(True))
    return (
        _answer_events(load_tables(spark, source))
        .groupBy(bucket_start.alias("ms"))
        .agg(*sum_columns(*measures))
        .select("*", explode_variants(*map(_local_day_columns, dict.fromkeys(zones))))
        .groupBy("zone_name", "stat_day", "lo_ms", "hi_ms")
        .agg(
            *(F.sum(F.col(col) * indicator(in_bounds)).alias(col) for col in measures),
            *(
                F.sum(F.col(col) * indicator(~in_bounds)).alias(f"lost_{col}")
                for col in measures
            ),
        )
    )


def _local_day_columns(zone: str) -> dict[str, Column | str]:
    day = local_epoch_day("ms", zone)
    return {
        "zone_name": zone,
        "stat_day": epoch_day_to_date(day),
        "lo_ms": day_start_ms(day, zone),
        "hi_ms": day_end_ms(day, zone),
    }


def activity_by_hour(
    spark: SparkSession, source: Source, tz: str = SCHOOL_TIMEZONE
) -> DataFrame:
    """Count assignments, submissions and gradings for all 168 hours of the week.

    Intended for capacity planning. ``weekday_no`` is 1 for Monday. ``peak_events`` is the highest
    event count for that hour on any single date.
    """
    tables = load_tables(spark, source)
    measures = ["assignments", "submissions", "gradings"]
    assignment_events = tables.assignments.filter(is_time_set("created_ms")).select(
        F.col("created_ms").alias("ms"), F.lit(1).alias("assignments")
    )
    events = union_by_name([assignment_events, _answer_events(tables)]).withColumn(
        "hour", local_epoch_units("ms", HOUR_MS, tz)
    )
    hour_spine = spark.range(_HOURS_PER_WEEK, numPartitions=1).toDF("hour")
    hour_of_week = F.pmod(F.col("hour") + _EPOCH_HOUR_OF_WEEK, _HOURS_PER_WEEK)
    return (
        union_by_name([events, hour_spine])
        .groupBy("hour")
        .agg(*sum_columns(*measures))
        .groupBy(
            (F.floor(hour_of_week / 24) + 1).cast("int").alias("weekday_no"),
            (hour_of_week % 24).cast("int").alias("hour_no"),
        )
        .agg(
            *sum_columns(*measures),
            F.max(sum(map(F.col, measures))).alias("peak_events"),
        )
    )


def _answer_events(tables: Tables) -> DataFrame:
    """Return one row per submission and per grading, with event time ``ms``, in a single scan."""
    events = explode_variants(
        {
            "ms": F.when(is_answer_uploaded(), F.col("uploaded_ms")),
            "submissions": 1,
            "gradings": 0,
        },
        {
            "ms": F.when(is_answer_graded(), F.col("checked_ms")),
            "submissions": 0,
            "gradings": 1,
        },
    )
    return tables.answers.select(events).filter(is_time_set("ms"))
