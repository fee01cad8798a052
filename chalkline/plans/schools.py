"""Platform usage trends per school.

Students are attributed to the school on their account. Date ranges cover full days unless stated
otherwise.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.defaults import TERM_END, TERM_START, WEEK_START
from chalkline.functions.dates import UTC, is_time_set, local_date, in_date_range
from chalkline.functions.flags import is_answer_uploaded
from chalkline.functions.numbers import safe_divide, sum_columns
from chalkline.operators.activity import (
    get_first_activations,
    get_student_schools,
    get_uploads_by_period,
)
from chalkline.operators.frames import explode_variants
from chalkline.operators.periods import Calendar
from chalkline.operators.series import daily_school_submissions, compute_running_totals
from chalkline.sources.tables import Source, load_tables

_ACTIVE_WINDOW_DAYS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}


def school_week_comparison(
    spark: SparkSession, source: Source, week_start: date = WEEK_START, tz: str = UTC
) -> DataFrame:
    """Compute week-over-week submissions and retained, gained and lost students per school.

    Both weeks use the reports' period boundaries, so the metrics reconcile with the school report.
    """
    tables = load_tables(spark, source)
    weeks = Calendar(
        week_start - timedelta(weeks=1), week_start, tz, days=7, key="week"
    )
    is_current_week = F.col("week") == week_start
    current = F.col("submissions")
    previous = F.col("previous_submissions")
    return (
        get_uploads_by_period(tables, weeks, "student_id")
        .groupBy("student_id")
        .agg(
            F.count_if(is_current_week).alias("submissions"),
            F.count_if(~is_current_week).alias("previous_submissions"),
        )
        .join(get_student_schools(tables), "student_id")
        .groupBy("school_id")
        .agg(
            *sum_columns("submissions", "previous_submissions"),
            safe_divide(F.sum(current - previous), F.sum(previous)).alias("growth"),
            F.count_if((current > 0) & (previous > 0)).alias("kept_students"),
            F.count_if(previous == 0).alias("gained_students"),
            F.count_if(current == 0).alias("lost_students"),
        )
    )


def school_active_students_rolling(
    spark: SparkSession,
    source: Source,
    first: date = TERM_START,
    last: date = TERM_END,
    tz: str = UTC,
) -> DataFrame:
    """Compute exact rolling 1-day, 7-day and 28-day active student counts per school and day.

    Each active day opens an interval that ends after the window length or on the student's next
    active day, whichever comes first. A student's intervals never overlap, so the distinct count
    is a running sum of +1/-1 deltas, which avoids exploding each day into 28 rows.
    """
    tables = load_tables(spark, source)
    lookback_start = first - timedelta(days=max(_ACTIVE_WINDOW_DAYS.values()) - 1)
    next_active_day = F.lead("day").over(
        Window.partitionBy("student_id").orderBy("day")
    )
    active_days = (
        tables.answers.filter(
            is_answer_uploaded()
            & is_time_set("uploaded_ms")
            & in_date_range("uploaded_ms", lookback_start, last, tz)
        )
        .select("student_id", local_date("uploaded_ms", tz).alias("day"))
        .distinct()
        .withColumn("next_day", next_active_day)
        .join(get_student_schools(tables), "student_id")
    )
    start_delta = {"stat_day": F.col("day"), **dict.fromkeys(_ACTIVE_WINDOW_DAYS, 1)}
    end_deltas = [
        {
            "stat_day": F.least(F.date_add("day", window_days), "next_day"),
            **dict.fromkeys(_ACTIVE_WINDOW_DAYS, 0),
            metric: -1,
        }
        for metric, window_days in _ACTIVE_WINDOW_DAYS.items()
    ]
    deltas = active_days.select("school_id", explode_variants(start_delta, *end_deltas))
    return compute_running_totals(
        deltas, "school_id", list(_ACTIVE_WINDOW_DAYS), first, last
    )


def school_adoption_curve(
    spark: SparkSession, source: Source, tz: str = UTC
) -> DataFrame:
    """Compute daily and cumulative registrations and first activations per school."""
    tables = load_tables(spark, source)
    events = explode_variants(
        {"ms": F.col("created_ms"), "registrations": 1, "activations": 0},
        {"ms": F.col("first_ms"), "registrations": 0, "activations": 1},
    )
    cumulative_window = Window.partitionBy("school_id").orderBy("stat_day")
    return (
        tables.users.filter(F.col("school_id").isNotNull())
        .join(get_first_activations(tables.activations), "user_id", "left")
        .select("school_id", events)
        .filter(is_time_set("ms"))
        .groupBy("school_id", local_date("ms", tz).alias("stat_day"))
        .agg(*sum_columns("registrations", "activations"))
        .select(
            "*",
            F.sum("registrations").over(cumulative_window).alias("total_registrations"),
            F.sum("activations").over(cumulative_window).alias("total_activations"),
        )
    )


def school_activity_anomalies(
    spark: SparkSession,
    source: Source,
    first: date = TERM_START + timedelta(days=28),
    last: date = TERM_END,
    tz: str = UTC,
    baseline_days: int = 28,
    deviations: int = 3,
) -> DataFrame:
    """Detect spikes and drops in each school's daily submissions against a trailing baseline.

    A day is flagged if it is more than ``deviations`` standard deviations from the mean of the
    preceding ``baseline_days``. The comparison uses exact arithmetic to avoid rounding errors.
    """
    lookback_start = first - timedelta(days=baseline_days)
    daily_counts = daily_school_submissions(
        load_tables(spark, source), lookback_start, last, tz
    )
    count = F.col("submissions").cast("decimal(18, 0)")
    baseline_sum = F.col("total")
    # The deviation from the mean is scaled by baseline_days, and the variance by its square.
    scaled_deviation = count * baseline_days - baseline_sum
    scaled_variance = F.col("squares") * baseline_days - baseline_sum * baseline_sum
    return (
        daily_counts.withColumn("total", _trailing_sum(count, baseline_days))
        .withColumn("squares", _trailing_sum(count * count, baseline_days))
        .filter(F.col("stat_day") >= first)
        .filter(
            (scaled_variance > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * deviations**2)
        )
        .select(
            "school_id",
            "stat_day",
            "submissions",
            (baseline_sum.cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
            (scaled_deviation / F.sqrt(scaled_variance)).alias("z_score"),
        )
    )


def _trailing_sum(value: Column, days: int) -> Column:
    """Sum ``value`` over each school's preceding ``days`` rows, excluding the current row.

    Subtracts two running sums so Spark does not re-aggregate a sliding frame for every row.
    """
    school_window = Window.partitionBy("school_id").orderBy("stat_day")
    running_sum, lagged_sum = (
        F.sum(value).over(school_window.rowsBetween(Window.unboundedPreceding, -offset))
        for offset in (1, days + 1)
    )
    return running_sum - F.coalesce(lagged_sum, F.lit(0))
