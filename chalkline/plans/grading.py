"""Grading metrics: completion, backlog, turnaround times and audit samples."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import MIDTERM, TERM_END, TERM_START
from chalkline.functions.dates import (
    DAY_MS,
    HOUR_MS,
    ONE_DAY,
    UTC,
    local_date,
    midnight_ms,
)
from chalkline.functions.flags import (
    TEACHER,
    is_answer_graded,
    is_graded_after_upload,
    has_role,
    is_answer_ungraded,
    is_answer_uploaded,
    grading_delay_ms,
)
from chalkline.functions.numbers import safe_divide
from chalkline.operators.activity import (
    TEACHER_CLASS_KEYS,
    aggregate_answer_states,
    get_assignment_owners,
    get_student_schools,
)
from chalkline.operators.frames import explode_variants
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import exact_quantiles, top_k_per_group
from chalkline.operators.series import compute_running_totals
from chalkline.operators.spreading import estimate_partition_count
from chalkline.sources.schemas import ANSWER_KEY
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import Source, load_tables


def assignment_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Return submitting and graded student counts and the completion rate for each assignment."""
    tables = load_tables(spark, source)
    student_counts = (
        aggregate_answer_states(tables.answers)
        .groupBy("assignment_id")
        .agg(
            F.count_if("uploaded").alias("submitting_students"),
            F.count_if("graded").alias("graded_students"),
        )
    )
    return (
        tables.assignments.select("assignment_id", *TEACHER_CLASS_KEYS, "member_total")
        .join(student_counts, "assignment_id", "left")
        .fillna(0, ["submitting_students", "graded_students"])
        .withColumn(
            "completion",
            safe_divide(F.col("submitting_students"), F.col("member_total")),
        )
    )


def grading_backlog(
    spark: SparkSession,
    source: Source,
    cut: date = MIDTERM,
    tz: str = UTC,
    overdue_days: int = 7,
) -> DataFrame:
    """Return the grading backlog's size and age per teacher and class as of the start of ``cut``.

    Answers graded after the cutoff count as pending; those graded at an unknown time do not.
    """
    tables = load_tables(spark, source)
    cutoff_ms = midnight_ms(cut, tz)
    pending_answers = tables.answers.filter(
        is_answer_uploaded()
        & F.col("uploaded_ms").between(1, cutoff_ms - 1)
        & (is_answer_ungraded() | (F.col("checked_ms") >= cutoff_ms))
    ).select(*ANSWER_KEY, "uploaded_ms")
    return (
        lookup_join(pending_answers, get_assignment_owners(tables), "assignment_id")
        .groupBy(*TEACHER_CLASS_KEYS)
        .agg(
            F.count("*").alias("waiting"),
            F.count_distinct("student_id").alias("waiting_students"),
            F.count_if(F.col("uploaded_ms") < cutoff_ms - overdue_days * DAY_MS).alias(
                "overdue"
            ),
            F.min("uploaded_ms").alias("oldest_ms"),
        )
    )


def school_backlog_daily(
    spark: SparkSession,
    source: Source,
    first: date = TERM_START,
    last: date = TERM_END,
    tz: str = UTC,
) -> DataFrame:
    """Return each school's end-of-day count of ungraded answers, omitting days with no backlog."""
    tables = load_tables(spark, source)
    end_ms = midnight_ms(last + ONE_DAY, tz)
    # If the grading time is unknown or precedes the upload, treat the answer as graded on upload.
    cleared_ms = F.greatest("checked_ms", "uploaded_ms")
    backlog_intervals = (
        tables.answers.filter(
            is_answer_uploaded() & F.col("uploaded_ms").between(1, end_ms - 1)
        )
        .select(
            "student_id",
            local_date("uploaded_ms", tz).alias("arrived"),
            F.when(is_answer_graded(), local_date(cleared_ms, tz)).alias("cleared"),
        )
        .filter(~F.col("cleared").eqNullSafe(F.col("arrived")))
    )
    backlog_deltas = lookup_join(
        backlog_intervals, get_student_schools(tables), "student_id"
    ).select(
        "school_id",
        explode_variants(
            {"stat_day": F.col("arrived"), "waiting": 1},
            {"stat_day": F.col("cleared"), "waiting": -1},
        ),
    )
    return compute_running_totals(backlog_deltas, "school_id", ["waiting"], first, last)


def grading_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median and 90th percentile grading delay for each teacher."""
    tables = load_tables(spark, source)
    delays = tables.answers.filter(is_graded_after_upload()).select(
        "assignment_id", grading_delay_ms().alias("wait_ms")
    )
    assignment_teachers = tables.assignments.select(
        "assignment_id", "teacher_id"
    ).dropna()
    teacher_delays = materialize(
        lookup_join(delays, assignment_teachers, "assignment_id").drop("assignment_id")
    )
    grading_counts = teacher_delays.groupBy("teacher_id").agg(
        F.count("*").alias("gradings"),
        F.count_if(F.col("wait_ms") <= DAY_MS).alias("within_day"),
    )
    quantiles = {"median_ms": Fraction(1, 2), "p90_ms": Fraction(9, 10)}
    return (
        exact_quantiles(
            teacher_delays, "teacher_id", "wait_ms", quantiles, band_width=HOUR_MS
        )
        .join(grading_counts, "teacher_id")
        .select("teacher_id", "gradings", *quantiles, "within_day")
    )


def lapsed_teachers(
    spark: SparkSession,
    source: Source,
    cut: date = TERM_END + ONE_DAY,
    tz: str = UTC,
    idle_days: int = 14,
) -> DataFrame:
    """Find teachers who once assigned or graded work, but not in the ``idle_days`` before ``cut``."""
    tables = load_tables(spark, source)
    cutoff_ms = midnight_ms(cut, tz)
    latest_gradings = (
        tables.answers.filter(
            is_answer_graded() & F.col("checked_ms").between(1, cutoff_ms - 1)
        )
        .groupBy("assignment_id")
        .agg(F.max("checked_ms").alias("checked_ms"))
    )
    created_ms = F.when(
        F.col("created_ms").between(1, cutoff_ms - 1), F.col("created_ms")
    )
    contacts = tables.users.filter(has_role(TEACHER)).select(
        F.col("user_id").alias("teacher_id"),
        "school_id",
        F.col("bound_phone").alias("phone"),
    )
    inactive_teachers = (
        tables.assignments.join(latest_gradings, "assignment_id", "left")
        .groupBy("teacher_id")
        .agg(
            F.max(F.greatest(created_ms, "checked_ms")).alias("last_active_ms"),
            F.count(created_ms).alias("assignments"),
        )
        .filter(
            F.col("last_active_ms") < midnight_ms(cut - timedelta(days=idle_days), tz)
        )
    )
    return contacts.join(inactive_teachers, "teacher_id")


def grading_audit_sample(
    spark: SparkSession, source: Source, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to ``size`` graded answers per school.

    Distinct (assignment, student) keys are ranked by a hash seeded with ``seed``, so the sample
    does not depend on row order or duplicates.
    """
    tables = load_tables(spark, source)
    graded_keys = tables.answers.filter(is_answer_graded()).select(*ANSWER_KEY).dropna()
    keys_with_school = lookup_join(
        graded_keys,
        get_student_schools(tables),
        "student_id",
        tasks=estimate_partition_count(graded_keys, weight=2),
    )
    population = keys_with_school.distinct()
    population_sizes = population.groupBy("school_id").agg(
        F.count("*").alias("population")
    )
    sort_keys = [F.xxhash64(F.lit(seed), *ANSWER_KEY), *map(F.col, ANSWER_KEY)]
    return (
        top_k_per_group(population, ["school_id"], sort_keys, size)
        .join(population_sizes, "school_id")
        .select("school_id", *ANSWER_KEY, "population")
    )
