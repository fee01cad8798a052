"""Student activation, retention and engagement metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.defaults import SCHOOL_TIMEZONE, TERM_START, WEEK_END, WEEK_START
from chalkline.functions.dates import (
    UTC,
    epoch_day_to_date,
    local_epoch_day,
    is_time_set,
    midnight_ms,
    local_week_start,
)
from chalkline.functions.flags import (
    STUDENT,
    is_answer_graded,
    has_role,
    is_answer_uploaded,
)
from chalkline.operators.activity import (
    TEACHER_CLASS_KEYS,
    aggregate_answer_states,
    get_class_rosters,
    get_first_activations,
)
from chalkline.operators.joins import many_to_many_join, lookup_join
from chalkline.operators.periods import day_window
from chalkline.sources.schemas import ANSWER_KEY
from chalkline.sources.tables import Source, load_tables


def student_activation_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the students per school who registered, activated, submitted and were graded.

    Only submissions at or after the student's first activation are counted.
    """
    tables = load_tables(spark, source)
    latest_uploads = (
        tables.answers.filter(is_answer_uploaded())
        .groupBy(F.col("student_id").alias("user_id"))
        .agg(
            F.max("uploaded_ms").alias("last_upload"),
            F.max(F.when(is_answer_graded(), F.col("uploaded_ms"))).alias(
                "last_graded_upload"
            ),
        )
    )
    return (
        tables.users.filter(has_role(STUDENT))
        .join(get_first_activations(tables.activations), "user_id", "left")
        .join(latest_uploads, "user_id", "left")
        .groupBy("school_id")
        .agg(
            F.count("*").alias("registered"),
            F.count("first_ms").alias("activated"),
            F.count_if(F.col("last_upload") >= F.col("first_ms")).alias("submitted"),
            F.count_if(F.col("last_graded_upload") >= F.col("first_ms")).alias(
                "graded"
            ),
        )
    )


def student_retention_cohorts(
    spark: SparkSession, source: Source, since: date = TERM_START, tz: str = UTC
) -> DataFrame:
    """Compute weekly student retention, cohorted by first submission on or after ``since``."""
    answers = load_tables(spark, source).answers.dropna(subset="student_id")
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        answers.filter(
            is_answer_uploaded() & (F.col("uploaded_ms") >= midnight_ms(since, tz))
        )
        .select("student_id", local_week_start("uploaded_ms", tz).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("student_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_students"))
        # Every member is active in the cohort's first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_students").over(Window.partitionBy("cohort_week")),
        )
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_students",
            (F.col("active_students") / F.col("cohort_size")).alias("retention"),
        )
    )


def student_submission_streaks(
    spark: SparkSession, source: Source, tz: str = SCHOOL_TIMEZONE
) -> DataFrame:
    """Compute each student's active days and longest daily streak, taking the earliest on ties."""
    answers = load_tables(spark, source).answers.dropna(subset="student_id")
    # Gaps and islands: day minus row number is constant within a streak, so it serves as its key.
    row_number = F.row_number().over(Window.partitionBy("student_id").orderBy("day"))
    longest_then_earliest = F.struct(-F.col("days"), "start")
    return (
        answers.filter(is_answer_uploaded() & is_time_set("uploaded_ms"))
        .select("student_id", local_epoch_day("uploaded_ms", tz).alias("day"))
        .distinct()
        .withColumn("run", F.col("day") - row_number)
        .groupBy("student_id", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
        .groupBy("student_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.count("*").alias("streaks"),
            F.max("days").alias("longest_streak"),
            epoch_day_to_date(F.min_by("start", longest_then_earliest)).alias(
                "longest_start"
            ),
            epoch_day_to_date(F.max("end")).alias("last_day"),
        )
    )


def missing_submissions(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Return each student's missing submissions for class assignments created in a date range.

    ``graded_anyway`` flags students who were graded without an upload, e.g. for work done on paper.
    """
    tables = load_tables(spark, source)
    assignments = day_window(start, end, tz).tag(tables.assignments, "created_ms")
    answers = tables.answers.select(*ANSWER_KEY, "is_uploaded", "is_checked")
    matched_answers = lookup_join(
        answers, assignments.select("assignment_id"), "assignment_id", "left_semi"
    )
    return (
        many_to_many_join(
            assignments.select("assignment_id", *TEACHER_CLASS_KEYS),
            get_class_rosters(tables),
            "class_id",
        )
        .join(aggregate_answer_states(matched_answers), ANSWER_KEY, "left")
        .fillna(False, ["uploaded", "graded"])
        .filter(~F.col("uploaded"))
        .select(
            *ANSWER_KEY, *TEACHER_CLASS_KEYS, F.col("graded").alias("graded_anyway")
        )
    )
