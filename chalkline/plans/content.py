"""Homework usage by platform catalogue entry, subject and grade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.flags import is_answer_uploaded
from chalkline.functions.numbers import sum_columns
from chalkline.operators.activity import (
    TEACHER_CLASS_KEYS,
    get_catalogue_uses,
    with_platform_id,
)
from chalkline.operators.cooccurrence import count_cooccurring_pairs
from chalkline.operators.frames import create_literal_rows, union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.operators.subtotals import expand_grouping_sets
from chalkline.sources.schemas import ANSWER_KEY
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import Source, Tables, load_tables

_GROUPING_SETS = {
    "subject_grade": ["subject_id", "grade_id"],
    "subject": ["subject_id"],
    "grade": ["grade_id"],
    "all": [],
}


def platform_content_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each catalogue entry's usage across teachers, schools and students."""
    tables = load_tables(spark, source)
    assignments = materialize(with_platform_id(_select_assignment_keys(tables), tables))
    assignment_counts = (
        lookup_join(
            assignments,
            tables.classes.select("class_id", "school_id"),
            "class_id",
            "left",
        )
        .groupBy("platform_id")
        .agg(
            F.count("*").alias("assignments"),
            F.count_distinct("teacher_id").alias("teachers"),
            F.count_distinct("school_id").alias("schools"),
        )
    )
    submission_counts = (
        lookup_join(
            _select_uploaded_keys(tables),
            assignments.select("assignment_id", "platform_id"),
            "assignment_id",
        )
        .groupBy("platform_id")
        .agg(
            F.count("*").alias("submissions"),
            F.count_distinct("student_id").alias("students"),
        )
    )
    return assignment_counts.join(submission_counts, "platform_id", "left").fillna(
        0, ["submissions", "students"]
    )


def platform_content_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Find bundle candidates: pairs of catalogue entries with at least two teachers in common.

    ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    tables = load_tables(spark, source)
    catalogue_uses = materialize(get_catalogue_uses(tables.assignments, tables))
    teacher_counts = catalogue_uses.groupBy("platform_id").count()
    pairs = count_cooccurring_pairs(catalogue_uses.toDF("user", "item"))
    for side in ("first", "second"):
        pairs = lookup_join(
            pairs, teacher_counts.toDF(side, f"{side}_teachers"), side, derived=True
        )
    total_teachers = catalogue_uses.agg(F.count_distinct("teacher_id")).scalar()
    count_product = F.col("first_teachers").cast("double") * F.col("second_teachers")
    return pairs.select(
        F.col("first").alias("first_platform_id"),
        F.col("second").alias("second_platform_id"),
        F.col("users").alias("both_teachers"),
        "first_teachers",
        "second_teachers",
        (F.col("users").cast("double") * total_teachers / count_product).alias("lift"),
    )


def subject_grade_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count assignments and submissions by teacher subject and class grade, with subtotals.

    Events are pre-aggregated per user, so the grouping sets expand user rows rather than answers.
    """
    tables = load_tables(spark, source)
    dimensions = _GROUPING_SETS["subject_grade"]
    subjects = tables.users.select(
        F.col("user_id").alias("teacher_id"), "subject_id"
    ).dropna()
    grades = tables.classes.select("class_id", "grade_id")
    assignments = with_platform_id(_select_assignment_keys(tables), tables, "left")
    for lookup_df, join_key in ((subjects, "teacher_id"), (grades, "class_id")):
        assignments = lookup_join(
            assignments, lookup_df, join_key, "left", spot_in=tables.assignments
        )
    assignments = materialize(assignments)

    per_teacher = assignments.groupBy(*dimensions, "teacher_id").agg(
        F.count("*").alias("assignments"),
        F.count("platform_id").alias("platform_assignments"),
    )
    per_student = (
        lookup_join(
            _select_uploaded_keys(tables),
            assignments.select("assignment_id", *dimensions),
            "assignment_id",
        )
        .groupBy(*dimensions, "student_id")
        .agg(F.count("*").alias("submissions"))
    )
    expanded_df = expand_grouping_sets(
        union_by_name([per_teacher, per_student]), "breakdown", _GROUPING_SETS
    )
    return (
        union_by_name([expanded_df, create_literal_rows(spark, {"breakdown": "all"})])
        .groupBy("breakdown", *dimensions, "teacher_id", "student_id")
        .agg(*sum_columns("assignments", "platform_assignments", "submissions"))
        .groupBy("breakdown", *dimensions)
        .agg(
            *sum_columns("assignments", "platform_assignments"),
            F.count("teacher_id").alias("teachers"),
            *sum_columns("submissions"),
            F.count("student_id").alias("students"),
        )
    )


def _select_assignment_keys(tables: Tables) -> DataFrame:
    return tables.assignments.select(
        "assignment_id", *TEACHER_CLASS_KEYS, "homework_id"
    )


def _select_uploaded_keys(tables: Tables) -> DataFrame:
    return tables.answers.filter(is_answer_uploaded()).select(*ANSWER_KEY)
