"""Views of the source tables shared by many metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import is_time_set
from chalkline.functions.flags import (
    STUDENT,
    is_platform_homework,
    is_answer_graded,
    has_role,
    is_answer_uploaded,
)
from chalkline.operators.checks import unique
from chalkline.operators.joins import lookup_join
from chalkline.operators.periods import Periods
from chalkline.sources.schemas import ANSWER_KEY
from chalkline.sources.tables import Tables

TEACHER_CLASS_KEYS = ["teacher_id", "class_id"]


def get_uploads_by_period(tables: Tables, periods: Periods, *columns: str) -> DataFrame:
    """Return the given columns of the answers submitted in each period."""
    answers = tables.answers_around("uploaded_ms", periods.lo_ms, periods.hi_ms)
    return periods.tag(
        answers.filter(is_answer_uploaded()).select("uploaded_ms", *columns),
        "uploaded_ms",
    )


def get_checks_by_period(tables: Tables, periods: Periods, *columns: str) -> DataFrame:
    """Return the given columns of answers with ``checked_ms`` in each period, ignoring flags."""
    answers = tables.answers_around("checked_ms", periods.lo_ms, periods.hi_ms)
    return periods.tag(answers.select("checked_ms", *columns), "checked_ms")


def get_student_schools(tables: Tables) -> DataFrame:
    """Return ``student_id`` and ``school_id`` for every user with a school, regardless of role."""
    users_with_school = tables.users.filter(F.col("school_id").isNotNull())
    return users_with_school.select(F.col("user_id").alias("student_id"), "school_id")


def get_class_rosters(tables: Tables) -> DataFrame:
    """Return distinct ``class_id`` and ``student_id`` pairs for members with the student role."""
    students = tables.users.filter(has_role(STUDENT)).select("user_id")
    members = lookup_join(tables.class_members, students, "user_id", "left_semi")
    return members.select("class_id", F.col("user_id").alias("student_id")).distinct()


def get_assignment_owners(tables: Tables) -> DataFrame:
    """Return the teacher and class of every assignment."""
    return unique(
        "assignments", tables.assignments.select("assignment_id", *TEACHER_CLASS_KEYS)
    )


def with_platform_id(
    assignments: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Replace ``homework_id`` with ``platform_id``, null for non-catalogue rows in a left join."""
    catalogue = unique("homeworks", tables.homeworks.filter(is_platform_homework()))
    return lookup_join(assignments, catalogue, "homework_id", how).drop("homework_id")


def get_catalogue_uses(assignments: DataFrame, tables: Tables) -> DataFrame:
    """Return distinct ``teacher_id`` and ``platform_id`` pairs for catalogue assignments."""
    teacher_homeworks = assignments.select("teacher_id", "homework_id").dropna()
    return (
        with_platform_id(teacher_homeworks, tables)
        .select("teacher_id", "platform_id")
        .distinct()
    )


def aggregate_answer_states(answers: DataFrame) -> DataFrame:
    """Flag whether any attempt was ``uploaded`` or ``graded``, per assignment and student."""
    return (
        answers.dropna(subset=ANSWER_KEY)
        .groupBy(*ANSWER_KEY)
        .agg(
            F.bool_or(is_answer_uploaded()).alias("uploaded"),
            F.bool_or(is_answer_graded()).alias("graded"),
        )
    )


def get_first_activations(activations: DataFrame) -> DataFrame:
    """Return each user's earliest recorded activation time."""
    valid_activations = activations.filter(
        F.col("user_id").isNotNull() & is_time_set("first_ms")
    )
    return valid_activations.groupBy("user_id").agg(F.min("first_ms").alias("first_ms"))


def resolve_children_by_phone(tables: Tables) -> DataFrame:
    """Resolve each ``child_phone`` to the lowest matching student id and count its ``candidates``.

    Returns one row per phone, so a placeholder number shared by thousands cannot fan out a join.
    """
    students = tables.users.filter(has_role(STUDENT) & F.col("phone").isNotNull())
    return students.groupBy(F.col("phone").alias("child_phone")).agg(
        F.count("*").alias("candidates"),
        F.min("user_id").alias("child_id"),
        F.min_by("school_id", "user_id").alias("school_id"),
    )
