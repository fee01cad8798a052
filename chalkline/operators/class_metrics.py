"""Metrics for the teacher report, grouped by teacher and class.

An answer is attributed to its assignment's teacher and class, regardless of the assignment's age.
Null is a valid grouping key, and answers to unknown assignments count under null for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.flags import is_answer_graded
from chalkline.functions.numbers import indicator, sum_columns
from chalkline.operators.activity import (
    TEACHER_CLASS_KEYS,
    get_assignment_owners,
    get_checks_by_period,
    get_uploads_by_period,
    with_platform_id,
)
from chalkline.operators.checks import unique
from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import HotKeys, lookup_join
from chalkline.operators.periods import Periods
from chalkline.operators.spreading import repartition_by_keys, estimate_partition_count
from chalkline.sources.tables import Tables


def class_assignments(tables: Tables, periods: Periods) -> DataFrame:
    """Count the total and catalogue assignments created, and add the class's grade."""
    group_keys = [*periods.keys, *TEACHER_CLASS_KEYS]
    created = with_platform_id(_assignment_events(tables, periods), tables, "left")
    counts = created.groupBy(*group_keys).agg(*_assignment_aggregates())
    classes = unique("classes", tables.classes)
    with_grade = lookup_join(
        counts, classes, "class_id", "left", spot_in=tables.assignments
    )
    return with_grade.select(
        *group_keys, "grade_id", "assignments", "platform_assignments"
    )


def class_submissions(tables: Tables, periods: Periods) -> DataFrame:
    """Count submissions. Those with a null student give their group a row but are not counted."""
    with_owners = _submission_counts(tables, periods).join(
        get_assignment_owners(tables), "assignment_id", "left"
    )
    return with_owners.groupBy(*periods.keys, *TEACHER_CLASS_KEYS).agg(
        *sum_columns("submissions")
    )


def class_gradings(tables: Tables, periods: Periods) -> DataFrame:
    """Count graded answers, whether uploaded or not, and their distinct students.

    Groups with check timestamps but no graded answers get zero counts.
    """
    with_owners = lookup_join(
        _grading_events(tables, periods),
        get_assignment_owners(tables),
        "assignment_id",
        "left",
    )
    return with_owners.groupBy(*periods.keys, *TEACHER_CLASS_KEYS).agg(
        *_grading_aggregates()
    )


def active_teacher_classes(tables: Tables, periods: Periods) -> DataFrame:
    """Return active teacher-class pairs with their grade and location.

    A pair is active if it has assignments or submissions; grading alone does not count.
    """
    group_keys = [*periods.keys, *TEACHER_CLASS_KEYS]
    submissions = _submission_counts(tables, periods).join(
        get_assignment_owners(tables), "assignment_id"
    )
    active = (
        union_by_name([_assignment_events(tables, periods), submissions])
        .select(*group_keys)
        .distinct()
    )
    return with_class_location(active, tables).select(
        *group_keys, "grade_id", "school_id", "province_id", "city_id"
    )


def class_measures(tables: Tables, periods: Periods) -> DataFrame:
    """Compute all three metrics for teacher-class pairs with assignments or submissions.

    Uploads and checks share one join to ``assignments``, and all events share one aggregation.
    """
    return (
        periods.from_parts(_events(tables, periods.parts()))
        .groupBy(*periods.keys, *TEACHER_CLASS_KEYS)
        .agg(
            *_assignment_aggregates(),
            *sum_columns("submissions"),
            *_grading_aggregates(),
            F.count("submissions").alias("answered"),
        )
        .filter((F.col("assignments") > 0) | (F.col("answered") > 0))
        .drop("answered")
    )


def aggregate_student_measures(tables: Tables, periods: Periods) -> DataFrame:
    """Compute partial sums for ``class_measures``, with gradings split by ``graded_student_id``.

    ``submissions`` is null for groups with no uploads, not even ones with a null student.
    """
    return (
        _events(tables, periods)
        .groupBy(*periods.keys, *TEACHER_CLASS_KEYS, "graded_student_id")
        .agg(
            *_assignment_aggregates(),
            F.sum("submissions").alias("submissions"),
            *sum_columns("gradings"),
        )
    )


def with_class_location(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the class's grade, school, province and city, dropping unknown classes and schools."""
    locations = unique(
        "schools", tables.schools.select("school_id", "province_id", "city_id")
    )
    class_locations = lookup_join(tables.classes, locations, "school_id")
    class_locations = class_locations.select("class_id", "grade_id", *locations.columns)
    return lookup_join(
        df, unique("classes", class_locations), "class_id", spot_in=tables.assignments
    )


def _events(tables: Tables, periods: Periods) -> DataFrame:
    gradings = _grading_events(tables, periods).filter("gradings = 1")
    answers = union_by_name([_submission_counts(tables, periods), gradings])
    # With many periods, there are nearly as many per-student groups as grading rows.
    num_partitions = estimate_partition_count(answers) if periods.keys else None
    owners = get_assignment_owners(tables)
    with_owners = lookup_join(
        answers, owners, "assignment_id", spot_in=gradings, tasks=num_partitions
    )
    events = union_by_name(
        [
            with_platform_id(_assignment_events(tables, periods), tables, "left"),
            with_owners,
        ]
    )
    return repartition_by_keys(
        events, num_partitions, *TEACHER_CLASS_KEYS, "graded_student_id"
    )


def _assignment_events(tables: Tables, periods: Periods) -> DataFrame:
    assignments = tables.assignments.select(
        *TEACHER_CLASS_KEYS, "homework_id", "created_ms"
    )
    return periods.tag(assignments, "created_ms").select(
        *periods.keys, *TEACHER_CLASS_KEYS, "homework_id", F.lit(1).alias("assignments")
    )


def _submission_counts(tables: Tables, periods: Periods) -> DataFrame:
    """Count submissions per period and assignment. A hot key may yield several partial counts."""
    uploads = get_uploads_by_period(tables, periods, "assignment_id", "student_id")
    keys = [*periods.keys, "assignment_id"]
    # With many periods, there are nearly as many groups as answer rows.
    num_partitions = estimate_partition_count(uploads) if periods.keys else None
    if not num_partitions:
        return uploads.groupBy(*keys).agg(F.count("student_id").alias("submissions"))
    hot_keys = HotKeys(uploads, ["assignment_id"])
    has_student = F.col("student_id").isNotNull()
    salted = hot_keys.deal(uploads).select(
        *keys, hot_keys.salt, has_student.alias("has_student")
    )
    return (
        repartition_by_keys(salted, num_partitions, *keys, hot_keys.salt)
        .groupBy(*keys, hot_keys.salt)
        .agg(F.count_if("has_student").alias("submissions"))
        .drop(hot_keys.salt)
    )


def _grading_events(tables: Tables, periods: Periods) -> DataFrame:
    return get_checks_by_period(
        tables, periods, "assignment_id", "student_id", "is_checked"
    ).select(
        *periods.keys,
        "assignment_id",
        indicator(is_answer_graded()).alias("gradings"),
        F.when(is_answer_graded(), F.col("student_id")).alias("graded_student_id"),
    )


def _assignment_aggregates() -> list[Column]:
    return [
        *sum_columns("assignments"),
        F.count("platform_id").alias("platform_assignments"),
    ]


def _grading_aggregates() -> list[Column]:
    return [
        *sum_columns("gradings"),
        F.count_distinct("graded_student_id").alias("graded_students"),
    ]
