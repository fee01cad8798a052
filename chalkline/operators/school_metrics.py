"""School report measures, each attributed to the school of the user involved.

A metric consists of user-level events and the aggregates computed over them. Events are
pre-aggregated per user before joining ``users``, so the join has no hot keys and distinct user
counts become plain counts. Any number of metrics share that single shuffle and join.

A school has a row only where it has input data. ``schools`` restricts the result to the given
schools, passed as ids or as a DataFrame with a ``school_id`` column; an empty set returns no rows.
Events from other schools are then filtered out before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import is_time_set
from chalkline.functions.flags import (
    STUDENT,
    TEACHER,
    activated_parent,
    is_answer_graded,
    has_role,
    is_answer_uploaded,
)
from chalkline.functions.numbers import indicator, sum_columns
from chalkline.operators.activity import (
    get_assignment_owners,
    get_checks_by_period,
    resolve_children_by_phone,
    get_uploads_by_period,
)
from chalkline.operators.checks import unique
from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.operators.periods import Periods
from chalkline.operators.scopes import (
    ACCOUNT_COLUMNS,
    Schools,
    Scope,
    filter_by_schools,
    build_school_scope,
)
from chalkline.operators.spreading import repartition_by_keys, estimate_partition_count
from chalkline.sources.tables import Tables


class _Metric(NamedTuple):
    events: DataFrame
    aggregates: list[Column]


def school_assignments(
    tables: Tables, periods: Periods, schools: Schools = None
) -> DataFrame:
    """Count assigning teachers and sum their assigned seats (null if no seats were recorded)."""
    return _aggregate_by_school(
        tables, periods, build_school_scope(tables, schools), _assignments
    )


def school_submissions(
    tables: Tables, periods: Periods, schools: Schools = None
) -> DataFrame:
    """Count submissions and distinct submitting students."""
    return _aggregate_by_school(
        tables, periods, build_school_scope(tables, schools), _submissions_metric
    )


def school_gradings(
    tables: Tables, periods: Periods, schools: Schools = None
) -> DataFrame:
    """Count graded uploads and their students. Ungraded uploads with a check time yield zeros."""
    return _aggregate_by_school(
        tables, periods, build_school_scope(tables, schools), _gradings_metric
    )


def school_parent_activations(
    tables: Tables, periods: Periods, schools: Schools = None
) -> DataFrame:
    """Count activated parents who registered in the period, by their child's school."""
    return _aggregate_by_school(
        tables, periods, build_school_scope(tables, schools), _parent_activations_metric
    )


def school_registrations(
    tables: Tables, periods: Periods, schools: Schools = None
) -> DataFrame:
    """Count new accounts of any role and status."""
    accounts = filter_by_schools(
        tables.users.select("school_id", "created_ms"), schools
    )
    new_accounts = periods.tag(accounts, "created_ms")
    return new_accounts.groupBy(*periods.keys, "school_id").agg(
        F.count("*").alias("registrations")
    )


def school_role_activations(
    tables: Tables, periods: Periods, schools: Schools = None
) -> DataFrame:
    """Count distinct teachers and students with a first use in the period. Other roles yield zeros."""
    return _aggregate_by_school(
        tables, periods, build_school_scope(tables, schools), _role_activations_metric
    )


def school_active_teachers(tables: Tables, periods: Periods) -> DataFrame:
    """Count users who assigned homework in the period, or graded its submissions at any time.

    Users without a school are grouped under a null ``school_id``.
    """
    all_users_scope = Scope(tables.users.select(*ACCOUNT_COLUMNS))
    return _aggregate_by_school(
        tables, periods, all_users_scope, _active_teachers_metric
    )


def populated_schools(tables: Tables) -> DataFrame:
    """Return the location and id of every school with at least one account."""
    school_ids = tables.users.select("school_id").distinct()
    schools_with_accounts = tables.schools.join(school_ids, "school_id")
    return schools_with_accounts.select("province_id", "city_id", "school_id")


def school_measures(
    tables: Tables, periods: Periods, schools: Schools = None
) -> DataFrame:
    """Compute all seven metrics. ``gradings`` is null for a school without check times."""
    return _aggregate_by_school(
        tables, periods, build_school_scope(tables, schools), *_METRICS
    )


def aggregate_user_measures(
    tables: Tables, periods: Periods, scope: Scope
) -> DataFrame:
    """Sum the inputs to all seven metrics per period and account with at least one event."""
    metrics = [
        build_metric(tables, periods.parts(), scope) for build_metric in _METRICS
    ]
    return _aggregate_by_user(periods, scope, metrics)


def distinct_user_conditions() -> dict[str, Column]:
    """Map each distinct-user measure to its predicate on ``aggregate_user_measures`` rows."""
    is_activated = F.col("first_uses") > 0
    return {
        "activated_teachers": is_activated & has_role(TEACHER),
        "activated_students": is_activated & has_role(STUDENT),
        "assigning_teachers": F.col("assigned") > 0,
        "submitting_students": F.col("submissions") > 0,
        "graded_students": F.col("gradings") > 0,
        "active_teachers": F.col("active") > 0,
    }


def school_user_contributions(
    tables: Tables, periods: Periods, schools: Schools = None
) -> DataFrame:
    """Return one row per period, school and user contributing to that school's measures.

    ``activated_parent`` is attributed to the child's school and everything else to the user's own,
    so a parent may have two rows. ``assigned_seats`` is null where no seats were recorded.
    """
    scope = build_school_scope(tables, schools)
    subperiods = periods.parts()
    own_school_metrics = [
        build_metric(tables, subperiods, scope)
        for build_metric in _METRICS
        if build_metric is not _parent_activations_metric
    ]
    children = _children(tables, scope).select(
        "child_phone", F.col("child_id").alias("user_id")
    )
    child_schools = children.join(scope.accounts, "user_id").select(
        "child_phone", "school_id"
    )
    parents = lookup_join(
        _get_activated_parents(tables, periods, scope), child_schools, "child_phone"
    )
    parents = parents.select(
        *periods.keys, *ACCOUNT_COLUMNS, F.lit(True).alias("is_parent")
    )

    conditions = distinct_user_conditions()
    flags = {
        "registered": F.col("registrations") > 0,
        "activated": conditions["activated_teachers"]
        | conditions["activated_students"],
        "activated_parent": F.col("is_parent"),
        "active_teacher": conditions["active_teachers"],
    }
    return (
        union_by_name([_aggregate_by_user(periods, scope, own_school_metrics), parents])
        .withColumnRenamed("assigned", "assignments")
        .groupBy(*periods.keys, "school_id", "user_id", "role")
        .agg(
            *(
                (F.count_if(condition) > 0).alias(name)
                for name, condition in flags.items()
            ),
            *sum_columns("assignments"),
            F.when(F.count("assignments") > 0, F.sum("seats"))
            .otherwise(0)
            .alias("assigned_seats"),
            *sum_columns("submissions", "gradings"),
        )
        .filter(F.greatest(*flags) | (F.col("submissions") + F.col("gradings") > 0))
    )


def _assignments(tables: Tables, periods: Periods, scope: Scope) -> _Metric:
    assignments = tables.assignments.select("teacher_id", "member_total", "created_ms")
    new_assignments = periods.tag(assignments, "created_ms")
    return _Metric(
        _events(
            new_assignments,
            periods,
            "teacher_id",
            assigned=F.lit(1),
            seats=F.col("member_total"),
        ),
        [*_people("assigning_teachers"), F.sum("seats").alias("assigned_seats")],
    )


def _submissions_metric(tables: Tables, periods: Periods, scope: Scope) -> _Metric:
    uploads = get_uploads_by_period(tables, periods, "student_id")
    return _Metric(
        _events(uploads, periods, "student_id", submissions=F.lit(1)),
        [*sum_columns("submissions"), *_people("submitting_students")],
    )


def _gradings_metric(tables: Tables, periods: Periods, scope: Scope) -> _Metric:
    checks = get_checks_by_period(
        tables, periods, "student_id", "is_uploaded", "is_checked"
    ).filter(is_answer_uploaded())
    return _Metric(
        _events(checks, periods, "student_id", gradings=indicator(is_answer_graded())),
        [F.sum("gradings").alias("gradings"), *_people("graded_students")],
    )


def _parent_activations_metric(
    tables: Tables, periods: Periods, scope: Scope
) -> _Metric:
    per_phone = (
        _get_activated_parents(tables, periods, scope)
        .groupBy(*periods.keys, "child_phone")
        .count()
    )
    per_child = per_phone.join(_children(tables, scope), "child_phone")
    return _Metric(
        _events(per_child, periods, "child_id", activated_parents=F.col("count")),
        sum_columns("activated_parents"),
    )


def _registrations_metric(tables: Tables, periods: Periods, scope: Scope) -> _Metric:
    new_accounts = periods.tag(
        tables.users.select("user_id", "created_ms"), "created_ms"
    )
    return _Metric(
        _events(new_accounts, periods, "user_id", registrations=F.lit(1)),
        sum_columns("registrations"),
    )


def _role_activations_metric(tables: Tables, periods: Periods, scope: Scope) -> _Metric:
    first_uses = periods.tag(tables.activations, "first_ms")
    return _Metric(
        _events(first_uses, periods, "user_id", first_uses=F.lit(1)),
        _people("activated_teachers", "activated_students"),
    )


def _active_teachers_metric(tables: Tables, periods: Periods, scope: Scope) -> _Metric:
    new_assignments = periods.tag(
        tables.assignments.select("teacher_id", "created_ms"), "created_ms"
    )
    scoped_tables = tables.narrowed(assignments=scope.of_assignments)
    uploads = get_uploads_by_period(
        tables, periods, "assignment_id", "is_checked", "checked_ms"
    )
    graded_assignments = (
        scope.of_assignments(uploads)
        .filter(is_answer_graded() & is_time_set("checked_ms"))
        .select(*periods.keys, "assignment_id")
        .distinct()
    )
    num_partitions = (
        estimate_partition_count(graded_assignments) if periods.keys else None
    )
    owners = repartition_by_keys(
        get_assignment_owners(scoped_tables), num_partitions, "assignment_id"
    )
    grading_teachers = repartition_by_keys(
        graded_assignments, num_partitions, "assignment_id"
    ).join(owners, "assignment_id")
    return _Metric(
        _events(
            union_by_name([new_assignments, grading_teachers]),
            periods,
            "teacher_id",
            active=F.lit(1),
        ),
        _people("active_teachers"),
    )


_METRICS = (
    _role_activations_metric,
    _registrations_metric,
    _parent_activations_metric,
    _assignments,
    _submissions_metric,
    _gradings_metric,
    _active_teachers_metric,
)


def _get_activated_parents(tables: Tables, periods: Periods, scope: Scope) -> DataFrame:
    parents = tables.users.select(
        "user_id", "role", "status", "child_phone", "created_ms"
    )
    parents = scope.of_phones(parents, "child_phone")
    return periods.tag(parents.filter(activated_parent()), "created_ms")


def _children(tables: Tables, scope: Scope) -> DataFrame:
    """Resolve children, pruning by phone only because students at other schools may share one."""
    return resolve_children_by_phone(
        tables.narrowed(users=lambda users: scope.of_phones(users, "phone"))
    )


def _people(*measures: str) -> list[Column]:
    conditions = distinct_user_conditions()
    return [F.count_if(conditions[name]).alias(name) for name in measures]


def _events(
    df: DataFrame, periods: Periods, user_column: str, **measures: Column
) -> DataFrame:
    measure_columns = [expr.alias(name) for name, expr in measures.items()]
    return df.select(
        *periods.keys, F.col(user_column).alias("user_id"), *measure_columns
    )


def _aggregate_by_school(
    tables: Tables,
    periods: Periods,
    scope: Scope,
    *metric_builders: Callable[[Tables, Periods, Scope], _Metric],
) -> DataFrame:
    metrics = [
        build_metric(tables, periods.parts(), scope) for build_metric in metric_builders
    ]
    aggregates = [aggregate for metric in metrics for aggregate in metric.aggregates]
    return (
        _aggregate_by_user(periods, scope, metrics)
        .groupBy(*periods.keys, "school_id")
        .agg(*aggregates)
    )


def _aggregate_by_user(
    periods: Periods, scope: Scope, metrics: Sequence[_Metric]
) -> DataFrame:
    """Sum each measure per period and account with events; a measure without values is null."""
    subperiods = periods.parts()
    accounts = unique("users", scope.accounts)
    events = scope.of_people(
        union_by_name(metric.events for metric in metrics), "user_id"
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in events.drop(*subperiods.keys, "user_id").columns
    ]
    # With many periods, aggregation barely reduces the row count.
    num_partitions = estimate_partition_count(events) if subperiods.keys else None
    group_keys = [*subperiods.keys, "user_id"]
    totals = (
        repartition_by_keys(events, num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(*sum_exprs)
    )
    user_measures = repartition_by_keys(totals, num_partitions, "user_id").join(
        repartition_by_keys(accounts, num_partitions, "user_id"), "user_id"
    )
    if subperiods is periods:
        return user_measures
    return (
        periods.from_parts(user_measures)
        .groupBy(*periods.keys, *accounts.columns)
        .agg(*sum_exprs)
    )
