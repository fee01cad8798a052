"""Prune inputs to the scope of a query to avoid shuffling irrelevant rows."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.flags import STUDENT, has_role
from chalkline.operators.joins import lookup_join
from chalkline.operators.key_filters import KeyFilter
from chalkline.operators.periods import Periods
from chalkline.sources.scratch import materialize
from chalkline.sources.sizes import fits_broadcast
from chalkline.sources.tables import Tables

Schools = DataFrame | Collection[int] | None

ACCOUNT_COLUMNS = ["user_id", "school_id", "role"]


class Scope:
    """The ``accounts`` that school metrics aggregate over. The base class filters no events."""

    def __init__(self, accounts: DataFrame) -> None:
        self.accounts = accounts

    def of_people(self, df: DataFrame, column: str) -> DataFrame:
        """Return a superset of the rows that reference an in-scope account."""
        return df

    def of_assignments(self, df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose assignment was created by an in-scope account."""
        return df

    def of_phones(self, df: DataFrame, column: str) -> DataFrame:
        """Return a superset of the rows that reference an in-scope student's phone number."""
        return df


class _SelectedSchoolsScope(Scope):
    """A scope for the users of selected schools. Each filter is built lazily on first use."""

    def __init__(self, tables: Tables, schools: DataFrame | Collection[int]) -> None:
        users = tables.users.select(*ACCOUNT_COLUMNS, "phone")
        self._tables = tables
        self._members = _materialize_if_large(filter_by_schools(users, schools))
        self._people = KeyFilter(self._members.select("user_id"))
        self._phones = KeyFilter(
            self._members.filter(has_role(STUDENT)).select("phone")
        )
        super().__init__(self._members.drop("phone"))

    def of_people(self, df: DataFrame, column: str) -> DataFrame:
        return self._people.narrow(df, column)

    def of_assignments(self, df: DataFrame) -> DataFrame:
        return (
            df if fits_broadcast(df) else self._assignments.narrow(df, "assignment_id")
        )

    def of_phones(self, df: DataFrame, column: str) -> DataFrame:
        return df if fits_broadcast(df) else self._phones.narrow(df, column)

    @cached_property
    def _assignments(self) -> KeyFilter:
        scoped_assignments = self.of_people(self._tables.assignments, "teacher_id")
        return KeyFilter(
            _materialize_if_large(scoped_assignments.select("assignment_id"))
        )


def build_school_scope(tables: Tables, schools: Schools = None) -> Scope:
    """Build a scope for the accounts of the given schools, or of all schools if ``None``."""
    if schools is None:
        return Scope(filter_by_schools(tables.users.select(*ACCOUNT_COLUMNS), None))
    return _SelectedSchoolsScope(tables, schools)


def filter_by_schools(df: DataFrame, schools: Schools) -> DataFrame:
    """Keep exactly the rows whose ``school_id`` is in ``schools`` (any non-null id if ``None``)."""
    if schools is None:
        return df.filter(F.col("school_id").isNotNull())
    if not isinstance(schools, DataFrame):
        return df.filter(F.col("school_id").isin(list(schools)))
    school_ids = _materialize_if_large(schools.select("school_id"))
    if not fits_broadcast(school_ids):
        df = df.filter(KeyFilter(school_ids).passes("school_id"))
    return lookup_join(df, school_ids, "school_id", "left_semi").select(df.columns)


def prune_tables_by_teachers(tables: Tables, teachers: DataFrame) -> Tables:
    """Prune the tables to these teachers' assignments and related rows. Extra rows may remain."""
    if fits_broadcast(tables.answers):
        return tables
    teacher_filter = KeyFilter(_materialize_if_large(teachers.select("user_id")))
    scoped_assignments = _materialize_if_large(
        teacher_filter.narrow(tables.assignments, "teacher_id")
    )
    join_keys = {
        "answers": "assignment_id",
        "homeworks": "homework_id",
        "classes": "class_id",
    }
    filters = {
        table: partial(KeyFilter(scoped_assignments.select(key)).narrow, column=key)
        for table, key in join_keys.items()
    }
    return tables.narrowed(assignments=lambda _: scoped_assignments, **filters)


def prune_tables_by_periods(tables: Tables, periods: Periods) -> Tables:
    """Prune answers and assignments to the rows that can affect reports for these periods.

    Both are materialized so that multiple reports share a single scan of their sources.
    """

    def in_range(time_column: str) -> Column:
        return F.col(time_column).between(periods.lo_ms, periods.hi_ms)

    answers = materialize(
        tables.answers.filter(in_range("uploaded_ms") | in_range("checked_ms"))
    )
    answered_ids = (
        answers.select("assignment_id").distinct().withColumn("answered", F.lit(True))
    )
    # Keep duplicate ids regardless of date so that the reports still reject them.
    is_duplicate = F.count("*").over(Window.partitionBy("assignment_id")) > 1
    assignments = materialize(
        tables.assignments.withColumn("repeated", is_duplicate)
        .join(answered_ids, "assignment_id", "left")
        .filter(in_range("created_ms") | F.col("answered") | F.col("repeated"))
        .drop("answered", "repeated")
    )
    return tables.narrowed(answers=lambda _: answers, assignments=lambda _: assignments)


def _materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it derives from a large table, to avoid rescanning that table."""
    return df if fits_broadcast(df) else materialize(df)
