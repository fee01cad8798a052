"""Daily summaries that reproduce the school and teacher reports exactly for any date range.

Distinct counts are not additive across days, so each summary stores its user sets as bitmaps.
Each day is split into two parts, since a range excludes the last 999 ms of its final day only.
Users cannot be removed from a merged bitmap, so a day is recomputed when its events change.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from copy import copy
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import WEEK_END, WEEK_START
from chalkline.functions.dates import (
    DAY_MS,
    ONE_DAY,
    UTC,
    date_range,
    is_time_set,
    midnight_ms,
)
from chalkline.functions.flags import (
    activated_parent,
    is_answer_graded,
    is_answer_uploaded,
)
from chalkline.functions.numbers import null_to_zero
from chalkline.functions.search import is_filter, name_matches
from chalkline.operators.activity import TEACHER_CLASS_KEYS
from chalkline.operators.bitmaps import (
    NUMBER,
    build_member_bitmaps,
    merge_bitmap_counts,
    assign_member_numbers,
)
from chalkline.operators.checks import unique
from chalkline.operators.class_metrics import aggregate_student_measures
from chalkline.operators.day_checksums import (
    ALL_TIME,
    BoundedDayParts,
    compute_day_checksums,
    day_part_date,
)
from chalkline.operators.frames import run_concurrently
from chalkline.operators.joins import many_to_many_join, lookup_join
from chalkline.operators.key_filters import KeyFilter
from chalkline.operators.periods import DayParts, Periods, RequestedRanges, day_window
from chalkline.operators.reports import (
    build_school_report,
    find_schools_by_name,
    build_teacher_report,
)
from chalkline.operators.requests import serve_school_requests, serve_teacher_requests
from chalkline.operators.school_metrics import (
    distinct_user_conditions,
    aggregate_user_measures,
)
from chalkline.operators.scopes import Scope, build_school_scope
from chalkline.operators.spreading import estimate_partition_count
from chalkline.sources.scratch import materialize, resolve_output_folder, scratch_scope
from chalkline.sources.stored import Partition, StoredTable
from chalkline.sources.tables import Source, Tables, load_tables

_EMPTY_DAY_CHECKSUM = ""


class NameFilters(NamedTuple):
    """Name substring filters: three for the school report and one for the teacher report."""

    province: str | None = None
    city: str | None = None
    school: str | None = None
    teacher: str | None = None


def school_report_from_summaries(
    spark: SparkSession, source: Source, target: str | None = None, tz: str = UTC
) -> DataFrame:
    """Rebuild all summaries and return the full school report for each request's date range."""
    tables = load_tables(spark, source)
    summaries = SchoolSummaries(spark, target, with_areas=False)
    summaries.write(tables, tz=tz)
    return summaries.serve(tables.report_requests)


def teacher_report_from_summaries(
    spark: SparkSession, source: Source, target: str | None = None, tz: str = UTC
) -> DataFrame:
    """Rebuild all summaries and return the full teacher report for each request's date range."""
    tables = load_tables(spark, source)
    summaries = TeacherSummaries(spark, target)
    summaries.write(tables, tz=tz)
    return summaries.serve(tables.report_requests)


def school_requests_from_summaries(
    spark: SparkSession, source: Source, target: str | None = None, tz: str = UTC
) -> DataFrame:
    """Refresh the summaries and return a filtered, sorted page for each school report request."""
    tables = load_tables(spark, source)
    summaries = SchoolSummaries(spark, target)
    summaries.refresh(tables, tz)
    return summaries.pages(tables.report_requests)


def teacher_requests_from_summaries(
    spark: SparkSession, source: Source, target: str | None = None, tz: str = UTC
) -> DataFrame:
    """Refresh the summaries and return a filtered, sorted page for each teacher report request."""
    tables = load_tables(spark, source)
    summaries = TeacherSummaries(spark, target)
    summaries.refresh(tables, tz)
    return summaries.pages(tables.report_requests)


def refresh_summaries(
    spark: SparkSession,
    source: Source,
    target: str,
    tz: str = UTC,
    report: str = "school",
) -> DataFrame:
    """Recompute only the days whose events have changed, and return their summaries.

    Run after a load or a change merge. Changes of any age are detected, so no dates are needed.
    """
    summaries = _open_summaries(spark, target, report)
    refreshed_days = summaries.refresh(load_tables(spark, source), tz)
    return summaries.days.read(refreshed_days)


def store_summaries(
    spark: SparkSession,
    source: Source,
    target: str,
    first: date | None = None,
    last: date | None = None,
    tz: str = UTC,
    report: str = "school",
) -> DataFrame:
    """Overwrite the summaries from ``first`` to ``last`` (default: all) and return the table.

    ``report`` is ``school`` or ``teacher``.
    """
    summaries = _open_summaries(spark, target, report)
    summaries.write(load_tables(spark, source), first, last, tz)
    return summaries.days.read()


def build_report_from_summaries(
    spark: SparkSession,
    target: str,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    report: str = "school",
    province: str | None = None,
    city: str | None = None,
    school: str | None = None,
    teacher: str | None = None,
) -> DataFrame:
    """Build the school or teacher report from only the summaries in ``target``, in their time zone.

    If name filters are given, only the summaries of matching schools or teachers are merged.
    """
    summaries = _open_summaries(spark, target, report)
    filters = NameFilters(province, city, school, teacher)
    return summaries.report(day_window(start, end, summaries.tz), filters)


class DaySummaries(ABC):
    """A report's daily summaries, member number mapping and lookup tables, stored in ``folder``."""

    _NAME: str
    # Member key columns. Member numbers are assigned within each value of the first column.
    _MEMBER: list[str]

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self._spark, self._path = (
            spark,
            f"{resolve_output_folder(spark, folder)}/{self._NAME}",
        )
        schema_ddl = ", ".join(f"{name} bigint" for name in (*self._MEMBER, NUMBER))
        self.days = StoredTable(spark, self._path, "stat_day")
        self._numbers = StoredTable(spark, f"{self._path}_people", schema=schema_ddl)

    @property
    def tz(self) -> str:
        return self.days.properties.get("tz", UTC)

    def write(
        self,
        tables: Tables,
        first: date | None = None,
        last: date | None = None,
        tz: str = UTC,
    ) -> None:
        """Overwrite the given days, or rebuild the table for all time if no dates are given.

        Users and answers stay attributed to the school or class they had when the day was written.
        """
        if (first is None) != (last is None):
            raise ValueError("give both the first and the last day, or neither")
        if not first:
            self._keep_lookups(tables)
            self._replace(tables, DayParts(*ALL_TIME, tz), None, {})
            return
        self._require_zone(tz)
        self._keep_lookups(tables)
        days = date_range(first, last)
        overwritten_days = set(map(str, days))
        retained_checksums = {
            day: checksum
            for day, checksum in self.days.properties.items()
            if day not in overwritten_days
        }
        day_parts = DayParts(
            midnight_ms(first, tz), midnight_ms(last + ONE_DAY, tz) - 1, tz
        )
        self._replace(tables, day_parts, days, retained_checksums)

    def refresh(self, tables: Tables, tz: str = UTC) -> list[Partition]:
        """Recompute the day partitions with stale checksums and return their dates.

        A day's checksum is committed with its rows, so the next run recovers from an interrupted
        refresh. Days stored by ``write`` have no checksum and are recomputed once.
        School or class transfers do not change any event; use ``write`` to backfill them.
        """
        self._require_zone(tz)
        self._keep_lookups(tables)
        day_stats = compute_day_checksums(self._events(tables), tz)
        checksums = dict.fromkeys(self.days.partitions(), _EMPTY_DAY_CHECKSUM)
        checksums |= {day: stats.checksum for day, stats in day_stats.items()}
        stored_checksums = self.days.properties
        stale_days = [
            day
            for day, checksum in checksums.items()
            if stored_checksums.get(str(day)) != checksum
        ]
        if stale_days or not self.days.exists():
            day_parts = BoundedDayParts.around(
                (day_stats[day].span for day in stale_days if day in day_stats), tz
            )
            self._replace(
                tables,
                day_parts,
                stale_days,
                {str(day): checksum for day, checksum in checksums.items()},
            )
        return stale_days

    def report(
        self, periods: Periods, filters: NameFilters = NameFilters()
    ) -> DataFrame:
        """Build the report for periods of whole days in ``tz`` from those days' partitions."""
        return self._named_report(self._kept_lookups(), periods, filters).drop(
            "full_name"
        )

    @abstractmethod
    def pages(self, requests: DataFrame) -> DataFrame:
        """Return a page for each request for this report, using its dates, filters and sort."""

    def serve(self, requests: DataFrame) -> DataFrame:
        """Return the full report per request with valid dates. Identical ranges are merged once."""
        ranges = RequestedRanges(requests, self.tz)
        request_ranges = ranges.forms.select("request_id", *ranges.keys)
        reports = self.report(ranges)
        return many_to_many_join(request_ranges, reports, ranges.keys).drop(
            *ranges.keys
        )

    def _require_zone(self, tz: str) -> None:
        if self.days.exists() and tz != self.tz:
            raise ValueError(
                f"the other days of {self._path} are cut in {self.tz}, not {tz}"
            )

    def _replace(
        self,
        tables: Tables,
        day_parts: DayParts,
        days: Sequence[Partition] | None,
        checksums: Mapping[str, str],
    ) -> None:
        """Overwrite the ``days`` partitions within ``day_parts``, or the whole table if None."""
        # Update a copy, since the checksums are only valid once the rows are committed.
        table = copy(self.days)
        table.properties = {**checksums, "tz": day_parts.tz}
        with scratch_scope():
            summaries = self._summarised(tables, day_parts).withColumn(
                "stat_day", day_part_date(day_parts.tz)
            )
            if isinstance(day_parts, BoundedDayParts):
                # Spans may include other days. Materialize before filtering so Spark does not push
                # this predicate, with all its time zone arithmetic, down into every scan.
                day = F.coalesce(F.col("stat_day").cast("string"), F.lit(str(None)))
                summaries = materialize(summaries).filter(day.isin([*map(str, days)]))
            if days is None:
                table.replace_all(summaries)
            else:
                table.replace(summaries, days)
        self.days = table

    def _named_report(
        self, lookups: Tables, periods: Periods, filters: NameFilters = NameFilters()
    ) -> DataFrame:
        def may_overlap_periods(day: Partition) -> bool:
            return (
                not day
                or periods.lo_ms - 2 * DAY_MS
                < midnight_ms(day)
                < periods.hi_ms + DAY_MS
            )

        summaries = self.days.read(filter(may_overlap_periods, self.days.partitions()))
        return self._merged(summaries, lookups, periods, filters)

    def _keep_lookups(self, tables: Tables) -> None:
        lookups = self._lookups(tables)
        run_concurrently(
            self._spark, lambda name: self._kept(name).rebuild(lookups[name]), lookups
        )

    def _kept_lookups(self) -> Tables:
        return Tables(lambda name: self._kept(name).read())

    def _kept(self, table_name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._path}_{table_name}")

    def _numbers_of(self, members: DataFrame) -> DataFrame:
        """Persist stable numbers for new members before any bitmap uses them; return the mapping."""
        self._numbers.append(
            assign_member_numbers(members.select(*self._MEMBER), self._numbers.read())
        )
        return self._numbers.read()

    @abstractmethod
    def _lookups(self, tables: Tables) -> dict[str, DataFrame]:
        """Return the lookup tables the report needs, keyed by table name."""

    @abstractmethod
    def _events(self, tables: Tables) -> list[DataFrame]:
        """Return one DataFrame per event type: its timestamp and the columns affecting summaries."""

    @abstractmethod
    def _summarised(self, tables: Tables, day_parts: DayParts) -> DataFrame:
        """Aggregate sums and bitmaps for each ``part_ms``."""

    @abstractmethod
    def _merged(
        self,
        summaries: DataFrame,
        lookups: Tables,
        periods: Periods,
        filters: NameFilters,
    ) -> DataFrame:
        """Build the report by merging the summaries that fall within the periods."""


class SchoolSummaries(DaySummaries):
    _NAME, _MEMBER = "school_summaries", ["school_id", "user_id"]
    _COUNTS = ["registrations", "activated_parents", "submissions"]
    # The two extra measures stay null without input, since the report distinguishes null from 0.
    _AMOUNTS = [*_COUNTS, "assigned_seats", "gradings"]

    def __init__(
        self, spark: SparkSession, folder: str | None, with_areas: bool = True
    ) -> None:
        """Only name filters need the areas table; it is never read if ``with_areas`` is False."""
        super().__init__(spark, folder)
        self._with_areas = with_areas

    def pages(self, requests: DataFrame) -> DataFrame:
        return serve_school_requests(
            self._kept_lookups(), requests, self.tz, self._named_report
        )

    def _lookups(self, tables: Tables) -> dict[str, DataFrame]:
        schools = tables.schools.select(
            "school_id", "school_name", "province_id", "city_id"
        )
        return {
            "schools": schools,
            **({"areas": tables.areas} if self._with_areas else {}),
        }

    def _events(self, tables: Tables) -> list[DataFrame]:
        uploads = tables.answers.filter(is_answer_uploaded())
        was_graded = (
            (is_answer_graded() & is_time_set("checked_ms"))
            .eqNullSafe(True)
            .alias("graded")
        )
        child_phone = F.when(activated_parent(), F.col("child_phone")).alias("child")
        return [
            uploads.select("uploaded_ms", "student_id", "assignment_id", was_graded),
            uploads.select(
                "checked_ms",
                "student_id",
                is_answer_graded().eqNullSafe(True).alias("graded"),
            ),
            tables.assignments.select("created_ms", "teacher_id", "member_total"),
            tables.users.select("created_ms", "user_id", child_phone),
            tables.activations.select("first_ms", "user_id"),
        ]

    def _summarised(self, tables: Tables, day_parts: DayParts) -> DataFrame:
        accounts = unique("users", build_school_scope(tables).accounts)
        numbered_scope = Scope(
            accounts.join(self._numbers_of(accounts), self._MEMBER[::-1])
        )
        user_measures = aggregate_user_measures(tables, day_parts, numbered_scope)
        user_measures = user_measures.withColumnRenamed("seats", "assigned_seats")
        return build_member_bitmaps(
            user_measures,
            ["part_ms", "school_id"],
            distinct_user_conditions(),
            self._AMOUNTS,
        )

    def _merged(
        self,
        summaries: DataFrame,
        lookups: Tables,
        periods: Periods,
        filters: NameFilters,
    ) -> DataFrame:
        matched_schools = find_schools_by_name(
            lookups, filters.province, filters.city, filters.school
        )
        if matched_schools is not None:
            summaries = KeyFilter(matched_schools.select("school_id")).narrow(
                summaries, "school_id"
            )
        merged = merge_bitmap_counts(
            summaries,
            ["school_id"],
            list(distinct_user_conditions()),
            self._AMOUNTS,
            periods,
        )
        measures = merged.withColumns(
            {name: null_to_zero(name) for name in self._COUNTS}
        )
        return build_school_report(
            measures,
            lookups.schools if matched_schools is None else matched_schools,
            periods,
        )


class TeacherSummaries(DaySummaries):
    _NAME, _MEMBER = "teacher_summaries", ["class_id", "graded_student_id"]
    _AMOUNTS = ["assignments", "platform_assignments", "submissions", "gradings"]

    def pages(self, requests: DataFrame) -> DataFrame:
        return serve_teacher_requests(
            self._kept_lookups(), requests, self.tz, self._named_report
        )

    def _events(self, tables: Tables) -> list[DataFrame]:
        return [
            tables.answers.filter(is_answer_uploaded()).select(
                "uploaded_ms", "assignment_id", "student_id"
            ),
            tables.answers.filter(is_answer_graded()).select(
                "checked_ms", "assignment_id", "student_id"
            ),
            tables.assignments.select("created_ms", *TEACHER_CLASS_KEYS, "homework_id"),
        ]

    def _lookups(self, tables: Tables) -> dict[str, DataFrame]:
        teacher_ids = tables.assignments.select(
            F.col("teacher_id").alias("user_id")
        ).distinct()
        user_details = tables.users.select(
            "user_id", "bound_phone", "subject_id", "full_name"
        )
        return {
            "users": user_details.join(teacher_ids, "user_id"),
            "classes": tables.classes,
            "schools": tables.schools.select("school_id", "province_id", "city_id"),
        }

    def _summarised(self, tables: Tables, day_parts: DayParts) -> DataFrame:
        student_measures = materialize(
            aggregate_student_measures(tables, day_parts).dropna(subset="class_id")
        )
        member_numbers = self._numbers_of(
            student_measures.select(*self._MEMBER).dropna().distinct()
        )
        # Measures without a student are assigned to the first bitmap bucket.
        num_partitions = estimate_partition_count(student_measures, weight=2)
        numbered_measures = lookup_join(
            student_measures, member_numbers, self._MEMBER, "left", tasks=num_partitions
        ).fillna({NUMBER: 1})
        bitmap_conditions = {"graded_students": F.col("graded_student_id").isNotNull()}
        return build_member_bitmaps(
            numbered_measures,
            ["part_ms", *TEACHER_CLASS_KEYS],
            bitmap_conditions,
            self._AMOUNTS,
        )

    def _merged(
        self,
        summaries: DataFrame,
        lookups: Tables,
        periods: Periods,
        filters: NameFilters,
    ) -> DataFrame:
        matched_teachers = None
        if is_filter(filters.teacher):
            matched_teachers = lookups.users.filter(
                name_matches("full_name", F.lit(filters.teacher), trim=True)
            )
            summaries = KeyFilter(matched_teachers.select("user_id")).narrow(
                summaries, "teacher_id"
            )
        measures = (
            merge_bitmap_counts(
                summaries,
                TEACHER_CLASS_KEYS,
                ["graded_students"],
                self._AMOUNTS,
                periods,
            )
            .filter((F.col("assignments") > 0) | F.col("submissions").isNotNull())
            .withColumn("submissions", null_to_zero("submissions"))
        )
        # Use the summaries in place of assignments to detect skewed teacher and class keys.
        tables = Tables(
            lambda name: summaries if name == "assignments" else lookups[name]
        )
        return build_teacher_report(measures, tables, periods, only=matched_teachers)


def _open_summaries(spark: SparkSession, folder: str, report: str) -> DaySummaries:
    if report not in (
        summary_classes := {"school": SchoolSummaries, "teacher": TeacherSummaries}
    ):
        raise ValueError(f"report must be 'school' or 'teacher', not {report!r}")
    return summary_classes[report](spark, folder)
