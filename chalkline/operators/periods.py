"""Reporting periods for metrics: a single date range, a calendar, or requested ranges.

Every metric groups by ``periods.keys``, so the same code builds one report or a whole term's
reports in one pass. A period ends at 23:59:59.000 on its last day and excludes the remaining
999 ms. This keeps results comparable with the platform's historical figures.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import (
    DAY_MS,
    ONE_DAY,
    SECOND_MS,
    UTC,
    epoch_ms_to_date,
    day_end_ms,
    local_epoch_day,
    day_start_ms,
    date_range,
    local_date,
    midnight_ms,
)
from chalkline.functions.numbers import indicator
from chalkline.operators.joins import lookup_join


class Periods(ABC):
    """Periods identified by the ``keys`` columns, all within ``lo_ms`` to ``hi_ms`` inclusive."""

    keys: tuple[str, ...]
    lo_ms: int
    hi_ms: int

    @abstractmethod
    def tag(self, df: DataFrame, time_col: str) -> DataFrame:
        """Return each row once per period containing its ``time_col``, with that period's keys."""

    def parts(self) -> Periods:
        """Return the non-overlapping sub-periods of these periods, for shuffle-heavy steps."""
        return self

    def from_parts(self, df: DataFrame) -> DataFrame:
        """Expand rows tagged by ``parts`` into one row per period containing their sub-period."""
        return df


@dataclass(frozen=True)
class TimeRange(Periods):
    """A single period with no key columns. It is empty if the bounds are reversed."""

    lo_ms: int
    hi_ms: int
    keys = ()

    def tag(self, df: DataFrame, time_col: str) -> DataFrame:
        if self.lo_ms > self.hi_ms:
            return df.filter(F.lit(False))
        return df.filter(F.col(time_col).between(self.lo_ms, self.hi_ms))


def day_window(
    start: date | int | None, end: date | int | None, tz: str = UTC
) -> TimeRange:
    """Return the range from 00:00:00 on ``start`` to 23:59:59.000 on ``end``, in local time.

    Each bound is a date or any epoch second within that day. If either is ``None`` or 0, the range
    is empty.
    """
    if not start or not end:
        return TimeRange(1, 0)
    first, last = (
        day if isinstance(day, date) else epoch_ms_to_date(day * SECOND_MS, tz)
        for day in (start, end)
    )
    return TimeRange(
        midnight_ms(first, tz), midnight_ms(last + ONE_DAY, tz) - SECOND_MS
    )


def previous_day(run_ms: int, tz: str = UTC) -> date:
    """Return the local date of the day before ``run_ms``."""
    return epoch_ms_to_date(run_ms, tz) - ONE_DAY


def previous_day_window(run_ms: int, tz: str = UTC) -> TimeRange:
    """Return the time range of the local day before ``run_ms``."""
    day = previous_day(run_ms, tz)
    return day_window(day, day, tz)


class Calendar(Periods):
    """Consecutive periods of ``days`` local days, with start dates from ``first`` to ``last``.

    The ``key`` column holds each period's start date. The last period is never truncated.
    """

    def __init__(
        self,
        first: date,
        last: date,
        tz: str = UTC,
        days: int = 1,
        key: str = "stat_day",
    ) -> None:
        self.keys = (key,)
        self.starts = date_range(first, last, days)
        self.tz = tz
        self._first, self._days = first, days
        self._span = day_window(
            first, first + timedelta(days=len(self.starts) * days - 1), tz
        )
        self.lo_ms, self.hi_ms = self._span.lo_ms, self._span.hi_ms

    @classmethod
    def of_weeks(cls, first: date, last: date, tz: str = UTC) -> Calendar:
        """Return the Monday-to-Sunday weeks overlapping the date range, keyed by ``week_start``."""
        return cls(
            first - timedelta(days=first.weekday()), last, tz, days=7, key="week_start"
        )

    def tag(self, df: DataFrame, time_col: str) -> DataFrame:
        start = self._period_start(F.col(time_col))
        within_cutoff = start == self._period_start(F.col(time_col) + (SECOND_MS - 1))
        return (
            self._span.tag(df, time_col)
            .filter(within_cutoff)
            .withColumn(self.keys[0], start)
        )

    def _period_start(self, epoch_ms: Column) -> Column:
        day = local_date(epoch_ms, self.tz)
        if self._days == 1:
            return day
        return F.date_sub(day, F.pmod(F.datediff(day, F.lit(self._first)), self._days))


class RequestedRanges(Periods):
    """The distinct, possibly overlapping date ranges in a table of search requests.

    ``forms`` holds the requests with valid dates, along with their range keys. The range join is
    implemented as an equi-join on coarse time buckets, sized so that even the longest range spans
    at most ``MAX_BUCKETS`` buckets.
    """

    keys = ("from_ms", "to_ms")
    MAX_BUCKETS = 64

    def __init__(self, requests: DataFrame, tz: str = UTC) -> None:
        first, last = (
            local_epoch_day(F.col(seconds_col).cast("decimal(19)") * SECOND_MS, tz)
            for seconds_col in ("start_s", "end_s")
        )
        self.tz = tz
        self.forms = (
            requests.filter(
                (F.col("start_s") != 0) & (F.col("end_s") != 0) & (first <= last)
            )
            .withColumn(
                "from_ms",
                F.coalesce(day_start_ms(first, tz), _out_of_range_bound(first)),
            )
            .withColumn(
                "to_ms", F.coalesce(day_end_ms(last, tz), _out_of_range_bound(last))
            )
        )
        self.lo_ms, self.hi_ms, max_span_ms = self.forms.agg(
            F.coalesce(F.min("from_ms"), F.lit(1)),
            F.coalesce(F.max("to_ms"), F.lit(0)),
            F.coalesce(
                F.max(F.col("to_ms").cast("decimal(19)") - F.col("from_ms")), F.lit(0)
            ),
        ).first()
        self._bucket_ms = max(DAY_MS, int(max_span_ms) // (self.MAX_BUCKETS - 1) + 1)

    def tag(self, df: DataFrame, time_col: str) -> DataFrame:
        buckets = F.explode(F.sequence(*map(self._bucket, self.keys)))
        ranges = self.forms.select(*self.keys).distinct().withColumn("_bucket", buckets)
        return (
            lookup_join(
                df.withColumn("_bucket", self._bucket(time_col)),
                ranges,
                "_bucket",
                derived=True,
            )
            .filter(F.col(time_col).between(*map(F.col, self.keys)))
            .drop("_bucket")
        )

    def parts(self) -> Periods:
        return DayParts(self.lo_ms, self.hi_ms, self.tz)

    def from_parts(self, df: DataFrame) -> DataFrame:
        return self.tag(df, "part_ms").drop("part_ms")

    def _bucket(self, time_col: str) -> Column:
        return F.floor(F.col(time_col) / self._bucket_ms)


def _out_of_range_bound(day: Column) -> Column:
    """Return the minimum or maximum long as the bound for a day outside the representable range."""
    return F.when(day < 0, -(2**63)).otherwise(2**63 - 1)


@dataclass(frozen=True)
class DayParts(TimeRange):
    """Two sub-periods per day: up to 23:59:59.000, and the remaining 999 ms.

    The second belongs only to ranges that continue into the next day. ``part_ms`` is a timestamp
    within the sub-period.
    """

    tz: str
    keys = ("part_ms",)

    def tag(self, df: DataFrame, time_col: str) -> DataFrame:
        day_end = day_end_ms(local_epoch_day(time_col, self.tz), self.tz)
        part_ms = F.coalesce(
            day_end + indicator(F.col(time_col) > day_end), F.col(time_col)
        )
        return super().tag(df, time_col).withColumn("part_ms", part_ms)
