"""Conversions between epoch milliseconds and calendar days.

Timestamps are kept as raw ``bigint`` columns so that range filters are pushed down to the Parquet
scan. Every conversion uses an explicit time zone, never the session or system time zone.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
ONE_DAY = timedelta(days=1)

# The Gregorian calendar repeats every 400 years, including weekdays, so recurring DST rules do too.
_GREGORIAN_CYCLE_MS = 146_097 * DAY_MS
# Spark stores dates as 32-bit epoch days. Leave headroom for week and month arithmetic.
_MAX_EPOCH_DAY = 2**31 - 64


def now_ms() -> int:
    """Return the current time in epoch milliseconds, truncated to the second."""
    return int(datetime.now().timestamp()) * SECOND_MS


def midnight_ms(day: date, tz: str = UTC) -> int:
    """Return the start of a local day in epoch milliseconds."""
    return int(datetime.combine(day, time.min, ZoneInfo(tz)).timestamp()) * SECOND_MS


def epoch_ms_to_date(ms: int, tz: str = UTC) -> date:
    """Convert epoch milliseconds to a local date."""
    return datetime.fromtimestamp(ms // SECOND_MS, ZoneInfo(tz)).date()


def date_range(start: date, end: date, step: int = 1) -> list[date]:
    """Return every ``step``-th date from ``start`` to ``end``, inclusive."""
    return [
        start + timedelta(days=offset)
        for offset in range(0, (end - start).days + 1, step)
    ]


def is_time_set(column: str) -> Column:
    """Check whether a timestamp is set. The platform writes 0 or null for missing values."""
    return F.col(column) > 0


def in_date_range(column: str, start: date, end: date, tz: str = UTC) -> Column:
    """Build a raw epoch range filter for the local days from ``start`` to ``end``, inclusive."""
    return F.col(column).between(
        midnight_ms(start, tz), midnight_ms(end + ONE_DAY, tz) - 1
    )


def within_day_bounds(column: str, tz: str = UTC) -> Column:
    """Check that a timestamp is set and no later than the reports' 23:59:59.000 local cutoff."""
    day_end = day_end_ms(local_epoch_day(column, tz), tz)
    return is_time_set(column) & F.coalesce(F.col(column) <= day_end, F.lit(True))


def local_epoch_units(ms: Column | str, unit_ms: int, tz: str = UTC) -> Column:
    """Return the number of whole ``unit_ms`` units since 1970 in local time, without overflow."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    remainder_ms = (ms % unit_ms).cast("long") + _timezone_offset_ms(
        ms, tz, F.from_utc_timestamp
    )
    return F.call_function("div", ms, F.lit(unit_ms)) + F.floor(remainder_ms / unit_ms)


def local_epoch_day(ms: Column | str, tz: str = UTC) -> Column:
    """Convert epoch milliseconds to the number of local days since 1970-01-01."""
    return local_epoch_units(ms, DAY_MS, tz)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert an epoch day to a date, or null outside Spark's range (over five million years)."""
    return F.date_from_unix_date(
        F.when(F.abs(epoch_day) <= _MAX_EPOCH_DAY, epoch_day).cast("int")
    )


def local_date(ms: Column | str, tz: str = UTC) -> Column:
    """Convert epoch milliseconds to a local date. Supports years after 9999."""
    return epoch_day_to_date(local_epoch_day(ms, tz))


def day_start_ms(epoch_day: Column, tz: str = UTC) -> Column:
    """Return the start of a local epoch day in epoch milliseconds, or null on overflow."""
    wall_clock_ms = F.try_multiply(epoch_day.cast("long"), F.lit(DAY_MS))
    return F.try_add(
        wall_clock_ms, _timezone_offset_ms(wall_clock_ms, tz, F.to_utc_timestamp)
    )


def day_end_ms(epoch_day: Column, tz: str = UTC) -> Column:
    """Return 23:59:59.000 on a local epoch day, the inclusive cutoff used by the reports."""
    return day_start_ms(epoch_day + 1, tz) - SECOND_MS


def local_midnight_ms(day: Column, tz: str = UTC) -> Column:
    """Return the start of each local date in epoch milliseconds."""
    return day_start_ms(F.unix_date(day), tz)


def local_week_start(ms: Column | str, tz: str = UTC) -> Column:
    """Return the Monday of the local week containing each timestamp."""
    return F.trunc(local_date(ms, tz), "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(day, "month").alias("month_start")


def _timezone_offset_ms(
    ms: Column, tz: str, convert: Callable[[Column, str], Column]
) -> Column:
    """Return the offset in milliseconds that ``convert`` applies to a timestamp.

    To avoid overflow, far-future timestamps are first shifted back by whole Gregorian cycles and
    far-past timestamps are clamped.
    """
    if tz == UTC:
        return F.lit(0)
    lookup_ms = F.least(
        F.greatest(ms, F.lit(-_GREGORIAN_CYCLE_MS)),
        F.pmod(ms, F.lit(_GREGORIAN_CYCLE_MS)) + _GREGORIAN_CYCLE_MS,
    )
    lookup_ms = lookup_ms.cast("long")
    return F.unix_millis(convert(F.timestamp_millis(lookup_ms), tz)) - lookup_ms
