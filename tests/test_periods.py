"""Tests for day boundaries across time zones and consistency between calendars and single windows."""

import time
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline import Calendar, day_window, previous_day_window
from chalkline.functions.dates import (
    HOUR_MS,
    epoch_ms_to_date,
    local_midnight_ms,
    midnight_ms,
    now_ms,
)
from chalkline.operators.periods import RequestedRanges
from tests.support.tables import ms

TIME_ZONES = [
    "UTC",
    "Asia/Shanghai",
    "America/New_York",
    "America/Sao_Paulo",
    "Asia/Kathmandu",
]


def test_window_ends_at_last_whole_second():
    window = day_window(date(2024, 1, 15), date(2024, 1, 21))
    assert (window.lo_ms, window.hi_ms) == (ms("2024-01-15"), ms("2024-01-21T23:59:59"))


def test_epoch_seconds_resolve_to_local_date():
    evening_s = ms("2024-01-15T20:00") // 1000
    day = date(2024, 1, 16)
    assert day_window(evening_s, evening_s, "Asia/Shanghai") == day_window(
        day, day, "Asia/Shanghai"
    )


@pytest.mark.parametrize(
    ("day", "hours"), [(date(2024, 3, 10), 23), (date(2024, 11, 3), 25)]
)
def test_window_length_accounts_for_dst_transitions(day, hours):
    window = day_window(day, day, "America/New_York")
    assert window.hi_ms + 1000 - window.lo_ms == hours * HOUR_MS


def test_now_ms_has_whole_second_precision():
    assert now_ms() % 1000 == 0
    assert abs(now_ms() / 1000 - time.time()) < 5


@given(st.integers(ms("2000-01-01"), ms("2035-01-01")), st.sampled_from(TIME_ZONES))
def test_previous_day_window_covers_full_local_day_before_run(run_ms, zone):
    window = previous_day_window(run_ms, zone)
    run_date = epoch_ms_to_date(run_ms, zone)
    boundaries = [
        window.lo_ms - 1,
        window.lo_ms,
        window.hi_ms + 999,
        window.hi_ms + 1000,
    ]
    assert [
        (run_date - epoch_ms_to_date(boundary, zone)).days for boundary in boundaries
    ] == [2, 1, 1, 0]


# These ranges cover DST transitions, which occurred at midnight in São Paulo and at 02:00 in New York.
@pytest.mark.parametrize("first", [date(2018, 2, 12), date(2018, 10, 29)])
@pytest.mark.parametrize("zone", TIME_ZONES)
@pytest.mark.parametrize("days", [1, 7])
def test_calendar_matches_individual_windows(spark, first, zone, days):
    calendar = Calendar(first, first + timedelta(days=13), zone, days)
    day_before_ms = midnight_ms(first) - 24 * HOUR_MS
    quarter_hours = spark.range(day_before_ms, calendar.hi_ms + HOUR_MS, HOUR_MS // 4)
    events = quarter_hours.selectExpr(
        "explode(array(id - 1000, id - 999, id - 1, id)) AS ms"
    )
    windows = {
        start: day_window(start, start + timedelta(days=days - 1), zone)
        for start in calendar.starts
    }

    tagged = calendar.tag(events, "ms")
    actual = tagged.withColumn(
        "lo_ms", local_midnight_ms(tagged.stat_day, zone)
    ).collect()

    assert sorted(actual) == [
        (event.ms, start, window.lo_ms)
        for event in sorted(events.collect())
        for start, window in windows.items()
        if window.lo_ms <= event.ms <= window.hi_ms
    ]


def test_weeks_align_to_monday():
    weeks = Calendar.of_weeks(date(2024, 1, 17), date(2024, 1, 22))
    assert weeks.starts == [date(2024, 1, 15), date(2024, 1, 22)]
    assert weeks.hi_ms == ms("2024-01-28T23:59:59")


def test_requested_range_excludes_final_999_ms_of_last_day_only(spark):
    monday = ms("2024-01-15") // 1000
    tuesday = ms("2024-01-16") // 1000
    multi_day_bounds = [(1, 2**63 - 1), (monday + 5, tuesday)]
    request_bounds = [
        *multi_day_bounds,
        (monday, monday),
        (tuesday, monday),
        (0, tuesday),
    ]
    ranges = RequestedRanges(
        spark.createDataFrame(request_bounds, "start_s long, end_s long")
    )
    boundary_event = spark.range(1).selectExpr(f"{ms('2024-01-15T23:59:59.001')} AS ms")

    tagged = ranges.from_parts(ranges.parts().tag(boundary_event, "ms"))

    matched = tagged.join(ranges.forms, list(ranges.keys)).select("start_s", "end_s")
    assert sorted(matched.collect()) == multi_day_bounds
