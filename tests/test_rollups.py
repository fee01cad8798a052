"""Tests for nightly runs, reruns, backfills and repairs of the stored daily tables."""

from datetime import date

import pytest
from chalkline.plans.reports import school_usage_daily, teacher_class_weekly
from tests.support.compare import to_multiset
from tests.support.edge import TABLES
from tests.support.tables import ms, write_export

DAYS = [date(2024, 1, day) for day in (15, 16, 17, 18)]


def make_grading_row(student_id: int | None, day_and_time: str) -> tuple:
    return (1, student_id, 1, 1, 1, ms(f"2024-01-{day_and_time}"))


ANSWERS = [
    make_grading_row(201, "15T10:00"),
    make_grading_row(204, "15T11:00"),
    make_grading_row(None, "15T12:00"),
    make_grading_row(204, "16T20:00"),
    make_grading_row(204, "18T09:00"),
]


@pytest.fixture
def source(tmp_path):
    return write_export(tmp_path / "export", TABLES, answers=ANSWERS)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.mark.parametrize(
    ("job", "period"),
    [(school_usage_daily, "stat_day"), (teacher_class_weekly, "week_start")],
)
def test_report_rerun_overwrites_only_requested_periods(
    spark, messy, empty, target, job, period
):
    stored_df = job(spark, messy, target, date(2024, 1, 14), DAYS[1])
    other_period_rows = to_multiset(stored_df.filter(stored_df[period] != DAYS[0]))

    assert to_multiset(job(spark, messy, target, DAYS[0], DAYS[0])) == to_multiset(
        stored_df
    )
    assert to_multiset(job(spark, empty, target, DAYS[0], DAYS[0])) == other_period_rows
    assert 0 < len(other_period_rows) < stored_df.count()
