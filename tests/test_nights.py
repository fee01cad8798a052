"""Tests that the three nightly reports are published atomically, exactly once, and are then immutable."""

from datetime import date

import pytest
from chalkline.operators.reports import school_usage_report, teacher_class_report
from chalkline.plans.nights import (
    publish_nightly_reports,
    nightly_reports_run,
    read_published_reports,
    teacher_report_local_time,
)
from tests.support.compare import to_multiset
from tests.support.edge import DAY, NOON_MS, TABLES
from tests.support.stops import stopped_after
from tests.support.tables import ms, write_export
from tests.support.work import counted_scans

FIRST_NIGHT = ms("2024-01-15T16:00")
SECOND_NIGHT = ms("2024-01-16T16:00")


@pytest.fixture
def night(spark, tmp_path):
    """Return a nightly job runner. Student 201's two graded answers are deleted exactly at FIRST_NIGHT."""
    change_log = [(1, "delete", FIRST_NIGHT, 1, 201), (2, "touch", NOON_MS, 1, 201)]
    source = write_export(tmp_path / "export", TABLES, answer_changes=change_log)
    return lambda run_ms: publish_nightly_reports(
        spark, source, str(tmp_path / "reports"), run_ms
    )


def test_later_changes_and_reruns_do_not_modify_published_day(night):
    first_run = night(FIRST_NIGHT)
    assert first_run.filter("student_id = 201").select("graded_count").collect() == [
        (2,),
        (2,),
    ]

    night(SECOND_NIGHT)
    rerun = night(FIRST_NIGHT)

    assert set(first_run.inputFiles()) < set(rerun.inputFiles())
    assert to_multiset(rerun.filter("stat_day = '2024-01-15'")) == to_multiset(
        first_run
    )
    assert rerun.filter("stat_day = '2024-01-16' AND student_id = 201").count() == 0


def test_day_is_not_visible_until_all_three_reports_are_committed(
    spark, night, tmp_path
):
    first_run_rows = to_multiset(night(FIRST_NIGHT))

    # Fail after writing the merge and all three reports, but before the commit that publishes them.
    with stopped_after(4):
        night(SECOND_NIGHT)
    assert (
        to_multiset(read_published_reports(spark, str(tmp_path / "reports")))
        == first_run_rows
    )

    new_rows = to_multiset(night(SECOND_NIGHT)) - first_run_rows
    assert {row[1] for row in new_rows} == {date(2024, 1, 16)}
    assert set(new_rows.values()) == {1}


def test_reuses_daily_rows_across_reports_and_memberships_across_runs(
    spark, edge, no_broadcast
):
    with counted_scans(spark) as count_scans:
        nightly_reports_run(spark, edge, first=DAY, last=date(2024, 1, 16))

    assert count_scans("/answers/_data") == count_scans("/assignments.parquet") == 2
    # One scan detects skewed class keys; the other feeds the join.
    assert count_scans("/class_members.parquet") == 2


def test_duplicate_assignment_from_another_day_fails_nightly_run(spark, tmp_path):
    assignments = TABLES["assignments"] + [(70, 101, 10, 1, 30, ms("2023-09-01"))] * 2
    source = write_export(tmp_path / "export", TABLES, assignments=assignments)

    with pytest.raises(Exception, match="assignments has 2 rows with assignment_id 70"):
        publish_nightly_reports(spark, source, str(tmp_path / "reports"), FIRST_NIGHT)
    assert not (tmp_path / "reports" / "published_days").exists()


@pytest.mark.parametrize(
    ("start_s", "end_s"), [(None, 1), (1, 0), (NOON_MS // 1000, 1)]
)
def test_local_time_report_is_empty_for_invalid_date_range(spark, edge, start_s, end_s):
    result = teacher_report_local_time(spark, edge, start_s, end_s)

    assert result.dtypes == teacher_report_local_time(spark, edge).dtypes
    assert result.collect() == []
