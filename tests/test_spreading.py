"""Tests that input too large for one task is split across tasks without changing the results."""

from pathlib import Path

import pytest

from chalkline import StoredTable, load_tables
from chalkline.defaults import TERM_END, TERM_START
from chalkline.functions.dates import DAY_MS, UTC
from chalkline.operators.class_metrics import aggregate_student_measures
from chalkline.operators.day_checksums import ALL_TIME
from chalkline.operators.periods import Calendar, DayParts, RequestedRanges
from chalkline.operators.reports import named_teacher_report, school_usage_report
from chalkline.plans import day_summaries
from tests.support.compare import to_multiset
from tests.support.edge import NOON_MS
from tests.support.settings import NO_BROADCAST, settings
from tests.support.tables import write_export
from tests.support.work import get_executed_plan, nodes

# No stage reaches this task count with one task per scan and two per default shuffle.
NUM_TASKS = 16


def get_latest_stage_id(spark) -> int:
    sc = spark.sparkContext
    sc.range(1, numSlices=1).count()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)


def test_teacher_summary_upload_aggregation_is_distributed(spark, tmp_path):
    hot_key_rows = [(0, student_id, 1, NOON_MS) for student_id in range(2000)]
    other_rows = [
        (i % 50, i % 7 or None, 1, NOON_MS + i % 40 * DAY_MS) for i in range(1000)
    ]
    assignments = [(assignment_id, 1, assignment_id % 5) for assignment_id in range(45)]
    source = write_export(
        tmp_path, answers=hot_key_rows + other_rows, assignments=assignments
    )
    tables = load_tables(spark, source)
    day_parts = DayParts(*ALL_TIME, UTC)
    expected = to_multiset(aggregate_student_measures(tables, day_parts))
    size_bytes = sum(
        file.stat().st_size for file in Path(source, "answers.parquet").iterdir()
    )

    with settings(
        spark,
        NO_BROADCAST | {"spark.sql.files.maxPartitionBytes": str(size_bytes // 3)},
    ):
        result_df = aggregate_student_measures(tables, day_parts)
        plan = get_executed_plan(result_df)

    partitionings = [node.outputPartitioning() for node in nodes(plan, "Exchange")]
    day_partitionings = [p for p in partitionings if "part_ms" in p.toString()]
    assert day_partitionings and all(
        p.numPartitions() >= NUM_TASKS for p in day_partitionings
    )
    assert to_multiset(result_df) == expected != {}


def assert_key_check_is_distributed(spark, lookup_df, build_query):
    """Assert that ``lookup_df`` is broadcast but never coalesced when at the broadcast threshold."""
    files = lookup_df.inputFiles()
    size_bytes = sum(Path(file.removeprefix("file:")).stat().st_size for file in files)
    expected = to_multiset(build_query())

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(size_bytes)}):
        result_df = build_query()
        plan = get_executed_plan(result_df)

    def is_scanned_under(node_name):
        scans = (
            scan
            for node in nodes(plan, node_name)
            for scan in nodes(node, "Scan parquet")
        )
        return any(set(scan.relation().inputFiles()) == set(files) for scan in scans)

    assert is_scanned_under("BroadcastExchange")
    assert not is_scanned_under("Coalesce")
    assert to_multiset(result_df) == expected != {}


def test_teacher_search_homework_key_check_is_distributed(spark, messy):
    tables = load_tables(spark, messy)
    ranges = RequestedRanges(tables.report_requests)

    assert_key_check_is_distributed(
        spark, tables.homeworks, lambda: named_teacher_report(tables, ranges)
    )


def test_teacher_summary_homework_key_check_is_distributed(spark, messy):
    tables = load_tables(spark, messy)

    assert_key_check_is_distributed(
        spark,
        tables.homeworks,
        lambda: aggregate_student_measures(tables, DayParts(*ALL_TIME, UTC)),
    )


def test_refreshed_summary_teacher_key_check_is_distributed(spark, messy, tmp_path):
    tables = load_tables(spark, messy)
    summaries = day_summaries.TeacherSummaries(spark, str(tmp_path))
    summaries.refresh(tables)
    teachers_df = StoredTable(spark, f"{tmp_path}/teacher_summaries_users").read()
    ranges = RequestedRanges(tables.report_requests)

    assert_key_check_is_distributed(
        spark, teachers_df, lambda: summaries.report(ranges)
    )


def test_daily_school_report_assignment_key_check_is_distributed(spark, messy):
    tables = load_tables(spark, messy)
    calendar = Calendar(TERM_START, TERM_END)

    assert_key_check_is_distributed(
        spark, tables.assignments, lambda: school_usage_report(tables, calendar)
    )
