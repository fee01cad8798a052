"""Reports for any date range are computed exactly from the stored daily summaries alone."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chalkline import Calendar, load_tables
from chalkline.operators import reports
from chalkline.operators.bitmaps import (
    build_member_bitmaps,
    merge_bitmap_counts,
    assign_member_numbers,
)
from chalkline.operators.periods import RequestedRanges
from chalkline.plans.day_summaries import (
    SchoolSummaries,
    school_report_from_summaries,
    store_summaries,
    build_report_from_summaries,
)
from chalkline.plans.reports import school_usage_report, teacher_class_report
from tests.support.compare import to_multiset
from tests.support.edge import DAY, WITHIN_LAST_SECOND_MS, NEXT_DAY_START_MS, NOON_MS
from tests.support.stops import stopped_after
from tests.support.tables import write_export
from tests.support.work import get_executed_plan, nodes, count_shuffled_rows

NEXT_DAY = DAY + timedelta(days=1)


def write_submissions_export(folder, submissions, **extra_tables):
    """Write a single-school export from (student ID, upload timestamp) pairs."""
    users = [
        (student_id, 1, 0)
        for student_id in {student_id for student_id, _ in submissions}
    ]
    answers = [(1, student_id, 1, upload_ms) for student_id, upload_ms in submissions]
    return write_export(
        folder, schools=[(1,)], users=users, answers=answers, **extra_tables
    )


def get_submission_counts(spark, target, start, end):
    report_df = build_report_from_summaries(spark, str(target), start, end)
    return report_df.select("submissions", "submitting_students").collect()


def test_counts_distinct_students_and_truncates_last_second_only_on_end_date(
    spark, tmp_path
):
    source = write_submissions_export(
        tmp_path / "export",
        [(7, NOON_MS), (7, NEXT_DAY_START_MS), (8, WITHIN_LAST_SECOND_MS)],
    )
    store_summaries(spark, source, str(tmp_path))

    assert get_submission_counts(spark, tmp_path, DAY, DAY) == [(1, 1)]
    assert get_submission_counts(spark, tmp_path, DAY, NEXT_DAY) == [(3, 2)]
    assert (
        get_submission_counts(spark, tmp_path, NEXT_DAY, DAY)
        == get_submission_counts(spark, tmp_path, None, DAY)
        == []
    )


def test_summaries_merge_when_users_are_added_between_runs(spark, tmp_path):
    first_source = write_submissions_export(
        tmp_path / "first",
        [(7, NOON_MS), (7, NEXT_DAY_START_MS), (9, NEXT_DAY_START_MS)],
    )
    second_source = write_submissions_export(
        tmp_path / "second", [(5, NEXT_DAY_START_MS), (7, NEXT_DAY_START_MS)]
    )
    store_summaries(spark, first_source, str(tmp_path))
    original_files = SchoolSummaries(spark, str(tmp_path)).days.read([DAY]).inputFiles()

    with stopped_after(2):
        store_summaries(spark, second_source, str(tmp_path), NEXT_DAY, NEXT_DAY)
    store_summaries(spark, second_source, str(tmp_path), NEXT_DAY, NEXT_DAY)

    assert get_submission_counts(spark, tmp_path, DAY, NEXT_DAY) == [(3, 2)]
    assert (
        SchoolSummaries(spark, str(tmp_path)).days.read([DAY]).inputFiles()
        == original_files
    )
    with pytest.raises(ValueError, match="cut in UTC"):
        store_summaries(spark, second_source, str(tmp_path), DAY, DAY, "Asia/Shanghai")


def test_local_ranges_and_weeks_match_direct_report_and_prune_partitions(
    spark, messy, tmp_path
):
    tz = "America/New_York"
    start = date(2024, 3, 4)
    end = date(2024, 3, 12)
    store_summaries(spark, messy, str(tmp_path), tz=tz)
    weeks = Calendar.of_weeks(date(2024, 1, 1), end, tz)

    range_df = build_report_from_summaries(spark, str(tmp_path), start, end)
    weekly_df = SchoolSummaries(spark, str(tmp_path)).report(weeks)

    assert to_multiset(range_df) == to_multiset(
        school_usage_report(spark, messy, start, end, tz)
    )
    assert to_multiset(weekly_df) == to_multiset(
        reports.school_usage_report(load_tables(spark, messy), weeks)
    )
    assert all(
        "school_summaries" in file and "=2024-02" not in file
        for file in range_df.inputFiles()
    )


def test_teacher_report_from_incremental_summaries_matches_direct_report(
    spark, edge, tmp_path
):
    for day in (NEXT_DAY, DAY, DAY):
        store_summaries(spark, edge, str(tmp_path), day, day, report="teacher")

    for end in (DAY, NEXT_DAY):
        actual_df = build_report_from_summaries(
            spark, str(tmp_path), DAY, end, "teacher"
        )
        assert to_multiset(actual_df) == to_multiset(
            teacher_class_report(spark, edge, DAY, end)
        )
        assert all("teacher_summaries" in file for file in actual_df.inputFiles())


def test_report_requests_support_extreme_timestamps(spark, tmp_path):
    timestamps = [None, -(2**63), -62_140_000_000_000, -5, 0, NOON_MS * 1000, 2**63 - 1]
    requests = [
        (1, None, -(2**62), 2**62),
        (2, "other", -1, 1),
        (3, "school", NOON_MS, NOON_MS),
    ]
    source = write_submissions_export(
        tmp_path, list(enumerate(timestamps)), report_requests=requests
    )

    actual_df = school_report_from_summaries(spark, source).select(
        "request_id", "submitting_students"
    )

    assert sorted(actual_df.collect()) == [(1, 6), (2, 2), (3, 1)]


def test_bitmaps_are_bucketed_for_large_groups_and_compact_for_small_groups(spark):
    members_df = spark.range(70_020).selectExpr(
        "int(id < 20) AS school", "xxhash64(id) AS user"
    )
    numbered_df = assign_member_numbers(
        members_df, members_df.withColumn("number", F.lit(0)).limit(0)
    )
    member_days_df = numbered_df.withColumn("day", F.explode(F.lit([2, 3])))
    is_active = F.col("number") % F.col("day") == 0

    bitmaps_df = build_member_bitmaps(
        member_days_df, ["day", "school"], {"active": is_active}, []
    )

    sizes_df = bitmaps_df.groupBy("school").agg(F.count("*"), F.max(F.length("active")))
    assert sorted(sizes_df.collect()) == [(0, 6, 4096), (1, 2, 3)]
    counts_df = merge_bitmap_counts(bitmaps_df, ["school"], ["active"], [])
    assert sorted(counts_df.collect()) == [(0, 46_667), (1, 13)]


def test_bitmaps_match_spark_builtin_and_require_no_sort(spark):
    boundary_values = [None, 1, 8, 9, 56, 57, 64, 65, 129, 32_768, 32_769, 70_000]
    single_member_rows = [
        (day, number, None) for day, number in enumerate(boundary_values)
    ]
    multi_member_rows = [
        (-1, number, 2)
        for number in [*boundary_values, *boundary_values, *range(300, 900, 3)]
    ]
    df = spark.createDataFrame(
        single_member_rows + multi_member_rows, "day int, number bigint, amount bigint"
    )
    conditions = {
        "all": F.lit(True),
        "even": F.col("number") % 2 == 0,
        "none": F.lit(False),
    }
    bit_position = F.bitmap_bit_position("number")
    expected_df = df.groupBy("day", F.bitmap_bucket_number("number")).agg(
        *(
            F.bitmap_construct_agg(F.when(is_member, bit_position))
            for is_member in conditions.values()
        ),
        F.sum("amount"),
    )

    actual_df = build_member_bitmaps(df, ["day"], conditions, ["amount"])

    assert {
        (day, bucket): aggregates for day, bucket, *aggregates in actual_df.collect()
    } == {
        (day, bucket): [*(bitmap.rstrip(b"\0") for bitmap in bitmaps), amount]
        for day, bucket, *bitmaps, amount in expected_df.collect()
    }
    assert not list(nodes(get_executed_plan(actual_df), "Sort"))


def test_summaries_are_not_shuffled_once_per_overlapping_range(spark, tmp_path):
    num_days = 60
    timestamps = [NOON_MS + day * 86_400_000 for day in range(num_days)]
    requests = [
        (i, "school", NOON_MS // 1000, timestamps[-1 - i] // 1000) for i in range(20)
    ]
    source = write_submissions_export(
        tmp_path / "export", [(7, ts) for ts in timestamps], report_requests=requests
    )
    store_summaries(spark, source, str(tmp_path))
    ranges = RequestedRanges(load_tables(spark, source).report_requests)

    report_df = SchoolSummaries(spark, str(tmp_path)).report(ranges)

    assert sorted(row.submissions for row in report_df.collect()) == list(
        range(num_days - 19, num_days + 1)
    )
    assert count_shuffled_rows(report_df) < 10 * num_days
