"""Tests for incremental summary refresh after late changes, and for filtered summary queries."""

from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline import load_tables
from chalkline.functions.dates import DAY_MS
from chalkline.operators.day_checksums import (
    BoundedDayParts,
    coalesce_spans,
    compute_day_checksums,
)
from chalkline.plans.day_summaries import (
    SchoolSummaries,
    refresh_summaries,
    build_report_from_summaries,
)
from chalkline.plans.reports import school_usage_report, teacher_class_report
from tests.support.compare import to_multiset
from tests.support.edge import DAY, WITHIN_LAST_SECOND_MS, NEXT_DAY_START_MS, NOON_MS
from tests.support.stops import stopped_after
from tests.support.tables import write_export
from tests.support.work import rows_scanned, count_shuffled_rows

NEXT_DAY = DAY + timedelta(1)
LATER_DAY = DAY + timedelta(9)
LATER = NOON_MS + 9 * DAY_MS


def test_refresh_recomputes_only_changed_days_and_recovers_from_failure(
    spark, tmp_path
):
    def make_tables(name, *uploads):
        answers = [
            (1, student_id, 1, uploaded_ms) for student_id, uploaded_ms in uploads
        ]
        dimensions = {"schools": [(1,)], "users": [(7, 1, 0), (8, 1, 0)]}
        return load_tables(
            spark, write_export(tmp_path / name, dimensions, answers=answers)
        )

    def get_submission_counts(start, end):
        report = build_report_from_summaries(spark, str(tmp_path), start, end)
        return report.select("submissions", "submitting_students").collect()

    old_tables = make_tables("before", (7, NOON_MS), (7, NEXT_DAY_START_MS), (8, LATER))
    new_tables = make_tables(
        "after", (7, NOON_MS), (7, NEXT_DAY_START_MS), (8, NOON_MS), (8, 2**62)
    )
    summaries = SchoolSummaries(spark, str(tmp_path))
    summaries.refresh(old_tables)
    untouched_files = summaries.days.read([NEXT_DAY]).inputFiles()

    # The first three commits are the schools, the areas and the user numbering.
    with stopped_after(3):
        summaries.refresh(new_tables)
    assert set(summaries.refresh(new_tables)) == {DAY, LATER_DAY, None}

    assert summaries.days.read([NEXT_DAY]).inputFiles() == untouched_files
    assert get_submission_counts(DAY, LATER_DAY) == [(3, 2)]
    assert get_submission_counts(NEXT_DAY, LATER_DAY) == [(1, 1)]
    reopened = SchoolSummaries(spark, str(tmp_path))
    assert reopened.refresh(new_tables) == [] and reopened.days.version == 2
    with pytest.raises(ValueError, match="cut in UTC"):
        reopened.refresh(new_tables, "Asia/Shanghai")

    reopened.write(old_tables, DAY, DAY)
    assert reopened.refresh(new_tables) == [DAY]


def test_checksum_detects_duplicates_nulls_and_last_second_but_ignores_time_of_day(
    spark,
):
    def get_checksums(*rows, tz="UTC"):
        values = ", ".join(f"({ms}L, bigint({a}), bigint({b}))" for ms, a, b in rows)
        stats_by_day = compute_day_checksums([spark.sql(f"VALUES {values}")], tz)
        return {day: stats.checksum for day, stats in stats_by_day.items()}

    row = NOON_MS, 5, "NULL"
    variants = (
        [row],
        [row] * 3,
        [(NOON_MS, "NULL", 5)],
        [(WITHIN_LAST_SECOND_MS, 5, "NULL")],
    )

    assert len({get_checksums(*rows)[DAY] for rows in variants}) == len(variants)
    assert get_checksums((NOON_MS + 1000, 5, "NULL")) == get_checksums(row)
    assert list(get_checksums((WITHIN_LAST_SECOND_MS, 5, 5), tz="Asia/Shanghai")) == [
        NEXT_DAY
    ]


@given(st.lists(st.tuples(st.integers(0, 200), st.integers(0, 9))), st.integers(1, 5))
def test_coalesced_spans_cover_input_and_exclude_widest_gaps(
    starts_and_lengths, max_spans
):
    def expand_spans(spans):
        return {time for start, end in spans for time in range(start, end + 1)}

    spans = [(start, start + length) for start, length in starts_and_lengths]
    input_times = sorted(expand_spans(spans))
    gaps = sorted(
        (curr - prev - 1 for prev, curr in zip(input_times, input_times[1:])),
        reverse=True,
    )

    coalesced = coalesce_spans(spans, max_spans)

    assert len(coalesced) <= max_spans and expand_spans(coalesced) >= set(input_times)
    assert len(expand_spans(coalesced)) == len(input_times) + sum(gaps[max_spans - 1 :])


def test_scan_skips_days_between_changed_days(spark, tmp_path):
    events_df = spark.range(0, 100 * DAY_MS, DAY_MS // 1000, 1).toDF("ms")
    events_df.write.option("parquet.block.row.count.limit", 1000).parquet(
        f"{tmp_path}/events"
    )
    spans = [(day * DAY_MS, (day + 1) * DAY_MS - 1) for day in (3, 50, 97)]

    tagged_df = BoundedDayParts.around(spans, "UTC").tag(
        spark.read.parquet(f"{tmp_path}/events"), "ms"
    )

    assert rows_scanned(tagged_df) == tagged_df.count() == 3000


@pytest.mark.parametrize(
    ("report", "plain", "names"),
    [
        ("school", school_usage_report, {"province": "north", "school": " school"}),
        ("teacher", teacher_class_report, {"teacher": " VEL "}),
    ],
)
def test_search_aggregates_only_matching_summaries(
    spark, sample, no_broadcast, tmp_path, report, plain, names
):
    date_range = date(2024, 1, 8), date(2024, 2, 4)
    refresh_summaries(spark, sample, str(tmp_path), "Asia/Shanghai", report)

    filtered_df = build_report_from_summaries(
        spark, str(tmp_path), *date_range, report, **names
    )

    assert (
        to_multiset(filtered_df)
        == to_multiset(plain(spark, sample, *date_range, "Asia/Shanghai", **names))
        != {}
    )
    unfiltered_df = build_report_from_summaries(
        spark, str(tmp_path), *date_range, report
    )
    assert count_shuffled_rows(filtered_df) < count_shuffled_rows(unfiltered_df) / 2
