"""Tests for invariants that must hold for any input, using generated data."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline import Tables, load_tables
from chalkline.defaults import SCHOOL_TIMEZONE
from chalkline.functions.dates import HOUR_MS
from chalkline.operators.requests import serve_teacher_requests
from chalkline.plans import estimates, grading, reports, reports_sql, schools, students
from chalkline.sources.schemas import SCHEMAS
from chalkline.streaming import daily_counts
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.messy import generate_messy_tables
from tests.support.tables import ms, write_export

# Small value domains produce join matches, duplicates and times on the default week's boundaries.
_ids = st.sampled_from([1, 2, 3, 4, None])
_flags = st.sampled_from([1, 1, 1, 0, None])
_times = st.sampled_from(
    [
        ms("2024-01-15"),
        ms("2024-01-21T23:59:59"),
        ms("2024-01-21T23:59:59.001"),
        0,
        None,
    ]
)
_texts = st.sampled_from(["a", "", None])


def _keyed_rows(*column_strategies):
    rows = st.lists(st.tuples(*column_strategies), min_size=3, max_size=3)
    return rows.map(lambda values: [(key, *row) for key, row in enumerate(values, 1)])


small_datasets = st.fixed_dictionaries(
    {
        "schools": _keyed_rows(_texts, _ids, _ids),
        "classes": _keyed_rows(_ids, _ids),
        "homeworks": _keyed_rows(_flags),
        "users": _keyed_rows(
            _ids, st.sampled_from([0, 1, 3]), _flags, _times, _texts, _texts, _texts
        ),
        "assignments": _keyed_rows(_ids, _ids, _ids, _ids, _times),
        "activations": st.lists(st.tuples(_ids, _times), max_size=4),
        "answers": st.lists(
            st.tuples(_ids, _ids, _flags, _times, _flags, _times), min_size=6
        ),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(tables=small_datasets)
def test_reports_match_reference_sql_on_generated_data(spark, tmp_path_factory, tables):
    source = write_export(tmp_path_factory.mktemp("generated"), tables)

    school_report = reports.school_usage_report(spark, source)
    teacher_report = reports.teacher_class_report(spark, source)

    assert_matches_sql(school_report, source, reports_sql.SCHOOL_USAGE_REPORT_SQL)
    assert_matches_sql(teacher_report, source, reports_sql.TEACHER_CLASS_REPORT_SQL)


def test_keys_are_unique_and_subset_counts_do_not_exceed_totals(spark, messy):
    by_school = reports.school_usage_report(spark, messy).collect()
    by_class = reports.teacher_class_report(spark, messy).collect()

    assert len({row.school_id for row in by_school}) == len(by_school)
    assert len({(row.teacher_id, row.class_id) for row in by_class}) == len(by_class)
    assert all(row.graded_students <= row.gradings for row in by_school + by_class)
    assert all(row.submitting_students <= row.submissions for row in by_school)
    assert all(row.assigning_teachers <= row.active_teachers for row in by_school)
    assert all(row.platform_assignments <= row.assignments for row in by_class)


@pytest.mark.parametrize(
    "report", [reports.school_usage_report, reports.teacher_class_report]
)
def test_report_is_independent_of_input_partitioning(spark, messy, report):
    tables = load_tables(spark, messy)
    repartitioned = Tables(lambda name: tables[name].repartition(5))
    assert to_multiset(report(spark, repartitioned)) == to_multiset(
        report(spark, tables)
    )


def test_daily_rollup_matches_single_day_report(spark, messy):
    first_day = date(2024, 1, 15)
    last_day = date(2024, 1, 16)
    tz = "Asia/Kathmandu"

    rollup_df = reports.school_usage_daily(
        spark, messy, first=first_day, last=last_day, tz=tz
    )

    for day in (first_day, last_day):
        day_df = reports.school_usage_report(spark, messy, day, day, tz)
        assert to_multiset(
            rollup_df.filter(rollup_df.stat_day == day).drop("stat_day")
        ) == to_multiset(day_df)


def test_served_request_matches_report_page_across_dst_transition(spark, messy):
    start = ms("2024-01-15T03:00") // 1000
    end = ms("2024-03-11") // 1000
    tz = "America/New_York"
    request_row = (1, "teacher", start, end, None, None, None, "vel", "-gradings", 1)
    requests_df = spark.createDataFrame([request_row], SCHEMAS["report_requests"])

    served_df = serve_teacher_requests(load_tables(spark, messy), requests_df, tz)

    page_df = reports.teacher_report_page(
        spark, messy, start, end, tz, "vel", "-gradings", pages=1
    )
    assert (
        to_multiset(served_df.drop("request_id"))
        == to_multiset(page_df.drop("page_no"))
        != {}
    )


@pytest.fixture(scope="module")
def eight_hours_earlier(tmp_path_factory) -> str:
    """Export the messy dataset, shifted so local times in UTC+8 match the original UTC times."""

    def shift_timestamp(column: str, value):
        should_shift = (
            column.endswith("_ms") and value is not None and value > 8 * HOUR_MS
        )
        return value - 8 * HOUR_MS if should_shift else value

    tables = {
        name: [tuple(map(shift_timestamp, SCHEMAS[name].names, row)) for row in rows]
        for name, rows in generate_messy_tables(seed=1).items()
    }
    return write_export(tmp_path_factory.mktemp("earlier"), tables)


@pytest.mark.parametrize(
    "job",
    [
        reports.teacher_class_weekly,
        schools.school_week_comparison,
        schools.school_active_students_rolling,
        schools.school_adoption_curve,
        schools.school_activity_anomalies,
        students.student_retention_cohorts,
        grading.grading_backlog,
        grading.school_backlog_daily,
        estimates.approx_monthly_active_students,
        daily_counts.stream_student_gradings,
        daily_counts.stream_school_submissions,
    ],
)
def test_results_depend_only_on_local_time(spark, messy, eight_hours_earlier, job):
    utc_df = job(spark, messy)
    local_df = job(spark, eight_hours_earlier, tz=SCHOOL_TIMEZONE)
    epoch_cols = [name for name in utc_df.columns if name.endswith("_ms")]

    assert (
        to_multiset(local_df.drop(*epoch_cols))
        == to_multiset(utc_df.drop(*epoch_cols))
        != {}
    )
