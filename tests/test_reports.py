"""Tests for report business rules, using hand-computed results for one day of a small dataset."""

import pytest

from chalkline import day_window, load_tables
from chalkline.operators import class_metrics, school_metrics
from chalkline.operators.reports import SCHOOL_REPORT_COLUMNS, TEACHER_REPORT_COLUMNS
from chalkline.plans.reports import (
    school_report_deep_page,
    school_report_local_time,
    school_usage_report,
    teacher_class_report,
)
from tests.support.compare import to_multiset, collect_sorted_column
from tests.support.edge import BEFORE_DAY_START_MS, DAY, NOON_MS

WINDOW = day_window(DAY, DAY)


def test_school_report(spark, edge):
    report = school_usage_report(spark, edge, DAY, DAY)

    assert report.columns == SCHOOL_REPORT_COLUMNS
    assert sorted(map(tuple, report.collect()), key=lambda row: row[2]) == [
        # Two students share a phone; the parent is attributed to the school of the lower ID.
        (1, 11, 1, 1, 1, 1, 1, 1, 51, 2, 1, 3, 1, 1, 2, 1, 54.0),
        # Seats count as actions when a check timestamp exists, even without the graded flag.
        (2, 21, 2, 0, 0, 1, 0, 1, 15, 2, 2, 0, 0, 2, 2, 2, 15.0),
        # Seats do not count as actions when there is no check timestamp.
        (1, 11, 3, 0, 0, 1, 0, 1, 40, 0, 0, 0, 0, 0, 0, 1, 0.0),
        # The sum is null when the homework has no recorded seat count.
        (2, 21, 6, 0, 0, 0, 0, 1, None, 0, 0, 0, 0, 0, 0, 1, 0.0),
    ]


@pytest.mark.parametrize(
    ("names", "schools"),
    [
        ({"province": "north"}, [1, 3]),
        ({"city": "%"}, [2, 6]),
        ({"city": "_"}, []),
        ({"school": "中学"}, [6]),
        ({"school": " alpha"}, []),
        ({"province": "", "school": "0"}, [1, 2, 3, 6]),
        ({"province": "North", "school": "Beta"}, []),
    ],
)
def test_school_name_filters(spark, edge, names, schools):
    assert (
        collect_sorted_column(
            school_usage_report(spark, edge, DAY, DAY, **names), "school_id"
        )
        == schools
    )


def test_teacher_report(spark, edge):
    report = teacher_class_report(spark, edge, DAY, DAY)

    assert report.columns == TEACHER_REPORT_COLUMNS
    assert to_multiset(report) == dict.fromkeys(
        [
            (1, 11, 1, 101, "b101", 7, 10, 5, 1, 2, 2, 1, 1),
            # Attributed to the class's school; a grading without an upload still counts.
            (2, 21, 2, 101, "b101", 8, 20, 5, 1, 1, 1, 1, 0),
            (2, 21, 2, 102, None, 8, 20, 6, 0, 1, 0, 0, 0),
            (1, 11, 3, 103, "b103", 9, 30, 5, 1, 0, 0, 0, 0),
            (2, 21, 2, 104, "b104", 8, 20, 6, 1, 0, 0, 0, 0),
            (2, 21, 2, 105, "b105", 8, 20, 7, 1, 0, 0, 0, 0),
            # Rows with an unmatched or null teacher ID are retained.
            (1, 11, 1, 999, "", 7, 10, None, 1, 0, 0, 0, 1),
            (1, 11, 1, None, "", 7, 10, None, 1, 0, 0, 0, 0),
        ],
        1,
    )


@pytest.mark.parametrize(
    ("text", "teachers"),
    [
        ("\t li\0\n", [101, 101, 103]),
        ("  ", [101, 101, 102, 103, 104, 105]),
        (" 0 ", []),
    ],
)
def test_teacher_name_filter(spark, edge, text, teachers):
    report = teacher_class_report(spark, edge, DAY, DAY, teacher=text)
    assert collect_sorted_column(report, "teacher_id") == teachers


@pytest.mark.parametrize("report", [school_usage_report, teacher_class_report])
@pytest.mark.parametrize(
    "dates", [(None, DAY), (DAY, None), (DAY, DAY.replace(day=14))]
)
def test_missing_or_reversed_dates_return_empty_report(spark, edge, report, dates):
    result_df = report(spark, edge, *dates)

    assert result_df.collect() == []
    assert result_df.dtypes == report(spark, edge, DAY, DAY).dtypes


def test_timezone_determines_day_boundaries(spark, edge):
    report = school_usage_report(spark, edge, DAY, DAY, tz="Asia/Shanghai")
    registrations = {row.school_id: row.registrations for row in report.collect()}
    assert registrations == {1: 1, 2: 4, 3: 1, 4: 1, 6: 1}


def test_school_report_in_local_time(spark, edge):
    # The local day runs from 16:00 UTC on the previous day to 15:59:59 UTC.
    report = school_report_local_time(
        spark, edge, BEFORE_DAY_START_MS // 1000, NOON_MS // 1000
    )

    assert sorted(map(tuple, report.collect()), key=lambda row: row[2]) == [
        (1, 11, 1, 1, 1, 1, 1, 1, 31, 3, 1, 2, 1, 1, 3, 1, 33.0),
        (2, 21, 2, 0, 0, 4, 0, 2, 50, 2, 2, 0, 0, 2, 2, 2, 50.0),
        (1, 11, 3, 0, 0, 1, 0, 1, 48, 0, 0, 0, 0, 0, 0, 1, 0.0),
        (2, 21, 4, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0),
        (2, 21, 6, 0, 0, 1, 0, 1, None, 0, 0, 0, 0, 0, 0, 1, 0.0),
    ]
    assert school_report_local_time(spark, edge, 0, NOON_MS // 1000).collect() == []


@pytest.mark.parametrize(
    ("sort_by", "order"),
    [
        ("-assigned_seats", [(1, 51), (3, 40), (2, 15), (6, None)]),
        ("assigned_seats", [(6, None), (2, 15), (3, 40), (1, 51)]),
    ],
)
def test_pagination_with_nulls_in_sort_column(spark, edge, sort_by, order):
    def collect_page(page):
        page_df = school_report_deep_page(
            spark, edge, DAY, DAY, sort_by=sort_by, page=page
        )
        return [
            (*row[:3], row.school_id, row.assigned_seats) for row in page_df.collect()
        ]

    assert (
        collect_page(None)
        == collect_page(1)
        == [(1, pos, 4, *row) for pos, row in enumerate(order, 1)]
    )
    assert collect_page(900) == []


def test_teacher_class_with_only_gradings_is_not_active(spark, edge):
    tables = load_tables(spark, edge)
    predicate = "teacher_id = 102 AND class_id = 50"

    assert class_metrics.class_gradings(tables, WINDOW).filter(predicate).count() == 1
    assert (
        class_metrics.active_teacher_classes(tables, WINDOW).filter(predicate).count()
        == 0
    )


@pytest.mark.parametrize(
    "metric",
    [
        school_metrics.school_assignments,
        school_metrics.school_submissions,
        school_metrics.school_gradings,
        school_metrics.school_parent_activations,
        school_metrics.school_registrations,
        school_metrics.school_role_activations,
    ],
)
def test_metrics_can_be_filtered_by_school(spark, edge, metric):
    tables = load_tables(spark, edge)
    expected = metric(tables, WINDOW).filter("school_id = 1").collect()
    duplicate_schools_df = tables.classes.filter("school_id = 1")

    assert len(expected) == 1
    assert metric(tables, WINDOW, [1, 404]).collect() == expected
    assert metric(tables, WINDOW, duplicate_schools_df).collect() == expected
    assert metric(tables, WINDOW, []).collect() == []
