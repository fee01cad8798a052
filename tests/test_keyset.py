"""Tests that keyset pagination reads a stored report without gaps, duplicates or re-sorting."""

import pytest

from chalkline.operators import keyset
from chalkline.operators.keyset import StoredOrder
from chalkline.operators.paging import sort_report
from chalkline.plans.browsing import teacher_report_browse
from tests.support.work import get_executed_plan, nodes, rows_scanned

KEY_COLUMNS = ["teacher", "id"]


@pytest.fixture
def order(spark, tmp_path):
    return StoredOrder(spark, str(tmp_path))


@pytest.fixture
def report(spark):
    """Return a report with ties and nulls in all columns but `id`, including the first key column."""
    return spark.range(41).selectExpr(
        "nullif(id % 3, 0) AS teacher",
        "nullif(id % 4, 1) / 3 AS share",
        """get(array('', '"é\\\\', '岚', '🙂', '～'), int(id % 6)) AS phone""",
        "id",
    )


@pytest.mark.parametrize("sort_by", [None, "share", "-share", "-phone,-teacher"])
def test_cursors_paginate_forward_and_backward(order, report, monkeypatch, sort_by):
    monkeypatch.setattr(keyset, "_GROUP_ROWS", 4)
    monkeypatch.setattr(keyset, "_SECTION_ROWS", 16)
    order.write(report, sort_by, KEY_COLUMNS)

    rows = order.page(size=10).collect()
    while page := order.page(after=rows[-1].cursor, size=10).collect():
        rows += page

    assert [row[2:-1] for row in rows] == sort_report(
        report, sort_by, KEY_COLUMNS
    ).collect()
    assert [row[:2] for row in rows] == [(row_no, 41) for row_no in range(1, 42)]
    assert order.page(before=rows[32].cursor, size=10).collect() == rows[22:32]
    assert order.page(before=rows[3].cursor, size=10).collect() == rows[:3]
    assert order.page(before=rows[0].cursor).collect() == []


def test_cursor_stays_valid_after_overwrite_removes_its_row(order, spark):
    order.write(spark.range(10, 30), "-id", ["id"])
    cursor = order.page(size=5).collect()[-1].cursor

    order.write(spark.range(10, 40).filter("id != 25"), "-id", ["id"])

    assert [row.id for row in order.page(cursor, size=3).collect()] == [24, 23, 22]


def test_deep_page_scans_few_rows_without_full_sort_or_shuffle(order, spark):
    report = spark.range(200_000).selectExpr("id", "nullif(id % 7, 0) AS seats")
    order.write(report, "-seats", ["id"])
    cursor = b'{"-seats": null, "id": 7000}'.hex()

    page = order.page(cursor)

    assert [row.id for row in page.collect()] == list(range(7007, 7007 + 7 * 50, 7))
    assert rows_scanned(page) <= 2 * 4096
    assert not [
        *nodes(get_executed_plan(page), "Sort"),
        *nodes(get_executed_plan(page), "Exchange"),
    ]


def test_rejects_mismatched_and_malformed_cursors(order, report):
    order.write(report, "share", KEY_COLUMNS)
    cursor = order.page().first().cursor
    order.write(report, "-share", KEY_COLUMNS)

    for invalid_cursor, message in (
        (cursor, "is for the order"),
        ("zz", "no cursor"),
        ("35", "no cursor"),
    ):
        with pytest.raises(ValueError, match=message):
            order.page(invalid_cursor)


def test_resuming_from_cursor_does_not_read_source(spark, sample, tmp_path):
    rows = teacher_report_browse(spark, sample, str(tmp_path), pages=2).collect()

    second_page = teacher_report_browse(
        spark, "nowhere", str(tmp_path), after=rows[49].cursor, pages=1
    )

    assert second_page.collect() == rows[50:] != []
