"""Tests for sorting, pagination and serving report requests."""

import pytest

from chalkline import StoredTable
from chalkline.operators import paging
from chalkline.operators.paging import paginate_report, sort_report
from chalkline.plans.reports import school_report_requests
from tests.support import edge
from tests.support.tables import write_export

ROWS = [(key, None if key % 7 == 0 else key * 37 % 11) for key in range(123)]


@pytest.fixture
def report(spark):
    return spark.createDataFrame(ROWS, "key long, score long")


@pytest.fixture(params=["top-k", "full sort"])
def either_method(request, monkeypatch):
    if request.param == "full sort":
        monkeypatch.setattr(paging, "TOP_K_ROWS", 0)


def by_score(row):
    return -1 if row[1] is None else row[1]


@pytest.mark.parametrize(
    ("sort_by", "expected"),
    [
        (None, ROWS),
        ("score", sorted(ROWS, key=by_score)),
        ("-score", sorted(ROWS, key=by_score, reverse=True)),
        ("score,-key", sorted(reversed(ROWS), key=by_score)),
    ],
)
def test_sorts_nulls_lowest_and_breaks_ties_by_key(report, sort_by, expected):
    assert sort_report(report, sort_by, ["key"]).collect() == expected


def test_concatenated_pages_equal_sorted_report(report, either_method):
    pages = [
        paginate_report(report, "-score", ["key"], page_no).collect()
        for page_no in (1, 2, 3, 4)
    ]

    assert [len(page) for page in pages] == [50, 50, 23, 0]
    assert sum(pages, []) == [
        (position // 50 + 1, position + 1, 123, *row)
        for position, row in enumerate(sorted(ROWS, key=by_score, reverse=True))
    ]


def test_deep_pagination_across_many_blocks(spark, many_tasks):
    large_report = spark.range(60_000).selectExpr("id AS key", "id % 3 AS score")

    page = paginate_report(large_report, "-score", ["key"], page=801).collect()

    assert page == [
        (801, 40_001 + offset, 60_000, 3 * offset, 0) for offset in range(50)
    ]


@pytest.mark.parametrize("sort_by", ["Score", "--score", "-", "score,"])
def test_rejects_unknown_sort_column(report, sort_by):
    with pytest.raises(ValueError, match="cannot sort by"):
        paginate_report(report, sort_by, ["key"])


def test_rejects_page_number_below_one(report):
    with pytest.raises(ValueError, match="at least 1"):
        paginate_report(report, None, ["key"], page=0)


def test_invalid_request_is_recorded_without_failing_other_requests(spark, tmp_path):
    base_request = {
        "report_kind": "school",
        "start_s": edge.NOON_MS // 1000,
        "end_s": edge.DAY_START_MS // 1000,
    }
    requests = [
        {"request_id": 1, **base_request, "sort_by": "assigned_seats"},
        {"request_id": 2, **base_request, "sort_by": "phone"},
        {"request_id": 3, **base_request, "end_s": None},
        {"request_id": 4, **base_request, "page_no": 2},
    ]
    source = write_export(tmp_path / "export", edge.TABLES, report_requests=requests)

    result = school_report_requests(spark, source, str(tmp_path))

    pages = result.select("request_id", "row_no", "total_rows", "school_id")
    assert sorted(pages.collect()) == [
        (1, 1, 4, 6),
        (1, 2, 4, 2),
        (1, 3, 4, 3),
        (1, 4, 4, 1),
    ]
    rejected = StoredTable(spark, f"{tmp_path}/rejected_school_requests").read()
    assert rejected.collect() == [(2, "school", "phone")]
