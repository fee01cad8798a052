"""Keyset pagination: a report is built and sorted once, and each later page takes a few reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from chalkline.defaults import WEEK_END, WEEK_START
from chalkline.functions.dates import UTC
from chalkline.operators.activity import TEACHER_CLASS_KEYS
from chalkline.operators.frames import union_by_name
from chalkline.operators.keyset import StoredOrder
from chalkline.plans.reports import school_usage_report, teacher_class_report
from chalkline.sources.scratch import resolve_output_folder, scratch_scope
from chalkline.sources.tables import Source


def school_report_browse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    province: str | None = None,
    city: str | None = None,
    school: str | None = None,
    sort_by: str | None = "-assigned_seats",
    after: str | None = None,
    pages: int = 3,
) -> DataFrame:
    """Return school report pages, each fetched using the previous page's last ``cursor``.

    The sorted report is written to ``target``. Repeating the search with a cursor as ``after``
    resumes from that position without reading ``source``.
    """
    search = (start, end, tz, province, city, school)
    key = ["school_id"]
    paginator = _get_paginator(
        spark, source, target, school_usage_report, search, sort_by, key, after
    )
    return _followed(paginator, after, pages)


def teacher_report_browse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    teacher: str | None = None,
    sort_by: str | None = "phone",
    after: str | None = None,
    pages: int = 3,
) -> DataFrame:
    """Return teacher report pages, each fetched using the previous page's last ``cursor``.

    The sorted report is written to ``target``. Repeating the search with a cursor as ``after``
    resumes from that position without reading ``source``.
    """
    search = (start, end, tz, teacher)
    key = TEACHER_CLASS_KEYS
    paginator = _get_paginator(
        spark, source, target, teacher_class_report, search, sort_by, key, after
    )
    return _followed(paginator, after, pages)


def _get_paginator(
    spark: SparkSession,
    source: Source,
    target: str | None,
    report: Callable[..., DataFrame],
    search: tuple,
    sort_by: str | None,
    key: Sequence[str],
    after: str | None,
) -> StoredOrder:
    """Return the search's paginator, rebuilding the report unless resuming a stored one."""
    search_hash = sha256(repr((*search, sort_by)).encode()).hexdigest()[:32]
    paginator = StoredOrder(
        spark,
        f"{resolve_output_folder(spark, target)}/sorted_{report.__name__}/{search_hash}",
    )
    if not (after and paginator.exists()):
        with scratch_scope():
            paginator.write(report(spark, source, *search), sort_by, key)
    return paginator


def _followed(order: StoredOrder, after: str | None, pages: int) -> DataFrame:
    page_dfs = [order.page(after)]
    while len(page_dfs) < pages and (
        cursors := page_dfs[-1].select("cursor").collect()
    ):
        page_dfs.append(order.page(cursors[-1].cursor))
    return union_by_name(page_dfs)
