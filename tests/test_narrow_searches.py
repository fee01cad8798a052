"""Tests that filtered reports prune unrelated rows before the shuffle without changing the metrics."""

import pytest
from pyspark.sql import functions as F

from chalkline import load_tables
from chalkline.defaults import TERM_END, TERM_START
from chalkline.operators import key_filters
from chalkline.operators.key_filters import KeyFilter
from chalkline.plans.reports import school_usage_report, teacher_class_report
from chalkline.plans.searches import school_people_drilldown
from tests.support.compare import to_multiset
from tests.support.edge import DAY, NOON_MS, TABLES
from tests.support.tables import write_export
from tests.support.work import count_shuffled_rows

TERM_DATE_RANGE = {"start": TERM_START, "end": TERM_END}
NO_FILTERS = {"province": None, "city": "", "school": "0"}


@pytest.fixture
def bloom_filters_only(monkeypatch):
    monkeypatch.setattr(key_filters, "_MOST_LISTED", 0)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, kind):
    keys = spark.range(-30_000, 30_000, 3).select(F.nullif("id", F.lit(0)).cast(kind))
    df = spark.range(-30_000, 30_000).selectExpr("int(nullif(id, 0)) AS key")

    filtered = df.filter(KeyFilter(keys).passes("key"))

    assert filtered.filter("key % 3 = 0").count() == 19_999
    assert 0 < filtered.count() - 19_999 < 0.01 * 40_000


@pytest.mark.parametrize(("count", "passing"), [(0, 0), (100, 100), (1000, 5000)])
def test_key_filter_handles_empty_small_and_oversized_key_sets(
    spark, monkeypatch, count, passing
):
    monkeypatch.setattr(key_filters, "_MOST_WORDS", 16)
    assert (
        spark.range(5000).filter(KeyFilter(spark.range(count)).passes("id")).count()
        == passing
    )


def test_school_search_shuffle_is_proportional_to_school_size(
    spark, sample, no_broadcast, bloom_filters_only
):
    tables = load_tables(spark, sample)
    full_report = school_usage_report(spark, tables, **TERM_DATE_RANGE)
    school_sizes = (
        tables.users.groupBy("school_id").count().join(full_report, "school_id")
    )
    target = (
        school_sizes.filter("assigning_teachers > 0 AND count > 30")
        .orderBy("count")
        .first()
    )
    name_expr = F.when(F.col("school_id") == target.school_id, "The One").otherwise(
        "another"
    )
    renamed_tables = tables.narrowed(
        schools=lambda schools: schools.withColumn("school_name", name_expr)
    )

    result = school_usage_report(
        spark, renamed_tables, **TERM_DATE_RANGE, school="the one"
    )

    assert to_multiset(result) == to_multiset(
        full_report.filter(F.col("school_id") == target.school_id)
    )
    assert count_shuffled_rows(result) < min(
        12 * target["count"], count_shuffled_rows(full_report) / 20
    )


def test_teacher_search_shuffles_few_unrelated_rows(
    spark, sample, no_broadcast, bloom_filters_only
):
    tables = load_tables(spark, sample)
    full_report = teacher_class_report(spark, tables, **TERM_DATE_RANGE)
    grading_totals = (
        full_report.filter("phone != ''")
        .groupBy("teacher_id")
        .agg(F.sum("gradings").alias("gradings"))
    )
    target_id = (
        grading_totals.orderBy("gradings", "teacher_id")
        .collect()[grading_totals.count() // 2]
        .teacher_id
    )
    name_expr = F.when(F.col("user_id") == target_id, "The One")
    renamed_tables = tables.narrowed(
        users=lambda users: users.withColumn("full_name", name_expr)
    )

    result = teacher_class_report(
        spark, renamed_tables, **TERM_DATE_RANGE, teacher="the one"
    )

    assert to_multiset(result) == to_multiset(
        full_report.filter(F.col("teacher_id") == target_id)
    )
    assert count_shuffled_rows(result) < count_shuffled_rows(full_report) / 10


def test_drilldown_returns_per_user_metrics_for_single_day(spark, edge):
    people = school_people_drilldown(
        spark, edge, DAY, DAY, province="north", city="", school=None
    )

    assert sorted(people.collect()) == [
        (1, 101, 1, False, True, False, True, 3, 51, 0, 0),
        (1, 201, 0, True, True, False, False, 0, 0, 2, 3),
        (1, 301, 3, False, False, True, False, 0, 0, 0, 0),
        (3, 103, 1, True, False, False, True, 1, 40, 0, 0),
    ]


def test_shared_phone_still_matches_student_outside_school_filter(
    spark, edge, no_broadcast
):
    people = school_people_drilldown(
        spark, edge, DAY, DAY, **{**NO_FILTERS, "school": "beta"}
    )

    parent = people.filter("user_id = 301").select(
        "school_id", "registered", "activated_parent"
    )
    assert parent.collect() == [(2, True, False)]


def test_parent_in_same_school_as_child_is_not_duplicated(spark, tmp_path):
    users = [(1, 1, 0, 1, 0, "p1"), (2, 1, 3, 1, NOON_MS, None, "p1")]
    source = write_export(tmp_path, schools=TABLES["schools"], users=users)

    people = school_people_drilldown(spark, source, DAY, DAY, **NO_FILTERS)

    assert people.collect() == [(1, 2, 3, True, False, True, False, 0, 0, 0, 0)]


def test_drilldown_totals_match_school_report(spark, messy):
    measures = {
        "activated_teachers": "count_if(activated AND role = 1)",
        "activated_students": "count_if(activated AND role = 0)",
        "registrations": "count_if(registered)",
        "activated_parents": "count_if(activated_parent)",
        "assigning_teachers": "count_if(assignments > 0)",
        "submissions": "sum(submissions)",
        "submitting_students": "count_if(submissions > 0)",
        "gradings": "sum(gradings)",
        "graded_students": "count_if(gradings > 0)",
        "active_teachers": "count_if(active_teacher)",
        "assigned_seats": "coalesce(sum(assigned_seats), 0)",
    }
    people = school_people_drilldown(spark, messy, **NO_FILTERS)
    report = school_usage_report(spark, messy).fillna(0)

    school_totals = people.groupBy("school_id").agg(*map(F.expr, measures.values()))
    assert to_multiset(school_totals) == to_multiset(
        report.select("school_id", *measures)
    )


def test_drilldown_is_empty_when_no_school_matches(spark, edge, no_broadcast):
    assert (
        school_people_drilldown(spark, edge, DAY, DAY, school="nowhere").collect() == []
    )
