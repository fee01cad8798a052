"""Approximate metrics from bounded-size sketches that can be merged across tasks, areas and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import (
    UTC,
    is_time_set,
    local_date,
    local_midnight_ms,
    month_start,
)
from chalkline.functions.flags import (
    is_graded_after_upload,
    is_answer_uploaded,
    grading_delay_ms,
)
from chalkline.functions.numbers import sum_columns
from chalkline.operators.activity import get_student_schools
from chalkline.operators.joins import lookup_join
from chalkline.operators.periods import RequestedRanges
from chalkline.operators.subtotals import expand_grouping_sets
from chalkline.sources.scratch import resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import Source, Tables, load_tables

# A HyperLogLog sketch of 2**14 registers takes 16 KiB at most and has a standard error of 0.8%.
_SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

_AREA_LEVELS = {
    "city": ["province_id", "city_id"],
    "province": ["province_id"],
    "all": [],
}


def approx_monthly_active_students(
    spark: SparkSession, source: Source, tz: str = UTC
) -> DataFrame:
    """Estimate monthly active students for each city, each province and the whole platform.

    Only city-level sketches are built from answers; higher levels are rolled up from them.
    """
    tables = load_tables(spark, source)
    city_keys = _AREA_LEVELS["city"]
    uploads = tables.answers.filter(
        is_answer_uploaded() & is_time_set("uploaded_ms")
    ).select("student_id", month_start(local_date("uploaded_ms", tz)))
    sketches = _build_hll_sketches(uploads, tables, "month_start", city_keys)
    return (
        expand_grouping_sets(sketches, "area_level", _AREA_LEVELS)
        .groupBy("month_start", "area_level", *city_keys)
        .agg(*_sketch_merge_aggregates())
    )


def approx_range_reach(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store sketches of active students per UTC day and province; serve requests from them."""
    tables = load_tables(spark, source)
    uploads = tables.answers.filter(
        is_answer_uploaded() & F.col("uploaded_ms").isNotNull()
    ).select("student_id", local_date("uploaded_ms").alias("stat_day"))
    sketch_table = StoredTable(
        spark, f"{resolve_output_folder(spark, target)}/daily_reach"
    )
    sketch_table.replace_all(
        _build_hll_sketches(uploads, tables, "stat_day", ["province_id"])
    )
    return estimate_reach_from_sketches(sketch_table.read(), tables.report_requests)


def estimate_reach_from_sketches(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return submissions and estimated distinct students per province for each request's dates."""
    ranges = RequestedRanges(requests)
    daily_sketches = sketches.withColumn("day_ms", local_midnight_ms(F.col("stat_day")))
    range_sketches = ranges.tag(daily_sketches, "day_ms")
    reach = range_sketches.groupBy(*ranges.keys, "province_id").agg(
        *_sketch_merge_aggregates()
    )
    return lookup_join(ranges.forms, reach, ranges.keys).select(
        "request_id", "province_id", "submissions", "active_students"
    )


def approx_grading_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 grading delay for each grade level."""
    tables = load_tables(spark, source)
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    delays = tables.answers.filter(is_graded_after_upload()).select(
        "assignment_id", grading_delay_ms().alias("wait_ms")
    )
    grade_levels = lookup_join(
        tables.assignments.select("assignment_id", "class_id"),
        tables.classes,
        "class_id",
    ).select("assignment_id", "grade_id")
    estimates = F.percentile_approx(
        "wait_ms", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup_join(delays, grade_levels, "assignment_id", "left")
        .groupBy("grade_id")
        .agg(
            F.count("*").alias("gradings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _build_hll_sketches(
    uploads: DataFrame, tables: Tables, period_col: str, area_keys: list[str]
) -> DataFrame:
    schools = tables.schools.select("school_id", *area_keys)
    student_areas = lookup_join(get_student_schools(tables), schools, "school_id").drop(
        "school_id"
    )
    return (
        lookup_join(uploads, student_areas, "student_id")
        .groupBy(period_col, *area_keys)
        .agg(
            F.count("*").alias("submissions"),
            F.hll_sketch_agg("student_id", _SKETCH_PRECISION).alias("students"),
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    approx_student_count = F.hll_sketch_estimate(F.hll_union_agg("students"))
    return [*sum_columns("submissions"), approx_student_count.alias("active_students")]
