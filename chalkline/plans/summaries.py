"""Summaries of the school and teacher reports: area rollups, top schools and reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import WEEK_END, WEEK_START
from chalkline.functions.dates import UTC
from chalkline.functions.numbers import sum_columns
from chalkline.operators.frames import (
    create_literal_rows,
    combine_totals_by_key,
    union_by_name,
)
from chalkline.operators.periods import day_window
from chalkline.operators.ranking import top_k_per_group
from chalkline.operators.reports import school_usage_report, teacher_class_report
from chalkline.operators.subtotals import expand_grouping_sets
from chalkline.sources.scratch import eager_checkpoint
from chalkline.sources.tables import Source, load_tables

_AREA_LEVELS = {
    "county": ["province_id", "city_id", "county_id"],
    "city": ["province_id", "city_id"],
    "province": ["province_id"],
    "all": [],
}


def area_usage_totals(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Roll up the school report to county, city, province and grand totals, with area names.

    Each user belongs to one school, so distinct user counts are additive across schools.
    """
    tables = load_tables(spark, source)
    measures = [
        "registrations",
        "active_teachers",
        "active_students",
        "submissions",
        "gradings",
    ]
    area_cols = ["area_level", *_AREA_LEVELS["county"]]
    report = school_usage_report(tables, day_window(start, end, tz)).join(
        tables.schools.select("school_id", "county_id"), "school_id"
    )
    area_id_exprs = [
        F.when(F.col("area_level") == level, F.col(keys[-1]))
        for level, keys in _AREA_LEVELS.items()
        if keys
    ]
    return (
        union_by_name(
            [
                expand_grouping_sets(report, "area_level", _AREA_LEVELS),
                create_literal_rows(spark, {"area_level": "all"}),
            ]
        )
        .groupBy(*area_cols)
        .agg(F.count("school_id").alias("schools"), *sum_columns(*measures))
        .withColumn("area_id", F.coalesce(*area_id_exprs))
        .join(tables.areas, "area_id", "left")
        .select(*area_cols, "area_name", "schools", *measures)
    )


def top_schools_by_province(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
    top: int = 10,
) -> DataFrame:
    """Return each province's top schools by active students, with their share of its total."""
    tables = load_tables(spark, source)
    active_schools = eager_checkpoint(
        school_usage_report(tables, day_window(start, end, tz))
        .filter(F.col("active_students") > 0)
        .select("province_id", "school_id", "active_students", "submissions")
    )
    province_totals = active_schools.groupBy(
        F.col("province_id").alias("province")
    ).agg(F.sum("active_students").alias("province_students"))
    order_by = [F.desc("active_students"), F.desc("submissions"), F.asc("school_id")]
    return (
        top_k_per_group(active_schools, ["province_id"], order_by, top)
        .join(province_totals, F.col("province_id").eqNullSafe(F.col("province")))
        .join(tables.schools.select("school_id", "school_name"), "school_id")
        .select(
            "province_id",
            "place",
            "school_id",
            "school_name",
            "active_students",
            "submissions",
            (F.col("active_students") / F.col("province_students")).alias(
                "province_share"
            ),
        )
    )


def school_report_reconciliation(
    spark: SparkSession,
    source: Source,
    start: date | None = WEEK_START,
    end: date | None = WEEK_END,
    tz: str = UTC,
) -> DataFrame:
    """Compare each school's submission and grading counts between the two reports.

    The school report groups by the student's school and the teacher report by the class's school.
    Only the teacher report counts gradings of answers that were not uploaded.
    """
    tables = load_tables(spark, source)
    window = day_window(start, end, tz)
    reports = {
        "school": school_usage_report(tables, window),
        "class": teacher_class_report(tables, window),
    }
    return combine_totals_by_key(
        reports, "school_id", ["submissions", "gradings"]
    ).select(
        "school_id",
        "school_submissions",
        "class_submissions",
        (F.col("school_submissions") - F.col("class_submissions")).alias(
            "submission_gap"
        ),
        "school_gradings",
        "class_gradings",
        (F.col("school_gradings") - F.col("class_gradings")).alias("grading_gap"),
    )
