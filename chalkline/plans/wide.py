"""A denormalized table of answers joined to their dimensions, for downstream analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.checks import unique
from chalkline.operators.frames import create_literal_rows
from chalkline.operators.joins import lookup_join
from chalkline.sources.schemas import ANSWER_COLUMNS
from chalkline.sources.scratch import resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import Source, Tables, load_tables

WIDE_COLUMNS = [
    *ANSWER_COLUMNS,
    *(
        "teacher_id",
        "class_id",
        "homework_id",
        "assigned_ms",
        "platform_id",
        "subject_id",
    ),
    *("grade_id", "student_school_id", "teacher_school_id", "class_school_id"),
    *("province_id", "city_id", "county_id"),
]


def answer_wide_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return answers enriched with assignment, homework, teacher, class and school data.

    The joins never drop or duplicate rows, and unmatched lookups yield nulls. A duplicate lookup
    key fails the job with an error that identifies it. Any failed or interrupted run leaves the
    table unchanged. A rerun overwrites the table.
    """
    table = _wide_table(spark, resolve_output_folder(spark, target))
    counts = {"rows": F.count("*"), **{name: F.count(name) for name in WIDE_COLUMNS}}
    table.replace_all(_denormalize_answers(load_tables(spark, source)), observe=counts)
    return table.read()


def answer_wide_coverage(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the wide table's null count per column, from metrics observed at write time.

    An existing table in ``target`` is not scanned. A spike in nulls indicates broken foreign keys.
    """
    folder = resolve_output_folder(spark, target)
    if not _wide_table(spark, folder).exists():
        answer_wide_table(spark, source, folder)
    metrics = _wide_table(spark, folder).properties
    row_count = F.lit(metrics["rows"]).cast("long")
    column_stats = [
        {
            "column_name": name,
            "row_count": row_count,
            "null_count": row_count - metrics[name],
        }
        for name in WIDE_COLUMNS
    ]
    return create_literal_rows(spark, *column_stats)


def _wide_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/answers_wide")


def _denormalize_answers(tables: Tables) -> DataFrame:
    """Join answers to their dimensions, enriching assignments first so answers join only twice."""

    def enrich(
        df: DataFrame, key_df: DataFrame, key: str, table: str, **aliases: str
    ) -> DataFrame:
        """Left join columns of ``table`` on ``key``, which ``df`` inherits from ``key_df``."""
        lookup = (
            tables[table]
            .select(tables[table].columns[0], *aliases.values())
            .toDF(key, *aliases)
        )
        return lookup_join(df, unique(table, lookup), key, "left", spot_in=key_df)

    answers = tables.answers.select(*ANSWER_COLUMNS)
    assignments = tables.assignments
    classes = tables.classes.withColumnRenamed("school_id", "class_school_id")
    area_cols = {name: name for name in ("province_id", "city_id", "county_id")}
    class_dim = enrich(
        unique("classes", classes), classes, "class_school_id", "schools", **area_cols
    )

    teacher_cols = {"subject_id": "subject_id", "teacher_school_id": "school_id"}
    assignment_dim = unique("assignments", assignments).withColumnRenamed(
        "created_ms", "assigned_ms"
    )
    assignment_dim = enrich(
        assignment_dim,
        assignments,
        "homework_id",
        "homeworks",
        platform_id="platform_id",
    )
    assignment_dim = enrich(
        assignment_dim, assignments, "teacher_id", "users", **teacher_cols
    )
    assignment_dim = lookup_join(
        assignment_dim, class_dim, "class_id", "left", spot_in=assignments
    )

    wide = enrich(
        answers, answers, "student_id", "users", student_school_id="school_id"
    )
    return lookup_join(
        wide, assignment_dim, "assignment_id", "left", spot_in=answers
    ).select(*WIDE_COLUMNS)
