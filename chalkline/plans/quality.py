"""Data quality checks that find invalid source records and measure their impact on the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import SCHOOL_TIMEZONE
from chalkline.functions.dates import is_time_set, local_date
from chalkline.functions.flags import is_answer_graded, is_answer_uploaded
from chalkline.functions.numbers import (
    max_columns,
    indicator,
    null_to_zero,
    sum_columns,
)
from chalkline.operators.activity import TEACHER_CLASS_KEYS, get_class_rosters
from chalkline.operators.frames import (
    create_literal_rows,
    explode_variants,
    union_by_name,
)
from chalkline.operators.joins import lookup_join
from chalkline.sources.schemas import ANSWER_COLUMNS, ANSWER_KEY, SCHEMAS
from chalkline.sources.scratch import resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import Source, load_tables

ACCEPTED, QUARANTINED = 0, 1

# Table -> {foreign key column: referenced table}. The referenced key is that table's first column.
FOREIGN_KEYS = {
    "answers": {"assignment_id": "assignments", "student_id": "users"},
    "assignments": {
        "teacher_id": "users",
        "class_id": "classes",
        "homework_id": "homeworks",
    },
    "class_members": {"user_id": "users", "class_id": "classes"},
    "activations": {"user_id": "users"},
    "users": {"school_id": "schools"},
    "classes": {"school_id": "schools"},
    "schools": {"province_id": "areas", "city_id": "areas"},
}


def answer_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate and store all answers, and return the quarantined rows with their failure reason.

    Accepted and quarantined rows go to ``validated_answers`` in a single write, as partitions
    ``quarantined=0`` and ``quarantined=1``, so together they always match the input exactly.
    """
    tables = load_tables(spark, source)
    assignments_df = tables.assignments.select(
        "assignment_id", "created_ms", F.lit(True).alias("known_assignment")
    )
    students_df = tables.users.select(
        F.col("user_id").alias("student_id"), F.lit(True).alias("known_student")
    )
    with_assignment_df = lookup_join(
        tables.answers, assignments_df, "assignment_id", "left"
    )
    validated_df = (
        lookup_join(
            with_assignment_df,
            students_df,
            "student_id",
            "left",
            spot_in=tables.answers,
        )
        .select(*ANSWER_COLUMNS, _first_failed_rule().alias("reason"))
        .withColumn("quarantined", indicator(F.col("reason").isNotNull()))
    )
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, target)}/validated_answers",
        "quarantined",
    )
    table.replace_all(validated_df, shuffle=False)
    return table.read([QUARANTINED]).drop("quarantined")


def _first_failed_rule() -> Column:
    def is_flag_invalid(flag_col: str) -> Column:
        return F.col(flag_col).isNull() | ~F.col(flag_col).isin(0, 1)

    def is_time_missing(time_col: str) -> Column:
        return F.col(time_col).isNull() | ~is_time_set(time_col)

    uploaded_ms = F.col("uploaded_ms")
    return (
        F.when(
            F.col("assignment_id").isNull() | F.col("student_id").isNull(), "missing_id"
        )
        .when(F.col("known_assignment").isNull(), "unknown_assignment")
        .when(F.col("known_student").isNull(), "unknown_student")
        .when(
            is_flag_invalid("is_uploaded") | is_flag_invalid("is_checked"), "bad_flag"
        )
        .when(
            is_answer_uploaded() & is_time_missing("uploaded_ms")
            | is_answer_graded() & is_time_missing("checked_ms"),
            "missing_time",
        )
        .when(
            is_answer_uploaded() & (uploaded_ms < F.col("created_ms")),
            "upload_before_assignment",
        )
        .when(
            is_answer_uploaded()
            & is_answer_graded()
            & (F.col("checked_ms") < uploaded_ms),
            "check_before_upload",
        )
    )


def source_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and dangling foreign keys, which cause the reports to drop rows.

    Foreign keys are aggregated by value before joining to the referenced keys, to avoid join skew.
    """
    tables = load_tables(spark, source)
    foreign_keys = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    parent_tables = sorted(
        {parent for columns in FOREIGN_KEYS.values() for parent in columns.values()}
    )

    def unpivot_foreign_keys(table: str) -> DataFrame:
        variants = [
            {
                "link_no": foreign_keys.index((table, column)),
                "target_no": parent_tables.index(parent),
                "value": F.col(column),
            }
            for column, parent in FOREIGN_KEYS[table].items()
        ]
        return tables[table].select(explode_variants(*variants))

    parent_keys_df = union_by_name(
        tables[parent].select(
            F.lit(index).alias("target_no"),
            F.col(SCHEMAS[parent].names[0]).alias("value"),
            F.lit(True).alias("found"),
        )
        for index, parent in enumerate(parent_tables)
    )
    is_dangling = F.col("value").isNotNull() & F.col("found").isNull()
    audit_df = (
        union_by_name(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .groupBy("link_no", "target_no", "value")
        .agg(F.count("*").alias("row_count"))
        .join(parent_keys_df, ["target_no", "value"], "left")
        .select(
            "link_no",
            "row_count",
            F.when(F.col("value").isNull(), F.col("row_count")).alias("null_rows"),
            F.when(is_dangling, F.col("row_count")).alias("dangling_rows"),
            indicator(is_dangling).alias("dangling_values"),
        )
    )
    label_rows = [
        {"link_no": index, "link_name": ".".join(fk)}
        for index, fk in enumerate(foreign_keys)
    ]
    return (
        union_by_name([audit_df, create_literal_rows(spark, *label_rows)])
        .groupBy("link_no")
        .agg(
            *max_columns("link_name"),
            *sum_columns("row_count", "null_rows", "dangling_rows", "dangling_values"),
        )
        .drop("link_no")
    )


def latest_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate answers by assignment and student, adding total and distinct row counts per key.

    Keeps the latest upload, breaking ties by latest check, then by higher flags. Nulls rank lowest.
    """
    answers_df = load_tables(spark, source).answers.dropna(subset=ANSWER_KEY)
    latest = F.max(F.struct("uploaded_ms", "checked_ms", "is_checked", "is_uploaded"))
    return (
        answers_df.groupBy(*ANSWER_COLUMNS)
        .count()
        .groupBy(*ANSWER_KEY)
        .agg(
            latest.alias("latest"),
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("distinct_rows"),
        )
        .select("*", "latest.*")
        .select(*ANSWER_COLUMNS, "stored_rows", "distinct_rows")
    )


def repeated_assignments(
    spark: SparkSession, source: Source, tz: str = SCHOOL_TIMEZONE
) -> DataFrame:
    """Find homework that a teacher assigned to the same class more than once in a local day.

    The reports count every duplicate. ``extra_seats`` sums the assigned seats of all but the first.
    """
    group_keys = [*TEACHER_CLASS_KEYS, "homework_id"]
    assignments_df = load_tables(spark, source).assignments.dropna(subset=group_keys)
    sort_key = F.struct("created_ms", "assignment_id")
    seats = F.coalesce("member_total", F.lit(0))
    return (
        assignments_df.filter(is_time_set("created_ms"))
        .groupBy(*group_keys, local_date("created_ms", tz).alias("stat_day"))
        .agg(
            F.min_by("assignment_id", sort_key).alias("first_assignment_id"),
            F.count("*").alias("copies"),
            (F.sum(seats) - F.min_by(seats, sort_key)).alias("extra_seats"),
        )
        .filter(F.col("copies") > 1)
    )


def class_seat_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the seat counts recorded on each class's assignments against its student roster.

    The school report sums the recorded seats, so this shows where that metric is reliable.
    """
    tables = load_tables(spark, source)
    roster_sizes_df = (
        get_class_rosters(tables)
        .groupBy("class_id")
        .agg(F.count("*").alias("students"))
    )
    assignments_df = tables.assignments.select("class_id", "member_total").dropna(
        subset="class_id"
    )
    seat_diff = F.col("member_total") - F.col("students")
    return (
        lookup_join(assignments_df, roster_sizes_df, "class_id", "left")
        .withColumn("students", null_to_zero("students"))
        .groupBy("class_id", "students")
        .agg(
            F.count("*").alias("assignments"),
            F.count_if(seat_diff.isNull()).alias("without_seats"),
            F.count_if(seat_diff != 0).alias("unlike_roster"),
            F.coalesce(F.sum(seat_diff), F.lit(0)).alias("surplus_seats"),
        )
    )
