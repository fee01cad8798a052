"""Daily counts per student and per school, updated incrementally from the answers stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import UTC, local_date, within_day_bounds
from chalkline.functions.flags import is_answer_graded, is_answer_uploaded
from chalkline.functions.numbers import max_columns, indicator, sum_columns
from chalkline.operators.activity import get_student_schools
from chalkline.operators.joins import lookup_join
from chalkline.operators.spreading import repartition_by_keys, estimate_partition_count
from chalkline.sources.scratch import materialize, resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import load_tables, stream_table
from chalkline.streaming.runner import run_batches

_STUDENT_GRADINGS_SCHEMA = (
    "stat_day date, student_id bigint, graded_count bigint, checked_ms bigint"
)
_STUDENT_SUBMISSIONS_SCHEMA = (
    "stat_day date, school_id bigint, student_id bigint, submissions bigint"
)
_SCHOOL_SUBMISSIONS_SCHEMA = (
    "stat_day date, school_id bigint, submissions bigint, submitting_students bigint"
)


def stream_student_gradings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    tz: str = UTC,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain daily graded counts per student, using the same rules as the nightly job."""
    path = f"{resolve_output_folder(spark, target)}/live_student_gradings"
    table = StoredTable(
        spark, path, "stat_day", _STUDENT_GRADINGS_SCHEMA, keep_versions
    )

    def upsert(gradings: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        days = table.partitions_of(gradings)
        counts = (
            table.read(days)
            .unionByName(gradings)
            .groupBy("stat_day", "student_id")
            .agg(*sum_columns("graded_count"), *max_columns("checked_ms"))
        )
        table.replace(counts, days, batch_id)

    answers = stream_table(spark, source, "answers", files_per_batch)
    stream = answers.filter(
        is_answer_graded() & within_day_bounds("checked_ms", tz)
    ).select(
        local_date("checked_ms", tz).alias("stat_day"),
        "student_id",
        indicator(F.col("student_id").isNotNull()).alias("graded_count"),
        "checked_ms",
    )
    run_batches(stream, upsert, path, every)
    return table.read()


def stream_school_submissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    tz: str = UTC,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain daily submission counts and exact distinct student counts per school.

    A state table tracks each student's daily submissions. School counts are recomputed from it,
    which makes a replay idempotent if the job fails between the two writes.
    """
    path = f"{resolve_output_folder(spark, target)}/live_school_submissions"
    schools = StoredTable(
        spark, path, "stat_day", _SCHOOL_SUBMISSIONS_SCHEMA, keep_versions
    )
    students = StoredTable(
        spark,
        f"{path}_students",
        "stat_day",
        _STUDENT_SUBMISSIONS_SCHEMA,
        keep_versions,
    )

    def upsert(uploads: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that Spark has size statistics for it.
        uploads = materialize(uploads)
        days = schools.partitions_of(uploads)
        if not students.has_batch(batch_id):
            student_schools = get_student_schools(load_tables(spark, source))
            stored = students.read(days)
            enriched = lookup_join(
                uploads,
                student_schools,
                "student_id",
                tasks=estimate_partition_count(uploads, weight=4),
            )
            combined = stored.unionByName(enriched.withColumn("submissions", F.lit(1)))
            per_student = (
                repartition_by_keys(
                    combined,
                    estimate_partition_count(stored, uploads, weight=4),
                    "stat_day",
                    "student_id",
                )
                .groupBy("stat_day", "school_id", "student_id")
                .agg(*sum_columns("submissions"))
            )
            students.replace(per_student, days, batch_id)
        per_school = (
            students.read(days)
            .groupBy("stat_day", "school_id")
            .agg(*sum_columns("submissions"), F.count("*").alias("submitting_students"))
        )
        schools.replace(per_school, days, batch_id)

    answers = stream_table(spark, source, "answers", files_per_batch)
    stream = answers.filter(
        is_answer_uploaded() & within_day_bounds("uploaded_ms", tz)
    ).select(local_date("uploaded_ms", tz).alias("stat_day"), "student_id")
    run_batches(stream, upsert, path, every)
    return schools.read()
