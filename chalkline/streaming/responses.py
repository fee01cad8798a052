"""Submissions in each assignment's first 24 hours, from the assignments and answers streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import DAY_MS, is_time_set
from chalkline.functions.flags import is_answer_uploaded
from chalkline.functions.numbers import max_columns, sum_columns
from chalkline.operators.activity import TEACHER_CLASS_KEYS
from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.sources.ranged import RangePartitionedTable
from chalkline.sources.scratch import materialize, resolve_output_folder
from chalkline.sources.tables import read_arrived_files, stream_table
from chalkline.streaming.runner import run_batches

_RESPONSES_SCHEMA = (
    "assignment_id bigint, teacher_id bigint, class_id bigint, early_submissions bigint,"
    " first_upload_ms bigint, unanswered boolean, created_ms bigint"
)
_UNMATCHED_SCHEMA = "assignment_id bigint, uploaded_ms bigint"


def stream_first_day_response(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Count each assignment's submissions in its first 24 hours, and flag those without any.

    An answer can arrive before its assignment, so unmatched uploads are buffered in a state table.
    They are evicted when the assignment arrives, whether or not they fall in the 24-hour window.
    Both tables are range-partitioned by assignment id. An upload outside the window of a known
    assignment rewrites no partitions.
    """
    path = f"{resolve_output_folder(spark, target)}/live_first_day_response"
    responses = RangePartitionedTable(
        spark, path, "assignment_id", _RESPONSES_SCHEMA, keep_versions
    )
    unmatched = RangePartitionedTable(
        spark, f"{path}_unmatched", "assignment_id", _UNMATCHED_SCHEMA, keep_versions
    )
    snapshots = [
        read_arrived_files(spark, source, name) for name in ("assignments", "answers")
    ]
    responses.size_ranges(snapshots[0])
    unmatched.size_ranges(union_by_name(snapshots))

    def upsert(events: DataFrame, batch_id: int) -> None:
        if unmatched.has_batch(batch_id):
            return
        responses.make_room(events)
        unmatched.make_room(events)
        is_upload = F.col("uploaded_ms").isNotNull()
        new_assignments = events.filter(~is_upload).drop("uploaded_ms")
        retry_ranges = unmatched.ranges_of(new_assignments)
        uploads = union_by_name(
            [unmatched.read(retry_ranges), events.filter(is_upload)]
        )
        known_assignments = union_by_name(
            [responses.read(responses.ranges_of(events)), new_assignments]
        )
        enriched = materialize(
            lookup_join(
                uploads.select("assignment_id", "uploaded_ms"),
                known_assignments.select("assignment_id", "created_ms"),
                "assignment_id",
                "left",
            )
        )
        # Commit responses first, so a replay between the two writes still reads buffered uploads.
        if not responses.has_batch(batch_id):
            delay = F.col("uploaded_ms") - F.col("created_ms")
            early_uploads = enriched.filter(
                is_time_set("created_ms") & delay.between(0, DAY_MS)
            )
            ranges = responses.ranges_of(
                union_by_name([new_assignments, early_uploads])
            )
            counts = _add_early_uploads(
                union_by_name([responses.read(ranges), new_assignments]), early_uploads
            )
            responses.replace(counts, ranges, batch_id)
        pending = enriched.filter(F.col("created_ms").isNull()).drop("created_ms")
        append_ranges = set(unmatched.ranges_of(pending)) - set(retry_ranges)
        unmatched.replace(
            pending.unionByName(unmatched.read(append_ranges)),
            [*retry_ranges, *append_ranges],
            batch_id,
        )

    assignments = stream_table(spark, source, "assignments", files_per_batch)
    answers = stream_table(spark, source, "answers", files_per_batch)
    # Store a missing creation time as 0, so the assignment's uploads are not buffered indefinitely.
    created_ms = F.greatest("created_ms", F.lit(0)).alias("created_ms")
    submitted = answers.filter(
        is_answer_uploaded() & is_time_set("uploaded_ms")
    ).dropna(subset="assignment_id")
    stream = union_by_name(
        [
            assignments.select("assignment_id", *TEACHER_CLASS_KEYS, created_ms),
            submitted.select("assignment_id", "uploaded_ms"),
        ]
    )
    run_batches(stream, upsert, path, every)
    return responses.read().filter(is_time_set("created_ms")).drop("created_ms")


def _add_early_uploads(responses: DataFrame, early_uploads: DataFrame) -> DataFrame:
    """Merge uploads from the first 24 hours into the per-assignment response aggregates."""
    increments = early_uploads.select(
        "assignment_id",
        F.lit(1).alias("early_submissions"),
        F.col("uploaded_ms").alias("first_upload_ms"),
    )
    return (
        union_by_name([responses, increments])
        .groupBy("assignment_id")
        .agg(
            *max_columns(*TEACHER_CLASS_KEYS, "created_ms"),
            *sum_columns("early_submissions"),
            F.min("first_upload_ms").alias("first_upload_ms"),
        )
        .withColumn("unanswered", F.col("early_submissions") == 0)
    )
