"""Submitted, graded and pending counts per teacher and class, maintained from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.flags import (
    is_answer_graded,
    is_answer_ungraded,
    is_answer_uploaded,
)
from chalkline.functions.numbers import indicator, sum_columns
from chalkline.operators.activity import TEACHER_CLASS_KEYS, get_assignment_owners
from chalkline.operators.changes import get_latest_changes
from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import top_k_per_group
from chalkline.sources.ranged import RangePartitionedTable
from chalkline.sources.schemas import ANSWER_KEY
from chalkline.sources.scratch import materialize, resolve_output_folder
from chalkline.sources.tables import Tables, load_tables, stream_table
from chalkline.streaming.runner import run_batches

_COUNTS = ["answers", "uploaded", "graded", "waiting"]
_VERSION_COLUMNS = [*ANSWER_KEY, "change_id", *_COUNTS]
_PROGRESS_SCHEMA = (
    "teacher_id bigint, class_id bigint, answers bigint, uploaded bigint, graded bigint,"
    " waiting bigint"
)
_VERSIONS_SCHEMA = (
    "assignment_id bigint, student_id bigint, change_id bigint, answers int, uploaded int,"
    " graded int, waiting int"
)


def stream_class_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain answer counts per teacher and class, accounting for deleted answers.

    The first run bootstraps from the answers snapshot. A state table records each answer's change
    id and contribution to the counts, so newer changes can retract that contribution and stale ones
    are ignored. It is append-only and range-partitioned by assignment id. The counts are
    range-partitioned by class id, and each batch rewrites only the affected partitions.
    """
    path = f"{resolve_output_folder(spark, target)}/live_class_progress"
    progress = RangePartitionedTable(
        spark, path, "class_id", _PROGRESS_SCHEMA, keep_versions
    )
    versions = RangePartitionedTable(
        spark, f"{path}_versions", "assignment_id", _VERSIONS_SCHEMA, keep_versions
    )
    _bootstrap_state_tables(load_tables(spark, source), progress, versions)

    def upsert(changes: DataFrame, batch_id: int) -> None:
        if versions.has_batch(batch_id):
            return
        incoming = get_latest_changes(changes).select(
            *ANSWER_KEY,
            "change_id",
            *_count_contributions(F.col("change_kind") == "put"),
        )
        incoming = materialize(
            _with_assignment_owner(incoming, load_tables(spark, source))
        )
        versions.make_room(incoming)
        progress.make_room(incoming)
        updates = _filter_newer_versions(
            incoming, versions.read(versions.ranges_of(incoming))
        )
        # Commit the counts first, so a replay between the two writes still reads the old versions.
        if not progress.has_batch(batch_id):
            deltas = updates.select(
                *TEACHER_CLASS_KEYS,
                *((F.col(name) - F.col(f"old_{name}")).alias(name) for name in _COUNTS),
            )
            ranges = progress.ranges_of(deltas)
            counts = _sum_by_teacher_class(progress.read(ranges).unionByName(deltas))
            progress.replace(counts, ranges, batch_id)
        versions.append(updates.select(*_VERSION_COLUMNS), batch_id)
        versions.compact()

    run_batches(
        stream_table(spark, source, "answer_changes", files_per_batch),
        upsert,
        path,
        every,
    )
    return progress.read().drop("answers")


def _bootstrap_state_tables(
    tables: Tables, progress: RangePartitionedTable, versions: RangePartitionedTable
) -> None:
    """Initialize the versions and progress tables if they do not exist.

    Counts are derived from the versions, so the tables stay consistent even after a failure.
    """
    if not versions.exists():
        versions.size_ranges(union_by_name([tables.assignments, tables.answers]))
        null_change_id = F.lit(None).cast("long").alias("change_id")
        snapshot = tables.answers.select(
            *ANSWER_KEY, null_change_id, *_count_contributions(F.lit(True))
        )
        versions.replace_all(
            _with_assignment_owner(snapshot, tables).select(*_VERSION_COLUMNS)
        )
    if not progress.exists():
        progress.size_ranges(tables.assignments)
        per_assignment = (
            versions.read().groupBy("assignment_id").agg(*sum_columns(*_COUNTS))
        )
        with_owners = per_assignment.join(
            get_assignment_owners(tables), "assignment_id"
        )
        progress.replace_all(_sum_by_teacher_class(with_owners))


def _count_contributions(is_present: Column) -> list[Column]:
    """Return 0/1 indicator columns for an answer's contribution to each count."""
    conditions = [
        F.lit(True),
        is_answer_uploaded(),
        is_answer_graded(),
        is_answer_uploaded() & is_answer_ungraded(),
    ]
    return [
        indicator(is_present & cond).alias(name)
        for name, cond in zip(_COUNTS, conditions)
    ]


def _with_assignment_owner(rows: DataFrame, tables: Tables) -> DataFrame:
    return lookup_join(rows, get_assignment_owners(tables), "assignment_id")


def _filter_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming versions newer than any stored, with previous values in ``old_`` columns."""
    history = (
        lookup_join(stored, incoming.select(*ANSWER_KEY), ANSWER_KEY, "left_semi")
        .groupBy(*ANSWER_KEY, F.col("change_id").alias("old_change_id"))
        .agg(*(F.sum(name).alias(f"old_{name}") for name in _COUNTS))
    )
    current = top_k_per_group(
        history, ANSWER_KEY, [F.desc_nulls_last("old_change_id")], 1
    )
    return materialize(
        incoming.join(current, ANSWER_KEY, "left")
        .filter(
            F.col("old_change_id").isNull()
            | (F.col("change_id") > F.col("old_change_id"))
        )
        .fillna(0, [f"old_{name}" for name in _COUNTS])
    )


def _sum_by_teacher_class(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*TEACHER_CLASS_KEYS)
        .agg(*sum_columns(*_COUNTS))
        .filter(F.col("answers") > 0)
    )
