"""Apply the database's change data capture (CDC) log to answers.

Changes are keyed by assignment and student, and the highest ``change_id`` per key wins: ``delete``
removes all rows for the key, and ``put`` upserts exactly one. The result is therefore unaffected by
out-of-order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import top_k_per_group
from chalkline.sources.schemas import ANSWER_COLUMNS, ANSWER_KEY, DELETED
from chalkline.sources.scratch import materialize

VERSIONED_COLUMNS = [*ANSWER_COLUMNS, "change_id", DELETED]
_BLOCK_BITS = 20


def rejection_reason() -> Column:
    """Return the reason a change cannot be applied, or null if it is valid."""
    missing_id = F.col("assignment_id").isNull() | F.col("student_id").isNull()
    known_kind = F.col("change_kind").isin("put", "delete")
    return (
        F.when(missing_id, "missing_id")
        .when(known_kind, None)
        .otherwise("unknown_kind")
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, deduplicated, with their rejection ``reason``."""
    return (
        changes.withColumn("reason", rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def get_accepted_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, including duplicate deliveries."""
    return changes.filter(rejection_reason().isNull())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each answer key."""
    newest_first = [F.desc("change_id")]
    return top_k_per_group(
        get_accepted_changes(changes), ANSWER_KEY, newest_first, 1
    ).drop("place")


def add_default_version_columns(answers: DataFrame) -> DataFrame:
    """Add default version metadata so unchanged answers have all ``VERSIONED_COLUMNS``."""
    return answers.withColumns(
        {"change_id": F.lit(None).cast("long"), DELETED: F.lit(False)}
    )


def changes_to_versions(latest_changes: DataFrame) -> DataFrame:
    """Convert changes to rows with ``VERSIONED_COLUMNS``, marking deletes as tombstones."""
    return latest_changes.withColumn(DELETED, F.col("change_kind") == "delete").select(
        *VERSIONED_COLUMNS
    )


def filter_newer_changes(latest_changes: DataFrame, versioned: DataFrame) -> DataFrame:
    """Keep changes that are newer than the last change applied to their key, if any."""
    applied = versioned.groupBy(*ANSWER_KEY).agg(F.max("change_id").alias("applied_id"))
    is_newer = F.col("applied_id").isNull() | (F.col("change_id") > F.col("applied_id"))
    return (
        latest_changes.join(applied, ANSWER_KEY, "left")
        .filter(is_newer)
        .drop("applied_id")
    )


def exclude_changed_answers(answers: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return answers with no matching change, including duplicates and rows with null ids."""
    return lookup_join(
        answers, latest_changes.select(*ANSWER_KEY), ANSWER_KEY, "left_anti"
    )


def apply_changes(answers: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the answers, leaving rows with other keys unchanged."""
    latest_changes = materialize(get_latest_changes(changes))
    upserts = latest_changes.filter(F.col("change_kind") == "put")
    return union_by_name(
        [exclude_changed_answers(answers, latest_changes), upserts]
    ).select(*ANSWER_COLUMNS)


def with_validity_end(originals: DataFrame, changes: DataFrame) -> DataFrame:
    """Union original answers and distinct changes, adding ``valid_to_ms`` and ``closed_by``.

    These are the time and kind of the key's next change. Changes are sorted within blocks of ids,
    and blocks by their first change, so no single task sorts all changes of a hot key.
    """
    changes = changes.withColumns(
        {
            "block": F.shiftright("change_id", _BLOCK_BITS),
            "step": F.struct("change_id", "changed_ms", "change_kind"),
        }
    )
    block_keys = [*ANSWER_KEY, "block"]
    key_window = Window.partitionBy(*ANSWER_KEY).orderBy("block")
    block_starts = changes.groupBy(*block_keys).agg(F.min("step").alias("step"))
    next_block_starts = block_starts.select(
        *block_keys, F.lead("step").over(key_window).alias("after_block")
    )
    next_in_block = F.lead("step").over(
        Window.partitionBy(*block_keys).orderBy("change_id")
    )
    next_change = F.coalesce(next_in_block, "after_block")
    changes_with_next = changes.join(next_block_starts, block_keys).withColumn(
        "next", next_change
    )

    first_changes = block_starts.groupBy(*ANSWER_KEY).agg(F.min("step").alias("next"))
    return (
        union_by_name(
            [
                lookup_join(originals, first_changes, ANSWER_KEY, "left"),
                changes_with_next,
            ]
        )
        .withColumn("valid_to_ms", F.col("next.changed_ms"))
        .withColumn("closed_by", F.col("next.change_kind"))
        .drop("block", "step", "after_block", "next")
    )
