"""A merge-on-read replica of the answers table on the cluster.

Nightly changes affect both old and new assignments, so no partitioning scheme would avoid a full
rewrite. Most answers are therefore stored in a base table, and a merge only appends the latest
change per (assignment, student) key. Readers apply these pending changes on top of the base. Once
enough accumulate, they are compacted into it.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import local_epoch_day
from chalkline.operators.changes import (
    VERSIONED_COLUMNS,
    changes_to_versions,
    get_latest_changes,
    filter_newer_changes,
    add_default_version_columns,
)
from chalkline.operators.clustering import cluster_by_z_order
from chalkline.sources.schemas import ANSWER_COLUMNS, ANSWER_KEY, DELETED, SCHEMAS
from chalkline.sources.sizes import input_bytes
from chalkline.sources.stored import GROUP_ROWS, StoredTable

_BASE_VERSION_COLUMN = "base_version"
# Compact once pending changes exceed this fraction of the base's size in bytes. This amortizes
# the cost of rewriting the base over the changes that triggered it.
_FOLDED_SHARE, _LEAST_FOLDED_BYTES = 0.25, 2**22
_BYTES_PER_ANSWER = 10
_LEAST_ROW_GROUPS = 256
_GROUP_ROWS = range(2**9, 2**20 + 1)


class MergeOnReadAnswerTable:
    """The ``answers`` table in ``folder``, stored as a ``base`` table plus pending changes.

    Pending changes are tagged with the base version they apply to. Committing a new base, through
    a compaction or a reload, therefore invalidates them atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{SCHEMAS['answers'].toDDL()}, change_id bigint, {DELETED} boolean, {_BASE_VERSION_COLUMN} int"
        # Opening the tables in this order gives a consistent snapshot during concurrent writes.
        self._changes = StoredTable(
            spark, f"{folder}/answers/_pending", _BASE_VERSION_COLUMN, schema
        )
        self.base = StoredTable(spark, f"{folder}/answers")

    def exists(self) -> bool:
        return self.base.exists()

    def read(self) -> DataFrame:
        """Return the current answers. Filters are pushed down to the base table scan."""
        return self._resolved().filter(~F.col(DELETED)).select(*ANSWER_COLUMNS)

    def pending(self) -> DataFrame:
        """Return the changes since the base was written, at most one per key from each merge."""
        return self._changes.read([self.base.version]).drop(_BASE_VERSION_COLUMN)

    def rebuild(self, answers: DataFrame) -> None:
        """Replace the base with ``answers``, Z-ordered by upload and check time."""
        target_group_rows = input_bytes(answers) // (
            _BYTES_PER_ANSWER * _LEAST_ROW_GROUPS
        )
        layout = {
            GROUP_ROWS: min(max(target_group_rows, _GROUP_ROWS[0]), _GROUP_ROWS[-1])
        }
        self.base.rebuild(
            cluster_by_z_order(answers, "uploaded_ms", "checked_ms"), properties=layout
        )

    def merge(self, change_log: DataFrame) -> None:
        """Append the latest change for each key if it is newer than the stored version.

        A checksum is stored for each day of the change log. When the log grows, only days with new
        changes, including late-arriving ones, are reprocessed.
        """
        day = local_epoch_day("changed_ms")
        has_pending = self._has_pending()
        checksum = F.sum(F.xxhash64("change_id").cast("decimal(19)")).cast("string")
        aggregates = checksum, F.min("change_id"), F.min("changed_ms")
        daily_stats = change_log.groupBy(day.cast("string")).agg(*aggregates)
        merged_checksums = self._changes.properties if has_pending else {}
        if not (
            changed_days := [
                row
                for row in daily_stats.collect()
                if merged_checksums.get(row[0]) != row[1]
            ]
        ):
            return

        day_keys, checksums, min_ids, min_times = zip(*changed_days)
        in_changed_days = (F.col("changed_ms") >= min(min_times)) & day.isin(
            *map(int, day_keys)
        )
        latest = get_latest_changes(change_log.filter(in_changed_days))
        # If the log arrives in order, Parquet statistics let this filter skip all stored rows.
        existing = (
            self._settled()
            .union(self.pending())
            .filter(F.col("change_id") >= min(min_ids))
        )
        new_versions = changes_to_versions(
            filter_newer_changes(latest, existing)
        ).withColumn(_BASE_VERSION_COLUMN, F.lit(self.base.version))
        # Update a copy so that days are only marked as merged once their rows are committed.
        changes = copy(self._changes)
        changes.properties = merged_checksums | dict(zip(day_keys, checksums))
        (changes.append if has_pending else changes.replace_all)(
            new_versions, shuffle=False
        )
        self._changes = changes

    def compact(self) -> None:
        """Compact pending changes into a new clustered base, keeping change IDs and tombstones.

        This is a no-op if the base is already clustered and has no pending changes.
        """
        if self._has_pending() or GROUP_ROWS not in self.base.properties:
            self.rebuild(self._resolved())

    def compact_if_due(self) -> None:
        """Compact pending changes into the base if large enough, else compact their small files."""
        pending_bytes = input_bytes(self.pending())
        if (
            pending_bytes > _LEAST_FOLDED_BYTES
            and pending_bytes > _FOLDED_SHARE * input_bytes(self.base.read())
        ):
            self.compact()
        elif self._has_pending():
            self._changes.compact()

    def superseded_folders(self) -> list[str]:
        """List obsolete base and change directories for a retention policy to clean up."""
        return self.base.superseded_folders() + self._changes.superseded_folders()

    def _has_pending(self) -> bool:
        return self.base.version in self._changes.partitions()

    def _settled(self) -> DataFrame:
        df = self.base.read()
        return (
            df if DELETED in df.columns else add_default_version_columns(df)
        ).select(*VERSIONED_COLUMNS)

    def _resolved(self) -> DataFrame:
        if not self._has_pending():
            return self._settled()
        pending = self.pending()
        pending_keys = pending.select(*ANSWER_KEY, "change_id").toDF(
            "assignment", "student", "newer"
        )
        is_superseded = (
            (F.col("assignment_id") == F.col("assignment"))
            & (F.col("student_id") == F.col("student"))
            & (F.col("change_id").isNull() | (F.col("change_id") < F.col("newer")))
        )
        # Unlike a ranking window, an anti join allows predicate pushdown to both scans. Spark
        # broadcasts a small key set and splits skewed partitions for a large one; detecting hot
        # keys up front would require a full scan of the base.
        return (
            self._settled()
            .union(pending)
            .join(pending_keys, is_superseded, "left_anti")
        )
