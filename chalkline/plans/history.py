"""Answer version history, with point-in-time queries for answers and reports.

The history is append-only. It stores the initial answers snapshot and the deduplicated accepted
changes, partitioned by commit day. Validity intervals are computed on read, so late-arriving
changes require no rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import PLATFORM_TIMEZONE, THIRD_NIGHTLY_RUN_MS
from chalkline.functions.dates import DAY_MS, local_epoch_day
from chalkline.operators.changes import (
    get_accepted_changes,
    get_latest_changes,
    with_validity_end,
    exclude_changed_answers,
)
from chalkline.operators.frames import union_by_name
from chalkline.operators.periods import previous_day_window
from chalkline.operators.reports import school_usage_report
from chalkline.sources.schemas import ANSWER_COLUMNS, SCHEMAS
from chalkline.sources.scratch import materialize, resolve_output_folder
from chalkline.sources.stored import StoredTable
from chalkline.sources.tables import Source, Tables, load_tables

_PARTITION_COLUMN = "commit_day"


def answer_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the history and return every version of each answer with its validity interval.

    Snapshot rows have null ``change_id`` and ``valid_from_ms``, and each ``put`` adds a version.
    The next change to the same key closes a version, setting ``valid_to_ms`` to its timestamp and
    ``closed_by`` to its kind. The open versions equal the merged answers.

    The first run stores the snapshot. Later runs append only new changes, including
    late-arriving ones.
    """
    history = AnswerHistory(spark, resolve_output_folder(spark, target))
    history.extend(load_tables(spark, source))
    return history.versions()


def answers_as_of(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    at_ms: int = THIRD_NIGHTLY_RUN_MS,
) -> DataFrame:
    """Return the answers as of ``at_ms`` (exclusive) from the history stored in ``target``.

    The result matches what a nightly run saw at that time. Rows from a ``put`` carry its
    ``change_id`` and ``valid_from_ms``. If the history exists, it is not modified and ``source``
    is not read; use ``answer_history`` to update it.
    """
    history = AnswerHistory(spark, resolve_output_folder(spark, target))
    if not history.exists():
        history.extend(load_tables(spark, source))
    return history.as_of(at_ms)


def school_report_as_of(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    at_ms: int = THIRD_NIGHTLY_RUN_MS,
    tz: str = PLATFORM_TIMEZONE,
) -> DataFrame:
    """Use the history to reproduce the school report published by the nightly run at ``at_ms``."""
    tables = load_tables(spark, source)
    tables_as_of = tables.with_answers(answers_as_of(spark, tables, target, at_ms))
    return school_usage_report(tables_as_of, previous_day_window(at_ms, tz))


class AnswerHistory:
    """The initial answers snapshot and all accepted changes, stored as two tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema_ddl = f"{SCHEMAS['answer_changes'].toDDL()}, {_PARTITION_COLUMN} bigint"
        self.originals = StoredTable(spark, f"{folder}/answer_history_originals")
        self.changes = StoredTable(
            spark, f"{folder}/answer_history_changes", _PARTITION_COLUMN, schema_ddl
        )

    def exists(self) -> bool:
        return self.originals.exists()

    def extend(self, tables: Tables) -> None:
        """Append new changes from the change log, reading only the affected day partitions."""
        change_log = get_accepted_changes(tables.answer_changes).withColumn(
            _PARTITION_COLUMN, local_epoch_day("changed_ms")
        )
        if self.changes.exists():
            existing_ids = self.changes.read(
                self.changes.partitions_of(change_log)
            ).select("change_id")
            self.changes.append(
                change_log.distinct().join(existing_ids, "change_id", "left_anti")
            )
            self.changes.compact()
        else:
            self.changes.append(change_log.distinct())
        # Write the snapshot last, so exists() is only true once the first change log is stored.
        if not self.exists():
            self.originals.replace_all(tables.answers.select(*ANSWER_COLUMNS))

    def versions(self) -> DataFrame:
        rows_with_validity = with_validity_end(
            self.originals.read(), self.changes.read()
        )
        return _to_history_versions(rows_with_validity, "valid_to_ms", "closed_by")

    def as_of(self, at_ms: int) -> DataFrame:
        days = [day for day in self.changes.partitions() if day <= at_ms // DAY_MS]
        prior_changes = self.changes.read(days).filter(F.col("changed_ms") < at_ms)
        latest_changes = materialize(get_latest_changes(prior_changes))
        return _to_history_versions(
            union_by_name(
                [
                    exclude_changed_answers(self.originals.read(), latest_changes),
                    latest_changes,
                ]
            )
        )


def _to_history_versions(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select snapshot rows and puts as versions. Deletes only close a version, so are dropped."""
    valid_from_ms = F.col("changed_ms").alias("valid_from_ms")
    versions = rows.filter(~F.col("change_kind").eqNullSafe("delete"))
    return versions.select(*ANSWER_COLUMNS, "change_id", valid_from_ms, *extra_cols)
