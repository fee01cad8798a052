"""The platform's source tables as lazily loaded DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.answer_copy import MergeOnReadAnswerTable
from chalkline.sources.bucketed import BucketedTable
from chalkline.sources.database import Database
from chalkline.sources.day_store import AnswerDayStore
from chalkline.sources.schemas import SCHEMAS, SourceError, find_schema_problems


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The {name} table.")


class Tables:
    """Input tables for every job. Each is loaded on first access, so unused ones need not exist."""

    answers = _table("answers")
    assignments = _table("assignments")
    homeworks = _table("homeworks")
    users = _table("users")
    activations = _table("activations")
    class_members = _table("class_members")
    classes = _table("classes")
    schools = _table("schools")
    areas = _table("areas")
    answer_changes = _table("answer_changes")
    report_requests = _table("report_requests")

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_days: Callable[[str, int, int], DataFrame] | None = None,
    ) -> None:
        self._open = cache(open_table)
        self._open_days = open_days

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Tables:
        """Wrap DataFrames that the caller has already loaded from any format."""
        return cls(lambda name: conform_to_schema(name, frames[name]))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Tables:
        """Load tables registered under ``namespace`` in the session's catalog."""
        return cls(
            lambda name: conform_to_schema(name, spark.table(f"{namespace}.{name}"))
        )

    @classmethod
    def from_database(
        cls, spark: SparkSession, database: Database, connections: int = 8
    ) -> Tables:
        """Read live tables, each partitioned by id range over up to ``connections`` connections."""

        def open_table(name: str) -> DataFrame:
            # Answers can be heavily skewed toward one assignment, so partition them by student.
            partition_column = (
                "student_id" if name == "answers" else SCHEMAS[name].names[0]
            )
            return database.read(
                spark, name, SCHEMAS[name], partition_column, connections
            )

        return cls(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def with_answers(self, answers: DataFrame) -> Tables:
        """Return a copy with the answers table replaced, e.g. by merged or validated answers."""
        return Tables(lambda name: answers if name == "answers" else self[name])

    def with_changes(self, changes: DataFrame) -> Tables:
        """Return a copy with the change log replaced, e.g. by a subset of the current one."""
        return Tables(lambda name: changes if name == "answer_changes" else self[name])

    def with_day_store(self, day_store: AnswerDayStore) -> Tables:
        """Return a copy that reads date ranges of answers from the store's daily partitions."""
        return Tables(self._open, day_store.read)

    def narrowed(self, **filters: Callable[[DataFrame], DataFrame]) -> Tables:
        """Return a copy that filters the named tables on both full and date-range reads."""

        def apply_filter(name: str, df: DataFrame) -> DataFrame:
            return filters[name](df) if name in filters else df

        return Tables(
            lambda name: apply_filter(name, self[name]),
            lambda *bounds: apply_filter("answers", self.answers_around(*bounds)),
        )

    def answers_around(self, time_column: str, lo_ms: int, hi_ms: int) -> DataFrame:
        """Read a superset of the answers with ``time_column`` in range, pruning where possible."""
        return (
            self._open_days(time_column, lo_ms, hi_ms)
            if self._open_days
            else self.answers
        )


Source = str | Tables


def load_tables(spark: SparkSession, source: Source) -> Tables:
    """Load a folder of tables with their declared schemas. A ``Tables`` source is returned as is.

    Each table is read from the copy a job has stored under ``<name>``, falling back to the exported
    file or folder ``<name>.parquet``. A missing table or column raises a ``SourceError`` naming it.
    Stored copies retain their bucketing, and the answers copy includes all changes merged so far.
    """
    if isinstance(source, Tables):
        return source

    def open_table(name: str) -> DataFrame:
        stored = BucketedTable(spark, f"{source}/{name}")
        if not stored.exists():
            return read_validated_export(spark, source, name)
        return conform_to_schema(
            name,
            (
                MergeOnReadAnswerTable(spark, source) if name == "answers" else stored
            ).read(),
        )

    return Tables(open_table)


def read_arrived_files(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Batch-read the files currently in a streamed export. The folder may still be empty."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the export ``<name>.parquet`` as a streaming file source."""
    if not read_arrived_files(spark, source, name).isEmpty():
        read_validated_export(spark, source, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a literal path to be a folder; a glob can also match a single file.
    return reader.parquet(f"{source}/{{{name}.parquet}}")


def read_validated_export(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` and validate its inferred schema against the declared one.

    Reading directly with the declared schema would silently fill a missing column with nulls.
    """
    try:
        df = spark.read.parquet(f"{source}/{name}.parquet")
    except AnalysisException as error:
        raise SourceError(f"table {name} is missing from {source}") from error
    return conform_to_schema(name, df)


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select the table's declared columns, or raise a ``SourceError`` listing schema mismatches."""
    if problems := find_schema_problems(name, df.schema):
        raise SourceError("; ".join(problems))
    return df.select(*SCHEMAS[name].names)
