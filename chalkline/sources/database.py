"""Parallel JDBC reads and batched inserts for relational databases."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.sources.scratch import eager_checkpoint


@dataclass(frozen=True)
class Database:
    """A JDBC URL, Spark's JDBC options (``user``, ``password``, ``driver``) and table mappings.

    ``relations`` maps a logical table name to its relation in this database, where they differ:
    another table name, a view, or a parenthesized subquery that renames columns.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory database for trial runs. Requires a single-process session."""
        # Derby would otherwise leave a log file in the working directory.
        log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark._jvm.java.lang.System.setProperty(*log_property)
        return cls(
            f"jdbc:derby:memory:trial{uuid4().hex};create=true",
            {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        partition_col: str,
        connections: int,
    ) -> DataFrame:
        """Read a table in ranges of the integer column ``partition_col``, one connection per range.

        Columns are cast to ``schema``, since databases store flags and IDs in narrower types.
        """
        relation = self.relations.get(table, table)
        column = self._quoted(partition_col)
        bounds_query = (
            f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}) bounds"
        )
        lo, hi = spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.options)
        ).first()
        df = spark.read.jdbc(
            self.url,
            relation,
            column=partition_col,
            lowerBound=lo or 0,
            upperBound=hi or 0,
            numPartitions=connections,
            properties={"fetchsize": "10000", **self.options},
        )
        return df.select(*(F.col(col.name).cast(col.dataType) for col in schema))

    def insert(
        self, rows: DataFrame, table: str, batch_size: int, connections: int
    ) -> None:
        """Insert rows from the executors, creating the table if it does not exist.

        Writes are at-least-once: if an executor is lost just after it commits, its rows are
        inserted again.
        """
        options = {
            "batchsize": str(batch_size),
            "numPartitions": str(connections),
            **self.options,
        }
        rows.write.jdbc(self.url, self.relations.get(table, table), "append", options)

    def append_once(
        self, rows: DataFrame, table: str, batch_size: int, connections: int
    ) -> None:
        """Append the rows atomically and exactly once.

        Executors insert rows with unique IDs into a per-run staging table. A single statement then
        copies them to the target table, removing duplicates caused by task retries.
        """
        staging_table = f"staging_{uuid4().hex[:16]}"
        columns = ", ".join(map(self._quoted, rows.columns))
        rows_with_id = eager_checkpoint(
            rows.withColumn("row_no", F.monotonically_increasing_id())
        )
        self.insert(rows.limit(0), table, batch_size, connections=1)
        self.insert(rows_with_id.limit(0), staging_table, batch_size, connections=1)
        try:
            self.insert(rows_with_id, staging_table, batch_size, connections)
            self._execute(
                rows.sparkSession,
                f"INSERT INTO {self.relations.get(table, table)} ({columns})"
                f" SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) staged",
            )
        finally:
            self._execute(rows.sparkSession, f"DROP TABLE {staging_table}")

    def _execute(self, spark: SparkSession, statement: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.createStatement().executeUpdate(statement)

    def _quoted(self, column: str) -> str:
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote_char}{column}{quote_char}"
