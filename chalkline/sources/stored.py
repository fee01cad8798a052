"""Versioned Parquet tables with atomic commits, so appends and reruns never expose partial writes.

Spark writes each run's rows to a new folder. The run then commits a small version manifest that
lists the folders making up the table::

    student_daily_stats/
        _data/write_id=3f2a.../stat_day=2024-01-15/part-00000.parquet
        _versions/0000000001.json

If a job fails before committing, the previous version remains current. Files are never overwritten,
so a job can read the rows it is replacing, and a retried task can always reread its input.

Reading the folder as plain Parquet would double-count replaced rows. To prevent this, the data is
stored under ``_data``, which such readers skip, and a notice file in the root makes the read fail.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from chalkline.sources.folders import Folder
from chalkline.sources.sizes import fits_broadcast

# Python cannot represent dates after the year 9999, so those are kept as the strings Spark writes.
Partition = date | int | str | None

# Table property that caps the rows per Parquet row group, the unit that a scan can skip.
GROUP_ROWS = "group_rows"

_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""
_NOTICE_FILE_NAME = "read-this-table-with-chalkline.StoredTable"


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by one date or integer column.

    An instance sees the snapshot that was current when it was created, plus its own writes. Run one
    writer at a time. On file systems where a rename never overwrites, such as HDFS, the second of
    two concurrent commits fails with ``FileExistsError`` and has no effect; elsewhere the conflict
    may go undetected.
    ``partition_by`` and ``schema`` apply only until the first write records them in the manifest.
    Streaming jobs pass a ``batch_id`` to each write, which commits it atomically with the rows.

    With ``keep_versions``, folders written by this instance are deleted once they have been
    unreferenced for that many further versions. Nothing else is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: StructType | str | None = None,
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.version = 0
        self.properties: dict[str, int | str] = {}
        self._data = f"{self.path}/_data"
        self._keep_versions = keep_versions
        self._own_last_used: dict[str, int] = {}
        self._batch_id: int | None = None
        self._writes: dict[str, list[str]] = {}
        self._versions = Folder(spark, f"{self.path}/_versions")

        manifest_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        if manifest_files:
            manifest = json.loads(self._versions.read_text(manifest_files[-1]))
            self.partition_by = manifest["partition_by"]
            self.schema = StructType.fromJson(manifest["schema"])
            self.version = manifest["version"]
            self.properties = manifest["properties"]
            self._batch_id = manifest["batch_id"]
            self._writes = manifest["writes"]

    def exists(self) -> bool:
        return self.version > 0

    def partitions(self) -> list[Partition]:
        """Return the committed partitions, including those recorded as empty."""
        values = [
            name.partition("=")[2] for name in self._writes if name != _UNPARTITIONED
        ]
        return [self._parsed(value) for value in values]

    def partitions_of(
        self, df: DataFrame, value: Column | None = None
    ) -> list[Partition]:
        """Return the distinct partitions in ``df``, using ``value`` or the partition column."""
        value = F.col(self.partition_by) if value is None else value
        values = (
            df.select(value.alias("value"))
            .distinct()
            .select(F.col("value").cast("string"))
        )
        return [self._parsed(row.value or _NULL_PARTITION) for row in values.collect()]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must be skipped on replay."""
        return self._batch_id is not None and batch_id <= self._batch_id

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        if self.schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        names = (
            self._writes
            if partitions is None
            else set(map(self._folder_name, partitions))
        )
        folders = self._folders(names)
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*columns).limit(0)
        read_schema = StructType([*self.schema, StructField(_WRITE_ID, StringType())])
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self._data)
            .parquet(*folders)
        )
        return df.select(*self.schema.names)

    def append(
        self, df: DataFrame, batch_id: int | None = None, shuffle: bool = True
    ) -> None:
        """Append ``df`` without changing existing rows. Skip the commit if nothing is written."""
        if added := self._write(df, shuffle):
            merged = {
                name: self._writes.get(name, []) + writes
                for name, writes in added.items()
            }
            self._publish({**self._writes, **merged}, batch_id)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``; those with no rows in it become empty."""
        cleared = {self._folder_name(partition): [] for partition in partitions}
        written = self._write(df)
        if unexpected := sorted(written.keys() - cleared.keys()):
            raise ValueError(
                f"rows lie outside the partitions being replaced: {unexpected}"
            )
        self._publish({**self._writes, **cleared, **written}, batch_id)

    def replace_all(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        shuffle: bool = True,
        observe: Mapping[str, Column] | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``.

        Without ``shuffle``, every task writes a file per partition, so disable it only when there
        are very few partitions. The aggregates in ``observe`` are computed during the write and
        committed as table ``properties``.
        """
        if observe:
            aggregates = (value.alias(name) for name, value in observe.items())
            df = df.observe(observation := Observation(), *aggregates)
        written = self._write(df, shuffle)
        if observe:
            self.properties |= observation.get
        self._publish(written, batch_id)

    def rebuild(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        properties: Mapping[str, int | str] | None = None,
    ) -> None:
        """Replace the table's data, schema, partitioning and properties, without a shuffle."""
        self.schema, self.partition_by, self.properties = (
            None,
            partition_by,
            dict(properties or {}),
        )
        self.replace_all(df, shuffle=False)

    def compact(self, max_folders: int = 32) -> None:
        """Rewrite partitions that appends have fragmented into more than ``max_folders``."""
        fragmented = [
            partition
            for partition in self.partitions()
            if len(self._writes[self._folder_name(partition)]) > max_folders
        ]
        if fragmented:
            self.replace(self.read(fragmented), fragmented)

    def superseded_folders(self) -> list[str]:
        """Return the folders not referenced by the current version, for retention cleanup.

        Call this only between jobs: the result includes the folders of in-progress writes.
        """
        writes = [
            name for name in Folder(self.spark, self._data).names() if _WRITE_ID in name
        ]
        all_folders = {
            f"{self._data}/{write}/{name}"
            for write in writes
            for name in self._names_in(write)
        }
        return sorted(all_folders - set(self._folders(self._writes)))

    def _folder_name(self, partition: Partition) -> str:
        return (
            f"{self.partition_by}={_NULL_PARTITION if partition is None else partition}"
        )

    def _parsed(self, value: str) -> Partition:
        if value == _NULL_PARTITION:
            return None
        if not isinstance(self.schema[self.partition_by].dataType, DateType):
            return int(value)
        return date.fromisoformat(value) if value[0].isdigit() else value

    def _folders(self, names: Iterable[str]) -> list[str]:
        return [
            f"{self._data}/{write}/{name}"
            for name in sorted(names)
            for write in self._writes.get(name, [])
        ]

    def _names_in(self, write: str) -> list[str]:
        if self.partition_by is None:
            return [_UNPARTITIONED]
        names = Folder(self.spark, f"{self._data}/{write}").names()
        return [name for name in names if name.startswith(f"{self.partition_by}=")]

    def _write(self, df: DataFrame, shuffle: bool = True) -> dict[str, list[str]]:
        self.schema = self.schema or df.schema
        expected = {field.name: field.dataType.simpleString() for field in self.schema}
        if dict(df.dtypes) != expected:
            raise ValueError(f"{self.path} holds {expected}, not {dict(df.dtypes)}")
        write = f"{_WRITE_ID}={uuid4().hex}"
        if self.partition_by and shuffle:
            df = self._gathered(df)
        self._save(df, f"{self._data}/{write}")
        names = self._names_in(write)
        if self._keep_versions is not None:
            self._own_last_used |= {
                f"{self._data}/{write}/{name}": self.version for name in names
            }
        return {name: [write] for name in names}

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.write
        if GROUP_ROWS in self.properties:
            writer = writer.option(
                "parquet.block.row.count.limit", self.properties[GROUP_ROWS]
            )
        writer.parquet(folder, partitionBy=self.partition_by)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition so small partitions get one file and large ones are split across tasks."""
        if fits_broadcast(df):
            # Rebalancing would coalesce this little data into one task that writes files serially.
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by
            )
        return df.hint("rebalance", self.partition_by)

    def _publish(self, writes: dict[str, list[str]], batch_id: int | None) -> None:
        version = self.version + 1
        batch_id = self._batch_id if batch_id is None else batch_id
        manifest = {
            "version": version,
            "batch_id": batch_id,
            "partition_by": self.partition_by,
            "schema": self.schema.jsonValue(),
            "properties": self.properties,
            "writes": writes,
        }
        if not self.exists():
            Folder(self.spark, self.path).leave_note(
                _NOTICE_FILE_NAME, "_data also holds replaced rows.\n"
            )
        self._versions.publish_text(f"{version:010d}.json", json.dumps(manifest))
        self.version, self._batch_id, self._writes = version, batch_id, writes
        self._expire_own_folders()

    def _expire_own_folders(self) -> None:
        in_use = set(self._folders(self._writes))
        for folder, last_used in list(self._own_last_used.items()):
            if folder in in_use:
                self._own_last_used[folder] = self.version
            elif self.version - last_used > self._keep_versions:
                Folder(self.spark, folder).remove()
                del self._own_last_used[folder]
