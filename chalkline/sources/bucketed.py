"""Stored tables bucketed and sorted by key, so joins on that key do not shuffle them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame

from chalkline.sources.folders import Folder
from chalkline.sources.stored import Partition, StoredTable

BUCKETS = "buckets"
# Large dimension tables joined to answers. Their keys are unique, so buckets are evenly sized.
BUCKETED_TABLES = ("users", "assignments", "homeworks")


class BucketedTable(StoredTable):
    """A table bucketed by its first column, with one sorted file per bucket.

    Spark only reads bucketing metadata from a catalog. The version file holds everything needed to
    register the table, so any session can read it, with or without a metastore.
    """

    def fill(self, df: DataFrame, buckets: int) -> None:
        """Overwrite the table with ``df``.

        Spark shuffles the side of a join that has fewer partitions, so ``buckets`` should be at
        least the readers' ``spark.sql.shuffle.partitions``.
        """
        self.rebuild(df, properties={BUCKETS: buckets})

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, falling back to a plain read if it was last written unbucketed."""
        if BUCKETS not in self.properties:
            return super().read(partitions)
        key, (folder,) = self.schema.names[0], self._folders(self._writes)
        escaped_path = self._location(folder).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.properties[BUCKETS]} BUCKETS"
                f" LOCATION '{escaped_path}'"
            )
            return self.spark.table(name)

    def _save(self, df: DataFrame, folder: str) -> None:
        key = df.columns[0]
        buckets = self.properties[BUCKETS]
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        with self._catalog_entry() as name:
            writer.saveAsTable(name, format="parquet", path=self._location(folder))

    def _location(self, folder: str) -> str:
        """Qualify the path, since the catalog resolves relative paths against the warehouse."""
        return Folder(self.spark, folder).full_path()

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary name for an external table and drop the table on exit.

        Dropping it keeps the data files, so DataFrames that read them remain valid.
        """
        name = f"chalkline_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
