"""Stored tables partitioned by ID range, so updates rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.sources.sizes import input_bytes
from chalkline.sources.stored import Partition, StoredTable

_RANGE_COLUMN = "id_range"
_MIN_RANGES = 16
_TARGET_RANGE_BYTES = 2**28
_TARGET_RANGE_ROWS = 2**24
_MIN_RANGE_BITS = 6
# Ranges are widened once their count exceeds the target for the table's size by this factor.
_RANGE_SIZE_TOLERANCE = 4


class RangePartitionedTable(StoredTable):
    """A table with the given ``schema``, partitioned by the high bits of the ``key`` column.

    The platform assigns IDs sequentially, so recent activity falls into a few ranges and new IDs
    create new partitions. ``size_ranges`` sets the range width before the first write, and
    ``make_room`` increases it if the initial estimate was based on too few rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str,
        keep_versions: int | None = None,
    ) -> None:
        super().__init__(
            spark,
            path,
            _RANGE_COLUMN,
            f"{schema}, {_RANGE_COLUMN} bigint",
            keep_versions,
        )
        self.key = key

    def size_ranges(self, df: DataFrame) -> None:
        """For a new table, pick a range width that splits ``df`` into moderate-size partitions."""
        if not self.exists():
            min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
            target_ranges = max(_MIN_RANGES, input_bytes(df) // _TARGET_RANGE_BYTES)
            width = ((max_key or 0) - (min_key or 0)) // target_ranges
            self.properties = {"range_bits": max(width.bit_length(), _MIN_RANGE_BITS)}

    def make_room(self, df: DataFrame) -> None:
        """Widen the ranges and rewrite the table if ``df`` would exceed the partition limit."""
        max_ranges = self.properties.get(
            "most_ranges", _RANGE_SIZE_TOLERANCE * _MIN_RANGES
        )
        incoming_ranges = df.select(self._range()).distinct().take(max_ranges + 1)
        if (
            len({*self.partitions(), *(row[0] for row in incoming_ranges)})
            <= max_ranges
        ):
            return
        existing = self.read()
        range_bits = self.properties["range_bits"]
        candidates = (
            existing.select(self.key)
            .union(df.select(self.key))
            .groupBy(self._range().alias(_RANGE_COLUMN))
            .count()
            .withColumn("more", F.explode(F.sequence(F.lit(0), F.lit(63 - range_bits))))
            .groupBy("more")
            .agg(
                F.count_distinct(F.expr(f"shiftright({_RANGE_COLUMN}, more)")),
                F.sum("count"),
            )
            .collect()
        )
        target_ranges = max(_MIN_RANGES, candidates[0][-1] // _TARGET_RANGE_ROWS)
        extra_bits = min(
            shift for shift, num_ranges, _ in candidates if num_ranges <= target_ranges
        )
        self.properties = {
            "range_bits": range_bits + extra_bits,
            "most_ranges": _RANGE_SIZE_TOLERANCE * target_ranges,
        }
        if extra_bits and self.exists():
            self.replace_all(existing)

    def ranges_of(self, df: DataFrame) -> list[Partition]:
        return self.partitions_of(df, self._range())

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        return super().read(partitions).drop(_RANGE_COLUMN)

    def _range(self) -> Column:
        return F.shiftright(self.key, self.properties["range_bits"])

    def _write(self, df: DataFrame, shuffle: bool = True) -> dict[str, list[str]]:
        return super()._write(df.withColumn(_RANGE_COLUMN, self._range()), shuffle)
