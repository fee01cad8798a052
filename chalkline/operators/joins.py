"""Equi-joins that handle data skew by salting hot keys.

An open drill can account for a third of all answers, and an online school for a third of all
classes. If one side is small enough to broadcast, skew is harmless and a plain join is used.
Otherwise, the rows of each hot key are salted across many tasks, and the matching rows on the other
side are replicated for each salt value. The result always equals that of a plain join.

A table bucketed by the join key is not reshuffled: hot keys are handled in a separate broadcast
join. A side that is already aggregated to the join key needs no skew handling.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.frames import hashable_columns
from chalkline.operators.spreading import repartition_by_keys
from chalkline.sources.scratch import materialize
from chalkline.sources.sizes import fits_broadcast, input_bytes, is_hash_partitioned_by

# Target sample size and minimum sampling fraction for hot key detection.
_SAMPLE_BYTES = 4 * 2**20
_MIN_SAMPLE_FRACTION = 0.001
# Salt buckets are hashed to tasks, so many small ones balance better than a few large ones.
_SALTS_PER_TASK_SHARE = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spot_in: DataFrame | None = None,
    derived: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has one or a few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi``, ``left_anti`` or ``right``. Hot key detection
    evaluates ``rows`` a second time. If that costs more than a scan, either pass the source table
    of the keys as ``spot_in``, or set ``derived`` to materialize ``rows`` first. ``tasks`` sets the
    minimum parallelism of the join and downstream operations, regardless of input size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not tasks and (
        (how != "right" and fits_broadcast(lookup)) or fits_broadcast(rows)
    ):
        return rows.join(lookup, keys, how)
    if how == "right":
        # Distinguishing unmatched keys from empty salt buckets requires every hot key to match.
        rows, spot_in = rows.dropna(subset=keys), None
    if derived:
        rows = materialize(rows)
    return HotKeys(rows if spot_in is None else spot_in, keys).join(
        rows, lookup, how, tasks
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, handling key skew on either or both sides."""
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(left) and fits_broadcast(right):
        return left.join(right, keys)
    left = materialize(left)
    right = materialize(right)
    left_hot = HotKeys(left, keys, "_left_salt")
    right_hot = HotKeys(right, keys, "_right_salt")
    left = right_hot.repeat(left_hot.deal(left))
    right = left_hot.repeat(right_hot.deal(right))
    return left.join(right, [*keys, left_hot.salt, right_hot.salt]).drop(
        left_hot.salt, right_hot.salt
    )


class HotKeys:
    """The skewed join keys of ``rows`` and the number of salt buckets each needs.

    A key is hot if it has more than half the rows of an average shuffle partition, so there are
    fewer hot keys than twice the shuffle partition count. They are detected from a sample, which
    affects only how rows are distributed over tasks; every row is still joined.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], salt_col: str = "_salt"
    ) -> None:
        self.salt = salt_col
        self._types = {key: rows.schema[key].dataType for key in keys}
        self._by_slices = {} if fits_broadcast(rows) else self._spot(rows)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's salt buckets."""
        # The partition id separates duplicate rows. Unlike a random number or a row counter, it
        # is stable across task retries.
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns(rows))
        return rows.withColumn(self.salt, F.pmod(row_hash, self._slices()).cast("int"))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return lookup.withColumn(
            self.salt, F.explode(F.sequence(F.lit(0), self._slices() - 1))
        )

    def is_hot(self) -> Column:
        return self._slices() > 1

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        def repartition_and_join(
            left: DataFrame, right: DataFrame, on: list[str]
        ) -> DataFrame:
            return repartition_by_keys(left, tasks, *on).join(
                repartition_by_keys(right, tasks, *on), on, how
            )

        keys = list(self._types)
        if not self._by_slices:
            return repartition_and_join(rows, lookup, keys)
        if how != "right" and is_hash_partitioned_by(lookup, keys):
            # Safe to broadcast: there are fewer hot keys than twice the shuffle partition count,
            # and each has only a few lookup rows.
            is_hot = self.is_hot()
            hot_joined = rows.filter(is_hot).join(
                F.broadcast(lookup.filter(is_hot)), keys, how
            )
            return repartition_and_join(rows.filter(~is_hot), lookup, keys).union(
                hot_joined
            )
        salted = self.deal(rows).withColumn("_matched", F.lit(True))
        joined = repartition_and_join(salted, self.repeat(lookup), [*keys, self.salt])
        if how == "right":
            # Hot keys always have a match, so drop unmatched rows caused by empty salt buckets.
            joined = joined.filter(F.col("_matched") | (self._slices() == 1))
        return joined.drop(self.salt, "_matched")

    def _spot(self, rows: DataFrame) -> dict[int, list[int]]:
        max_keys = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fraction = min(
            1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(input_bytes(rows), 1))
        )
        grouped = (
            rows.select(self._fingerprint().alias("key"))
            .sample(fraction, seed=0)
            .rollup("key")
        )
        top_counts = dict(
            grouped.count().orderBy(F.desc("count")).limit(max_keys + 1).collect()
        )
        threshold = top_counts.pop(None, 0) / max_keys
        by_salt_count = defaultdict(list)
        for key_hash, count in top_counts.items():
            if count > threshold:
                by_salt_count[
                    _SALTS_PER_TASK_SHARE * 2 ** ceil(log2(count / threshold))
                ].append(key_hash)
        return by_salt_count

    def _slices(self) -> Column:
        salt_count = F.lit(1)
        for count, key_hashes in self._by_slices.items():
            salt_count = F.when(self._fingerprint().isin(key_hashes), count).otherwise(
                salt_count
            )
        return salt_count

    def _fingerprint(self) -> Column:
        return F.xxhash64(
            *(F.col(key).try_cast(dtype) for key, dtype in self._types.items())
        )
