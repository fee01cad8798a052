"""Runtime filters that drop rows at scan time if they cannot match in a downstream join.

A search for one school needs only that school's answers, but its members are known only at run
time. A filter built from their ids keeps unrelated rows out of the shuffle.
"""

from __future__ import annotations

from functools import cached_property, reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.sources.scratch import materialize
from chalkline.sources.sizes import fits_broadcast

_MOST_LISTED = 128
# Each key sets five bits of one 64-bit word. Four keys per word gives about 0.5% false positives.
_BITS_PER_KEY, _KEYS_PER_WORD = 5, 4
# The filter is capped at 8 MB. Above 32 keys per word, most non-matching keys would pass.
_MOST_WORDS, _MOST_KEYS_PER_WORD = 2**20, 32


class KeyFilter:
    """An approximate membership filter for single-column ``keys``, with no false negatives.

    Small key sets use an IN list, which lets Parquet skip row groups. Larger sets use a Bloom
    filter, built and probed with built-in expressions. Above its capacity, all rows pass. The
    caller's join removes false positives, so results do not depend on the strategy.

    ``keys`` may be evaluated three times.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys.toDF("_key").dropna()

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter ``rows`` on ``column``, using a broadcast semi-join if the keys are known to fit."""
        if fits_broadcast(self._keys):
            return rows.join(
                F.broadcast(self._keys), F.col(column) == F.col("_key"), "left_semi"
            )
        return rows.filter(self.passes(column))

    def passes(self, column: str) -> Column:
        if len(self._first_keys) <= _MOST_LISTED:
            return F.col(column).isin(self._first_keys)
        if self._count > _MOST_WORDS * _MOST_KEYS_PER_WORD:
            return F.lit(True)
        index, mask = self._place(F.col(column).try_cast(self._keys.schema[0].dataType))
        return F.col(column).isNotNull() & (
            mask.bitwiseAND(F.bitwise_not(self._words[index])) == 0
        )

    @cached_property
    def _first_keys(self) -> list:
        return [key for (key,) in self._keys.take(_MOST_LISTED + 1)]

    @cached_property
    def _count(self) -> int:
        return self._keys.count()

    @property
    def _size(self) -> int:
        return min(ceil(self._count / _KEYS_PER_WORD), _MOST_WORDS)

    @cached_property
    def _words(self) -> Column:
        """The Bloom filter's word array, as a scalar subquery that Spark sends to the tasks."""
        zero_words = self._keys.sparkSession.range(self._size).withColumn(
            "bits", F.lit(0)
        )
        words = (
            zero_words.union(self._keys.select(*self._place(F.col("_key"))))
            .groupBy("id")
            .agg(F.bit_or("bits").alias("bits"))
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("id", "bits")))
        return materialize(words.agg(sorted_words["bits"].alias("words"))).scalar()

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return a key's word index and bit mask, from the high and low halves of its hash."""
        key_hash = F.xxhash64(key)
        one = F.lit(1).cast("long")
        offsets = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        )
        index = F.shiftrightunsigned(key_hash, 32) % self._size
        return index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
