"""Detect the days whose events have changed, and read only those days.

Late-arriving rows, offline gradings and deletes affect days that were already processed, and the
change log does not record an answer's previous date. Per-day checksums detect these days regardless
of how the changes were made. They take one scan, which shuffles one row per task and day.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import local_date
from chalkline.operators.frames import union_by_name
from chalkline.operators.periods import DayParts

Span = tuple[int, int]

ALL_TIME: Span = -(2**63), 2**63 - 1
_MAX_SPANS = 16
_CHECKSUM_CHUNK_BITS = 22


class DayChecksum(NamedTuple):
    """The ``checksum`` of a day's events, with the first and last event timestamps."""

    checksum: str
    span: Span


def day_part_date(tz: str) -> Column:
    """Return the local date of ``part_ms``, or null outside the years 1 to 9999."""
    day = local_date("part_ms", tz)
    return F.when(F.year(day).between(1, 9999), day)


def compute_day_checksums(
    event_dfs: Sequence[DataFrame], tz: str
) -> dict[date | None, DayChecksum]:
    """Compute a checksum for every local day with events.

    Each DataFrame has the event timestamp first, followed by the columns to hash. Duplicate rows
    affect the checksum; row order and the exact time within a day part do not.
    """

    def hash_events(event_type: int, df: DataFrame) -> DataFrame:
        time_col, *value_cols = df.columns
        # xxhash64 skips nulls, so add null flags to distinguish (x, null) from (null, x).
        row_hash = F.xxhash64(
            F.lit(event_type), "part_ms", *value_cols, *map(F.isnull, value_cols)
        )
        tagged = DayParts(*ALL_TIME, tz).tag(df, time_col)
        return tagged.select(
            "part_ms", F.col(time_col).alias("ms"), row_hash.alias("code")
        )

    # Sum the hashes in three chunks to avoid integer overflow. Decimal sums are much slower.
    base = 2**_CHECKSUM_CHUNK_BITS
    low, middle, high = (
        F.shiftright("code", i * _CHECKSUM_CHUNK_BITS) for i in range(3)
    )
    chunks = high, middle.bitwiseAND(base - 1), low.bitwiseAND(base - 1)
    chunk_sums = (F.sum(chunk).cast("decimal(19)") for chunk in chunks)
    total = reduce(lambda acc, chunk_sum: acc * base + chunk_sum, chunk_sums)
    days = (
        union_by_name(
            hash_events(event_type, df) for event_type, df in enumerate(event_dfs)
        )
        .groupBy("part_ms")
        .agg(total.alias("code"), F.min("ms").alias("first"), F.max("ms").alias("last"))
        .groupBy(day_part_date(tz))
        .agg(F.sum("code").cast("string"), F.min("first"), F.max("last"))
    )
    return {
        day: DayChecksum(checksum, (first, last))
        for day, checksum, first, last in days.collect()
    }


def coalesce_spans(spans: Iterable[Span], max_spans: int = _MAX_SPANS) -> list[Span]:
    """Merge spans into at most ``max_spans`` covering spans, splitting at the widest gaps."""
    if not (spans := sorted(spans)):
        return []
    starts = [start for start, _ in spans]
    max_ends = list(accumulate((end for _, end in spans), max))
    gaps = sorted(
        ((starts[i] - max_ends[i - 1], i) for i in range(1, len(spans))), reverse=True
    )
    split_indexes = sorted(i for gap, i in gaps[: max_spans - 1] if gap > 0)
    return [
        (starts[first], max_ends[end - 1])
        for first, end in pairwise([0, *split_indexes, len(spans)])
    ]


@dataclass(frozen=True)
class BoundedDayParts(DayParts):
    """Day parts restricted to a few ``spans``, using range predicates that allow data skipping."""

    spans: tuple[Span, ...]

    @classmethod
    def around(cls, spans: Iterable[Span], tz: str) -> BoundedDayParts:
        """Create day parts covering at least the given spans, coalesced to a bounded number."""
        spans = coalesce_spans(spans) or [(1, 0)]
        return cls(spans[0][0], spans[-1][1], tz, tuple(spans))

    def tag(self, df: DataFrame, time_col: str) -> DataFrame:
        in_any_span = reduce(
            or_, (F.col(time_col).between(*span) for span in self.spans)
        )
        return super().tag(df.filter(in_any_span), time_col)
