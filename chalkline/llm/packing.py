"""Bin packing of pieces into training sequences: dominance reduction, then best-fit decreasing.

The reduction follows Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin
Packing Problem" (1990). Pieces of equal length are interchangeable, so both steps work on a length
histogram. The packing plan covers the whole corpus, and its size depends only on the capacity.
Spark then ranks the pieces of each length and joins them to their slots in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.operators.frames import hashable_columns
from chalkline.sources.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
)


class SequenceLayout(NamedTuple):
    """A layout repeated ``sequences`` times, each with ``room`` unused capacity.

    ``contents`` holds the (length, count) pairs of one sequence.
    """

    room: int
    contents: tuple[tuple[int, int], ...]
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Pack rows by ``length`` into sequences of ``capacity``, heuristically minimizing their number.

    Returns every row with all its columns, plus ``sequence_id`` and a contiguous ``offset`` within
    the sequence, overwriting columns of those names. Pieces of equal length are assigned in row hash
    order, so the result does not depend on partitioning. Duplicate rows each get their own slot.
    Empty input returns no rows. Rows whose length is null, below 1 or above ``capacity`` cannot be
    packed and get nulls in both columns.
    """
    spark = pieces.sparkSession
    length = F.col("length").cast("long")
    hashed = materialize(
        pieces.select(
            F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
            F.xxhash64(*hashable_columns(pieces)).alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    counts = dict(hashed.groupBy("length").count().collect())
    fixed, remaining = reduce_by_dominance(
        {n: count for n, count in counts.items() if n}, capacity
    )
    layouts = fixed + best_fit_decreasing(remaining, capacity)

    def to_broadcast_df(records: list[tuple], columns: tuple[str, ...]) -> DataFrame:
        records = pa.array(records, pa.struct([(name, pa.int64()) for name in columns]))
        return F.broadcast(spark.createDataFrame(pa.Table.from_struct_array(records)))

    ranked = _rank_within_length(
        hashed.join(
            to_broadcast_df(list(counts.items()), ("length", "alike")), "length"
        )
    )
    slots = to_broadcast_df(
        list(_assign_slots(layouts)), _SLOT_COLUMNS
    ).withColumnRenamed("length", "slot_length")
    rank = F.col("rank")
    slot_index = F.col("rank") - F.col("first_rank")
    join_cond = (
        (F.col("length") == F.col("slot_length"))
        & (slot_index >= 0)
        & (rank < F.col("end_rank"))
    )
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div each")
        )
        .withField(
            "offset",
            F.col("first_offset") + slot_index % F.col("each") * F.col("length"),
        )
    )
    return (
        ranked.join(slots, join_cond, "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and piece ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[SequenceLayout], Counter]:
    """Return layouts guaranteed to be in some optimal packing, and the remaining piece counts.

    A dominant set stays dominant when other pieces are removed, so it is fixed as many times as the
    counts allow. Each removal can make more sets dominant, so passes repeat until none is found.
    """
    remaining, fixed = Counter(counts), []
    while True:
        n_fixed_before = len(fixed)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                dominant := _find_dominant_set(length, remaining, capacity)
            ):
                contents = Counter(dominant)
                repeats = min(
                    remaining[size] // count for size, count in contents.items()
                )
                remaining.subtract(
                    {size: count * repeats for size, count in contents.items()}
                )
                fixed.append(
                    SequenceLayout(
                        capacity - sum(dominant), tuple(contents.items()), repeats
                    )
                )
        if len(fixed) == n_fixed_before:
            return fixed, +remaining


def _find_dominant_set(
    length: int, remaining: Counter, capacity: int
) -> list[int] | None:
    """Return a dominant set of this piece and up to two others, or None if none is found.

    A set is dominant if any other pieces that could be packed with this one would fit in the slots
    of the chosen ones.
    """
    residual = capacity - length
    candidates = sorted(
        size
        for size, count in remaining.items()
        if size <= residual
        for _ in range(min(count - (size == length), 3))
    )
    if not candidates or candidates[-1] == residual:
        return [length, *candidates[-1:]]
    if len(candidates) >= 3 and sum(candidates[:3]) <= residual:
        return None
    *others, largest = candidates
    n_compatible = bisect_right(others, residual - largest)
    # Only a pair can break dominance: one whose total length exceeds the largest candidate, with
    # neither piece short enough to be packed alongside that candidate.
    for i in range(n_compatible, len(others)):
        j = bisect_right(others, residual - others[i]) - 1
        if j > i and others[i] + others[j] > largest:
            return None
    return [length, largest, *others[:n_compatible][-1:]]


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each piece, longest first, to the fullest sequence that can hold it."""
    layouts: list[SequenceLayout] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            i = bisect_left(layouts, (length,))
            residual, contents, n_sequences = (
                layouts.pop(i) if layouts[i:] else (capacity, (), remaining)
            )
            per_seq = min(residual // length, remaining)
            n_used = min(n_sequences, remaining // per_seq)
            insort(
                layouts,
                SequenceLayout(
                    residual - per_seq * length, (*contents, (length, per_seq)), n_used
                ),
            )
            if contents and n_used < n_sequences:
                insort(
                    layouts, SequenceLayout(residual, contents, n_sequences - n_used)
                )
            remaining -= n_used * per_seq
    return layouts


def _assign_slots(layouts: list[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` tuples that map each length's rank ranges to ranges of sequences."""
    next_rank, first_sequence = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, per_seq in layout.contents:
            first_rank = next_rank[length]
            next_rank[length] += per_seq * layout.sequences
            yield length, first_rank, next_rank[length], first_sequence, offset, per_seq
            offset += per_seq * length
        first_sequence += layout.sequences


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Rank the n rows of each length from 0, using about sqrt(n) blocks of sqrt(n) rows each."""
    df = df.withColumn("block", F.pmod("draw", F.ceil(F.sqrt("alike"))))
    block_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - F.col("count")
    blocks = df.groupBy("length", "block").count().withColumn("before", block_offset)
    rank_in_block = F.row_number().over(
        Window.partitionBy("length", "block").orderBy("draw")
    )
    return df.join(blocks, ["length", "block"]).withColumn(
        "rank", F.col("before") + rank_in_block - 1
    )
