"""Bitmaps for exact distinct user counts, stored by day and mergeable over any date range.

Spark's bitmaps hold 32,768 consecutive numbers in 4 KB. User ids are sparse within a school, so
members are numbered from 1 within their group, and trailing zero bytes are trimmed. A school of 400
then takes 50 bytes, while a school of millions is split into many blocks.

Spark's built-in bitmap aggregates sort their input and use the full 4 KB for every set, so bitmaps
are built and merged as 64-bit words instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import lookup_join
from chalkline.operators.paging import with_row_numbers
from chalkline.operators.periods import Periods
from chalkline.operators.spreading import repartition_by_keys, estimate_partition_count

NUMBER, BLOCK = "number", "block"
_WORD, _WORD_BYTES, _WORD_DIGITS = "_word", 8, 16


def assign_member_numbers(members: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign a ``number`` to each member that is not already in ``existing``.

    ``members`` holds distinct (group, id) rows. Numbering continues from each group's maximum, so
    new bitmaps can be merged with earlier ones.
    """
    group_col, member_col = members.columns
    new_members = members.join(existing, [group_col, member_col], "left_anti")
    numbered = with_row_numbers(new_members, [group_col], [F.asc(member_col)])
    offsets = existing.groupBy(group_col).agg(F.max(NUMBER).alias("_taken"))
    number = F.coalesce("_taken", F.lit(0)) + F.col("row_no")
    with_offset = lookup_join(numbered, offsets, group_col, "left", spot_in=members)
    return with_offset.select(group_col, member_col, number.alias(NUMBER))


def build_member_bitmaps(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Build a member bitmap for each condition and sum ``sum_cols``, per ``keys`` and ``block``."""
    bit_position = F.bitmap_bit_position(NUMBER).cast("int")
    # Bytes are big-endian within a word; bits are least significant first within a byte.
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_position % 64).bitwiseXOR(56)
    )
    word_aggs = (
        F.bit_or(F.when(is_member, bit_mask)).alias(name)
        for name, is_member in conditions.items()
    )

    # Co-locate each block's rows so the word and bitmap aggregations share one shuffle.
    blocks = df.withColumn(BLOCK, F.bitmap_bucket_number(NUMBER))
    block_keys = [*keys, BLOCK]
    num_partitions = estimate_partition_count(df, weight=2)
    blocks = (
        repartition_by_keys(blocks, num_partitions, *block_keys)
        if num_partitions
        else blocks.repartition(*block_keys)
    )
    return (
        blocks.groupBy(*block_keys, F.shiftright(bit_position, 6).alias(_WORD))
        .agg(*word_aggs, *_sum_columns(sum_cols))
        .groupBy(*block_keys)
        .agg(
            *(_words_to_bitmap(name).alias(name) for name in conditions),
            *_sum_columns(sum_cols),
        )
    )


def merge_bitmap_counts(
    df: DataFrame,
    keys: Sequence[str],
    bitmap_cols: Sequence[str],
    sum_cols: Sequence[str],
    periods: Periods | None = None,
) -> DataFrame:
    """Count the members in the union of each bitmap column and sum ``sum_cols``, per ``keys``.

    ``keys`` must include the group that members are numbered within. With ``periods``, results are
    also grouped by period, based on ``part_ms``. Rows are replicated per period only after the
    shuffle.
    """
    max_bytes = F.greatest(F.lit(1), *map(F.length, bitmap_cols))
    word_indexes = F.explode(F.sequence(F.lit(0), F.shiftright(max_bytes - 1, 3)))
    words = df.withColumn(_WORD, word_indexes).withColumns(
        {name: _extract_word(name) for name in bitmap_cols}
        | {name: F.when(F.col(_WORD) == 0, F.col(name)) for name in sum_cols}
    )
    words = repartition_by_keys(
        words, estimate_partition_count(df, weight=4), *keys, BLOCK
    )
    if periods:
        words = periods.tag(words, "part_ms")
        keys = [*periods.keys, *keys]
    return (
        words.groupBy(*keys, BLOCK, _WORD)
        .agg(
            *(F.bit_count(F.bit_or(name)).alias(name) for name in bitmap_cols),
            *_sum_columns(sum_cols),
        )
        .groupBy(*keys)
        .agg(*_sum_columns([*bitmap_cols, *sum_cols]))
    )


def _words_to_bitmap(bits_col: str) -> Column:
    """Assemble a group's words into a bitmap by ``_WORD`` index and trim trailing zero bytes."""

    def append_word(bitmap: Column, word: Column) -> Column:
        padded = F.rpad(bitmap, word[_WORD] * _WORD_BYTES, F.lit(b"\0"))
        return F.concat(
            padded, F.unhex(F.lpad(F.hex(word[bits_col]), _WORD_DIGITS, "0"))
        )

    def trim_trailing_zeros(bitmap: Column) -> Column:
        hex_length = F.length(F.rtrim(F.hex(bitmap), F.lit("0")))
        return F.substring(bitmap, 1, F.shiftright(hex_length + 1, 1))

    words = F.collect_list(
        F.when(F.col(bits_col).isNotNull(), F.struct(_WORD, bits_col))
    )
    return F.aggregate(
        F.sort_array(words), F.lit(b""), append_word, trim_trailing_zeros
    )


def _extract_word(bitmap_col: str) -> Column:
    """Extract the 64-bit word at index ``_WORD``, zero-padded past the end of the bitmap."""
    word_bytes = F.substring(bitmap_col, F.col(_WORD) * _WORD_BYTES + 1, _WORD_BYTES)
    bits = F.conv(F.rpad(F.hex(word_bytes), _WORD_DIGITS, "0"), 16, -10).cast("long")
    return F.when(F.length(word_bytes) > 0, bits).otherwise(0)


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
