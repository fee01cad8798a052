"""Z-order clustering for range filters on either of two timestamp columns.

When rows are sorted by one timestamp, every row group spans the full range of the other. Z-ordering
interleaves the bits of both, so each row group covers a narrow range of each, and Parquet
statistics allow data skipping on either column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import MINUTE_MS
from chalkline.operators.frames import hashable_columns

# Each step shifts the upper half of every bit group left, until a zero separates every two bits.
_BIT_INTERLEAVE_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}
_MAX_MINUTE = 2**31 - 1


def with_z_value(
    df: DataFrame, first_ms_col: str, second_ms_col: str, output_col: str
) -> DataFrame:
    """Add the Z-order value of two timestamps at minute granularity.

    Both have the same unit, so no statistics are needed to scale them. Unset timestamps are clamped
    to the minimum, and those more than 4,000 years ahead to the maximum.
    """
    axes = {"_x": _clamped_minute(first_ms_col), "_y": _clamped_minute(second_ms_col)}
    df = df.withColumns(axes)
    for shift, mask in _BIT_INTERLEAVE_MASKS.items():
        spread_bits = {
            axis: F.expr(f"({axis} | shiftleft({axis}, {shift})) & {mask}")
            for axis in axes
        }
        df = df.withColumns(spread_bits)
    return df.withColumn(output_col, F.expr("shiftleft(_x, 1) | _y")).drop(*axes)


def cluster_by_z_order(
    df: DataFrame, first_ms_col: str, second_ms_col: str
) -> DataFrame:
    """Range-partition and sort by Z-value, salting to avoid skew when many rows share a value."""
    salt = F.hash(F.spark_partition_id(), *hashable_columns(df)) % 2**15
    return (
        with_z_value(df.withColumn("_scatter", salt), first_ms_col, second_ms_col, "_z")
        .repartitionByRange("_z", "_scatter")
        .sortWithinPartitions("_z")
        .drop("_z", "_scatter")
    )


def _clamped_minute(ms_col: str) -> Column:
    minute = F.call_function("div", F.col(ms_col), F.lit(MINUTE_MS))
    return F.least(F.greatest(minute, F.lit(0)), F.lit(_MAX_MINUTE))
