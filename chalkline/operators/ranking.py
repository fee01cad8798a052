"""Top-k rows, ranks and exact quantiles within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.operators.joins import lookup_join
from chalkline.operators.spreading import estimate_partition_count


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number as ``place``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle. It
    applies only up to a threshold, so a larger ``k`` uses a salted first pass for the same effect.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(F.col("place") <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*df.columns), int(conf.get("spark.sql.shuffle.partitions"))
        )
        df = take_top_k(df, *group_by, salt).drop("place")
    return take_top_k(df, *group_by)


def rank_by_count(
    df: DataFrame, group_by: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, the rank within each group by descending ``count_col``, with gaps for ties.

    Keys must not be null. The window runs over a group's distinct counts, which have low
    cardinality even for large groups.
    """
    ties = df.groupBy(*group_by, count_col).agg(F.count("*").alias("_ties"))
    running_total = F.sum("_ties").over(
        Window.partitionBy(*group_by).orderBy(F.desc(count_col))
    )
    ranks = ties.select(
        *group_by, count_col, (running_total - F.col("_ties") + 1).alias(rank_col)
    )
    return lookup_join(
        df, ranks, [*group_by, count_col], tasks=estimate_partition_count(df, weight=4)
    )


def exact_quantiles(
    df: DataFrame,
    group_by: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band_width: int,
) -> DataFrame:
    """Compute each quantile q as the value at position ceil(q * n) per non-null group of n values.

    A histogram with bins of ``band_width`` locates the bin containing each position, and only the
    distinct values in those bins are sorted. Work per task is therefore bounded by the range of the
    integer values, not by the row count. ``df`` is evaluated more than once.
    """
    binned = df.select(
        group_by, value_col, F.floor(F.col(value_col) / band_width).alias("_band")
    )

    def reaches_quantile(count: Column, q: Fraction) -> Column:
        return count * q.denominator >= F.col("_total") * q.numerator

    group_window = Window.partitionBy(group_by)
    offset = F.col("_before")
    end = F.col("_before") + F.col("count")
    in_bin = [
        reaches_quantile(end, q) & ~reaches_quantile(offset, q)
        for q in quantiles.values()
    ]
    target_bins = (
        binned.groupBy(group_by, "_band")
        .count()
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_band")) - F.col("count"),
        )
        .withColumn("_total", F.sum("count").over(group_window))
        .filter(reduce(or_, in_bin))
        .drop("count")
    )
    bin_window = Window.partitionBy(group_by, "_band").orderBy(value_col)
    return (
        lookup_join(binned, target_bins, [group_by, "_band"])
        .groupBy(*target_bins.columns, value_col)
        .count()
        .withColumn("_reached", offset + F.sum("count").over(bin_window))
        .groupBy(group_by)
        .agg(
            *(
                F.min(
                    F.when(reaches_quantile(F.col("_reached"), q), F.col(value_col))
                ).alias(name)
                for name, q in quantiles.items()
            )
        )
    )
