"""Scale shuffle partition counts with input size to keep per-task memory bounded.

Spark sizes partitions by compressed bytes. Rows of a few ids compress so well that one task gets
millions, and a sort or high-cardinality aggregation then holds them all at many times that size.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from chalkline.sources.sizes import file_bytes

# With Spark's default 128 MB split size, each task processes about a million answer rows.
_TASKS_PER_SPLIT = 8


def estimate_partition_count(*inputs: DataFrame, weight: int = 1) -> int | None:
    """Estimate a partition count from input file sizes, or ``None`` if Spark's default suffices.

    ``weight`` scales the estimate for steps with row fan-out and for files with very narrow rows.
    """
    spark = inputs[0].sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    weighted_bytes = weight * sum(map(file_bytes, inputs))
    num_partitions = ceil(
        weighted_bytes * _TASKS_PER_SPLIT / conf.filesMaxPartitionBytes()
    )
    default_partitions = min(
        spark.sparkContext.defaultParallelism, conf.numShufflePartitions()
    )
    return num_partitions if num_partitions > default_partitions else None


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` if a count is given, so grouping by them needs no further shuffle."""
    return df.repartition(num_partitions, *keys) if num_partitions else df
