"""Size estimates and partitioning of a DataFrame, read from its query plan without running it."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Narrow rows of ids take many times their on-disk size when held in a hash table.
_SINGLE_TASK_FRACTION = 1 / 8


def input_bytes(rows: DataFrame) -> int:
    """Return the estimated total size of the DataFrame's inputs in bytes."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size()))


def file_bytes(rows: DataFrame) -> int:
    """Like ``input_bytes``, but count only relations that have size statistics."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(inputs.apply, range(inputs.size()))
    sizes = (
        leaf.stats().sizeInBytes() for leaf in leaves if "Relation" in leaf.nodeName()
    )
    return sum(size for size in sizes if size < default_size)


def fits_broadcast(rows: DataFrame, threshold_fraction: float = 1) -> bool:
    """Return whether the DataFrame or its total input fits the session's broadcast threshold.

    The threshold is scaled by ``threshold_fraction``.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    limit = conf.autoBroadcastJoinThreshold() * threshold_fraction
    if limit < 0:
        return False
    if input_bytes(rows) <= limit:
        return True
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to aggregate in a single task."""
    return fits_broadcast(rows, _SINGLE_TASK_FRACTION)


def is_hash_partitioned_by(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the DataFrame is already hash-partitioned by ``keys``, e.g. by bucketing."""
    partitioning = (
        rows._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    )
    keys_pattern = "".join(rf"{re.escape(key)}#\w+, " for key in keys)
    return bool(re.fullmatch(rf"hashpartitioning\({keys_pattern}\d+\)", partitioning))
