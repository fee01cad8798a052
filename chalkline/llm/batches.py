"""Helpers for running NumPy code on Spark: per row, per bounded group, or as a reduction."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chalkline.llm.arrays import find_run_offsets

Batches = Iterator[pa.RecordBatch]

# Process texts in chunks small enough for the intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**18
_CELLS_PER_PART = 2**15
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


class SharedBroadcast:
    """Broadcast a bounded-size ``value`` with cloudpickle, so its classes are shipped with it."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return pickle.loads(self._broadcast.value)

    def release(self) -> None:
        self._broadcast.destroy()


def content_digest(value: Column) -> Column:
    """Hash a text or vector to 128 bits, to match duplicates without shuffling their content."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), value)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row slice, texts)`` chunks of about ``chunk_bytes`` bytes, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    for start, end in pairwise(find_run_offsets(end_offsets // chunk_bytes).tolist()):
        yield slice(start, end), to_utf8_bytes(texts[start:end])


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``compute`` with ``mapInArrow``, releasing unused worker memory after each task."""

    def process_partition(batches: Batches) -> Batches:
        yield from compute(batches)
        _release_memory()

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Both the JVM and the Python worker hold several off-heap copies of each batch. The setting is
    not restored afterwards because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger executor GC to release heap grown by earlier joins, making room for Python workers."""
    parallelism = spark.sparkContext.defaultParallelism
    gc_call = F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(parallelism, numPartitions=parallelism).select(gc_call).collect()


def _release_memory() -> None:
    # Python workers are reused, so their allocators would otherwise retain each task's peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_computed_columns(
    rows: DataFrame,
    schema: str,
    compute: Callable[..., Iterable[tuple] | pa.Array],
    text: Column,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any existing columns with the same names.

    ``compute`` receives a list of texts as bytes and an Arrow array for each of ``extra_columns``.
    It returns one tuple per text, or an Arrow struct array.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def to_arrow_array(results: Iterable[tuple] | pa.Array) -> pa.Array:
        return (
            results
            if isinstance(results, pa.Array)
            else pa.array(list(results), arrow_type)
        )

    def compute_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        chunk_results = [
            to_arrow_array(compute(chunk, *(column[row_slice] for column in columns)))
            for row_slice, chunk in iter_text_chunks(texts)
        ]
        _release_memory()
        return pa.concat_arrays(chunk_results or [pa.array([], arrow_type)])

    _limit_arrow_batch_size(rows.sparkSession)
    result = F.arrow_udf(compute_batch, struct_type)(text, *extra_columns)
    return rows.withColumns({name: result[name] for name in struct_type.names})


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    schema: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], Batches],
) -> DataFrame:
    """Call ``compute`` with batches of complete groups and the group offsets within each batch.

    ``keys`` must be non-null integer columns, and the caller must keep every group small. Unlike
    ``applyInArrow``, this has almost no per-group overhead.
    """

    def process_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(offsets) > 1:
                yield from compute(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]] if len(offsets) else []
        for batch in pending:
            yield from compute(batch, np.array([0, len(batch)]))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def reduce_to_array(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: int | tuple[int, ...],
    dtype: type,
    combine: str = "add",
) -> np.ndarray:
    """Aggregate all rows into a single fixed-shape array.

    Each task starts with an array of zeros, which ``accumulate`` updates in place for each batch.
    The partial arrays are merged on the executors, chunk by chunk, using the NumPy function named
    by ``combine``. Only the final result is collected to the driver.
    """
    schema = "start long, cells binary"

    def to_record_batch(start: int, cells: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "cells": [cells.tobytes()]})

    def aggregate_partition(batches: Batches) -> Batches:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(acc, batch)
        for start in range(0, acc.size, _CELLS_PER_PART):
            if (cells := acc.ravel()[start : start + _CELLS_PER_PART]).any():
                yield to_record_batch(start, cells)

    def merge_partials(batches: Batches) -> Batches:
        chunks = {}
        for batch in batches:
            for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
                cells = np.frombuffer(cells.as_buffer(), dtype)
                chunks[start] = getattr(np, combine)(chunks.get(start, dtype(0)), cells)
        yield from (to_record_batch(*chunk) for chunk in chunks.items())

    result = np.zeros(shape, dtype)
    chunks_df = (
        map_batches(rows, aggregate_partition, schema)
        .repartition("start")
        .mapInArrow(merge_partials, schema)
    )
    for start, cells in chunks_df.collect():
        result.ravel()[start : start + _CELLS_PER_PART] = np.frombuffer(cells, dtype)
    return result
