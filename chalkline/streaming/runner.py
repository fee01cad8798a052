"""Micro-batch runner for Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chalkline.sources.scratch import scratch_scope


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    every: str | None,
) -> None:
    """Call ``process_batch`` on each micro-batch until the available input is exhausted.

    If ``every`` is set, trigger at that interval until stopped instead. The checkpoint is stored
    inside the table at ``path``, so it stays consistent with the table's committed batch ids.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_with_cleanup).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{path}/_progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
