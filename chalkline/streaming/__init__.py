"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive days or weeks late and must still be counted, so a watermark could never evict
state from executors. The jobs keep their state in the stored tables instead. These are partitioned
by time, and a micro-batch rewrites only the affected days or weeks. Each table commits the batch id
atomically with the data, so a batch replayed after a restart is not double-counted.

Every job processes the available files, ``files_per_batch`` at a time, and returns its table. Rerun
it with the same ``target`` to resume, or pass a trigger interval as ``every`` (such as "5 minutes")
to keep it running.
"""
