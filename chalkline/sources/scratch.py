"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.folders import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode.

    In local mode it defaults to a new temporary folder that is deleted on process exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="chalkline-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return a job's output folder: ``target`` if given, otherwise a new folder for a trial run."""
    return (
        target.rstrip("/")
        if target
        else f"{get_shared_folder(spark)}/output-{uuid4().hex}"
    )


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame eagerly, computing it once and truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back.

    Like ``eager_checkpoint``, but with compact storage, column pruning and size statistics.
    The files are kept until the enclosing ``scratch_scope`` exits or the application ends.
    ``options`` are passed to the Parquet writer.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession), **options)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediates it materialized."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(build_df(), folder)


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a subfolder of the shared folder with the same lifetime as ``materialize`` output."""
    folder = ScratchFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files instead of waiting for Spark's periodic GC."""
    # Spark's listeners reference the latest query, and thus its shuffles, until another query runs.
    spark.range(0).collect()
    spark._jvm.System.gc()


def _write_and_reload(
    rows: DataFrame, folder: ScratchFolder, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(folder.path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete files materialized in this scope on exit, so streaming jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
