"""Each user's earliest activation, maintained from a stream with duplicate and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import is_time_set
from chalkline.operators.activity import get_first_activations
from chalkline.sources.ranged import RangePartitionedTable
from chalkline.sources.scratch import materialize, resolve_output_folder
from chalkline.sources.tables import load_tables, stream_table
from chalkline.streaming.runner import run_batches

_FIRST_USES_SCHEMA = (
    "user_id bigint, first_ms bigint, school_id bigint, role int, delay_ms bigint"
)


def stream_first_activations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Maintain each user's first activation time, with school, role and delay since registration.

    The table is range-partitioned by user id. Each batch reads only the partitions containing its
    users, and rewrites only those with a new user or an earlier activation.
    """
    path = f"{resolve_output_folder(spark, target)}/live_first_activations"
    table = RangePartitionedTable(
        spark, path, "user_id", _FIRST_USES_SCHEMA, keep_versions
    )
    table.size_ranges(load_tables(spark, source).users)

    def upsert(activations: DataFrame, batch_id: int) -> None:
        table.make_room(activations)
        stored = table.read(table.ranges_of(activations))
        updates = materialize(
            get_first_activations(activations)
            .join(
                stored.select("user_id", F.col("first_ms").alias("stored_ms")),
                "user_id",
                "left",
            )
            .filter(
                F.col("stored_ms").isNull() | (F.col("first_ms") < F.col("stored_ms"))
            )
        )
        if ranges := table.ranges_of(updates):
            unchanged = table.read(ranges).join(updates, "user_id", "left_anti")
            enriched = _enrich_first_uses(updates, load_tables(spark, source).users)
            table.replace(unchanged.unionByName(enriched), ranges, batch_id)

    run_batches(
        stream_table(spark, source, "activations", files_per_batch), upsert, path, every
    )
    return table.read()


def _enrich_first_uses(first_uses: DataFrame, users: DataFrame) -> DataFrame:
    return first_uses.join(users, "user_id", "left").select(
        "user_id",
        "first_ms",
        "school_id",
        "role",
        F.when(
            is_time_set("created_ms"), F.col("first_ms") - F.col("created_ms")
        ).alias("delay_ms"),
    )
