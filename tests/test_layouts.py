"""Tests that bucketing avoids join shuffles and Z-ordering enables data skipping on either timestamp."""

import pytest
from pyspark.sql import functions as F

from chalkline import load_tables
from chalkline.operators.clustering import with_z_value, cluster_by_z_order
from chalkline.operators.joins import lookup_join
from chalkline.plans.layouts import (
    store_clustered_answers,
    bucketed_tables_store,
    school_report_from_buckets,
    school_report_from_clustered,
    teacher_report_from_buckets,
)
from chalkline.plans.reports import school_usage_report, teacher_class_report
from chalkline.sources.bucketed import BucketedTable
from tests.support.compare import to_multiset
from tests.support.edge import DAY
from tests.support.tables import ms
from tests.support.work import children, get_executed_plan, nodes, rows_scanned


def get_tables_joined_without_shuffle(report) -> set[str]:
    """Return the names of bucketed tables that feed a sort-merge join without an exchange."""

    def find_bucketed_tables_in_stage(node):
        if node.nodeName().startswith("Scan") and node.bucketedScan():
            yield node.relation().location().rootPaths().head().getParent().getParent().getName()
        elif "Exchange" not in node.nodeName():
            for child in children(node):
                yield from find_bucketed_tables_in_stage(child)

    joins = nodes(get_executed_plan(report), "SortMergeJoin")
    return {name for join in joins for name in find_bucketed_tables_in_stage(join)}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "right"])
def test_skewed_join_with_bucketed_table_has_balanced_partitions(
    spark, no_broadcast, many_tasks, tmp_path, how
):
    table = BucketedTable(spark, f"{tmp_path}/it's 100% odd")
    table.fill(spark.range(400).selectExpr("id AS key", "id * 10 AS label"), buckets=8)
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    skewed = spark.range(6000, numPartitions=8).selectExpr(key_expr, "id AS payload")

    joined = lookup_join(skewed, table.read(), "key", how)

    assert to_multiset(joined) == to_multiset(skewed.join(table.read(), "key", how))
    assert max(to_multiset(joined.select(F.spark_partition_id())).values()) < 1500


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (school_report_from_buckets, school_usage_report),
        (teacher_report_from_buckets, teacher_class_report),
        (school_report_from_clustered, school_usage_report),
    ],
)
def test_second_report_reuses_layout_without_writing_files(
    spark, edge, tmp_path, job, report
):
    job(spark, edge, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))

    assert to_multiset(job(spark, edge, str(tmp_path), DAY, DAY)) == to_multiset(
        report(spark, edge, DAY, DAY)
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_z_value_interleaves_epoch_minute_bits(spark):
    timestamps = [None, -5, 0, 59_999, 60_000, ms("2024-01-15T12:34"), 2**63 - 1]
    pairs = spark.createDataFrame(
        [(a, b) for a in timestamps for b in timestamps], "a long, b long"
    )

    def to_minute_bits(epoch_ms):
        return f"{min(max((epoch_ms or 0) // 60_000, 0), 2**31 - 1):031b}"

    for a, b, z in with_z_value(pairs, "a", "b", "z").collect():
        assert z == int(
            "".join(map("".join, zip(to_minute_bits(a), to_minute_bits(b)))), 2
        )


def test_z_order_distributes_duplicate_rows_across_partitions(spark, many_tasks):
    df = spark.range(6400, numPartitions=64).selectExpr("id % 1 AS a", "id % 1 AS b")
    assert (
        max(
            to_multiset(
                cluster_by_z_order(df, "a", "b").select(F.spark_partition_id())
            ).values()
        )
        < 1600
    )


def test_clustered_table_skips_most_rows_on_either_timestamp(spark, sample, tmp_path):
    scan_stats = store_clustered_answers(spark, sample, str(tmp_path)).collect()
    clustered, exported = (
        load_tables(spark, path).answers for path in (str(tmp_path), sample)
    )

    assert to_multiset(clustered) == to_multiset(exported)
    assert len(scan_stats) == 2 * 13
    assert all(
        row.rows_wanted <= row.rows_read < row.rows_stored / 4 for row in scan_stats
    )
    for time_col, layout in (("uploaded_ms", "upload"), ("checked_ms", "check")):
        in_week = F.col(time_col).between(ms("2024-01-15"), ms("2024-01-21T23:59:59"))
        (week_stats,) = (
            row for row in scan_stats if (row.layout, row.week_start) == (layout, DAY)
        )
        assert clustered.filter(in_week).count() == week_stats.rows_wanted
        assert rows_scanned(clustered.filter(in_week)) == week_stats.rows_read


def test_clustering_handles_empty_input(spark, empty):
    assert store_clustered_answers(spark, empty).collect() == []
