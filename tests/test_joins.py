"""Tests that skew-aware joins match plain joins and produce balanced partitions."""

import pytest
from pyspark.sql import functions as F

from chalkline.operators.joins import HotKeys, many_to_many_join, lookup_join
from tests.support.compare import to_multiset


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have key 1, a third have a null key, and some keys are unmatched."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(6000, numPartitions=4).selectExpr(key_expr, "id AS payload")


@pytest.fixture
def table(spark):
    return spark.range(-20, 400).selectExpr("nullif(id, 0) AS key", "id * 10 AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
def test_lookup_join_matches_plain_join(skewed, table, no_broadcast, how):
    assert to_multiset(lookup_join(skewed, table, "key", how)) == to_multiset(
        skewed.join(table, "key", how)
    )


def test_hot_key_with_fewer_rows_than_salt_buckets_adds_no_unmatched_rows(
    spark, table, no_broadcast
):
    duplicates = spark.range(3, numPartitions=1).selectExpr("1L AS key", "0 AS payload")
    assert to_multiset(lookup_join(duplicates, table, "key", "right")) == to_multiset(
        duplicates.join(table, "key", "right")
    )


def test_join_keys_match_across_integer_types(skewed, table, no_broadcast):
    int_key_df = skewed.withColumn("key", F.col("key").cast("int"))
    assert to_multiset(lookup_join(int_key_df, table, "key")) == to_multiset(
        int_key_df.join(table, "key")
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    skewed, table, no_broadcast, many_tasks
):
    assert max_partition_fraction(skewed.join(table, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(skewed, table, "key", "left")) < 1 / 4


def test_duplicate_rows_are_distributed_across_partitions(
    spark, table, no_broadcast, many_tasks
):
    duplicates = spark.range(6400, numPartitions=64).selectExpr("id % 1 + 1 AS key")
    assert max_partition_fraction(lookup_join(duplicates, table, "key")) < 1 / 3


def test_salting_is_deterministic_on_retry_regardless_of_row_order(
    skewed, no_broadcast
):
    hot_keys = HotKeys(skewed, ["key"])
    salted = to_multiset(hot_keys.deal(skewed))

    assert (
        to_multiset(hot_keys.deal(skewed.sortWithinPartitions(F.desc("payload"))))
        == salted
    )
    assert len({salt for key, _, salt in salted if key == 1}) > 8


def test_small_table_join_triggers_no_spark_jobs(spark, skewed, table):
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    lookup_join(skewed, table, "key", derived=True)
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before


def test_many_to_many_join_handles_skew_on_either_side(spark, no_broadcast, many_tasks):
    def make_skewed_df(hot_key: int, value_col: str):
        key_expr = f"CASE WHEN id % 2 = 0 THEN {hot_key} WHEN id % 9 = 0 THEN 5 ELSE nullif(id % 40, 7) END"
        return spark.range(600).selectExpr(f"{key_expr} AS key", f"id AS {value_col}")

    left = make_skewed_df(1, "a")
    right = make_skewed_df(3, "b")
    joined = many_to_many_join(left, right, "key")

    assert to_multiset(joined) == to_multiset(left.join(right, "key"))
    assert max_partition_fraction(joined) < 1 / 4
