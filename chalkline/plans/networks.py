"""Graph analysis of classes linked by shared members and teachers linked by shared homework."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import is_time_set
from chalkline.functions.numbers import null_to_zero, sum_columns
from chalkline.operators.graphs import connected_components, page_rank
from chalkline.operators.joins import lookup_join
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import Source, load_tables


def class_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group classes into connected components based on shared members.

    Classes in a group must stay together in a rollout or trial. ``group_id`` is the lowest class id
    in the group.
    """
    tables = load_tables(spark, source)
    classes_df = tables.classes.select("class_id", "school_id")
    memberships_df = lookup_join(
        tables.class_members.dropna(), classes_df, "class_id", "left_semi"
    )
    # Linking a user's classes to one anchor class connects them without generating pairwise edges.
    # It also ensures that each user is counted in exactly one class.
    anchors_df = materialize(
        memberships_df.groupBy("user_id").agg(F.min("class_id").alias("home"))
    )
    edges_df = lookup_join(
        memberships_df, anchors_df, "user_id", spot_in=tables.class_members
    )
    components_df = connected_components(edges_df.select("class_id", "home")).toDF(
        "class_id", "component"
    )
    member_counts_df = anchors_df.groupBy(F.col("home").alias("class_id")).agg(
        F.count("*").alias("group_members")
    )
    labeled_df = classes_df.join(components_df, "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id")
    )
    group_stats_df = (
        labeled_df.join(member_counts_df, "class_id", "left")
        .groupBy("component")
        .agg(
            F.min("class_id").alias("group_id"),
            F.count("*").alias("group_classes"),
            F.count_distinct("school_id").alias("group_schools"),
            *sum_columns("group_members"),
        )
    )
    return lookup_join(
        labeled_df, group_stats_df, "component", spot_in=components_df
    ).drop("component", "school_id")


def homework_sharing_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Score teachers by how widely others reuse the homework they assigned first.

    Each teacher who reuses a homework has an edge to the teacher who first assigned it.
    ``borrowers`` is the in-degree, and ``score`` is PageRank with each edge weighted by the number
    of distinct homeworks reused.
    """
    assignments_df = load_tables(spark, source).assignments
    valid_df = assignments_df.filter(is_time_set("created_ms")).dropna(
        subset=["teacher_id", "homework_id"]
    )
    originators_df = valid_df.groupBy("homework_id").agg(
        F.min_by("teacher_id", F.struct("created_ms", "assignment_id")).alias("target")
    )
    assigners_df = valid_df.select("homework_id", F.col("teacher_id").alias("source"))
    edges_df = materialize(
        lookup_join(assigners_df, originators_df, "homework_id")
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count_distinct("homework_id").alias("weight"))
    )
    in_degrees_df = edges_df.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("borrowers")
    )
    teachers_df = materialize(
        assigners_df.select(F.col("source").alias("node")).distinct()
    )
    return (
        page_rank(teachers_df, edges_df, iterations)
        .join(in_degrees_df, "node", "left")
        .select(F.col("node").alias("teacher_id"), null_to_zero("borrowers"), "score")
    )
