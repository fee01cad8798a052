"""Segment schools by platform usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import DAY_MS
from chalkline.functions.flags import (
    is_answer_graded,
    is_graded_after_upload,
    is_answer_uploaded,
    grading_delay_ms,
)
from chalkline.operators.activity import with_platform_id
from chalkline.operators.joins import lookup_join
from chalkline.sources.scratch import eager_checkpoint
from chalkline.sources.tables import Source, Tables, load_tables

SHARE_COLUMNS = ["platform_share", "graded_share", "quick_share"]


def school_usage_segments(
    spark: SparkSession, source: Source, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster schools with k-means on three usage shares, which need no feature scaling.

    The features are the shares of assignments taken from the catalogue, submissions graded, and
    submissions graded within a day. Activity is attributed to the school of the assignment's class.
    """
    schools = eager_checkpoint(_compute_usage_shares(load_tables(spark, source)))
    if schools.isEmpty():
        return schools.withColumn("segment", F.lit(0))
    features_df = schools.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=segments, seed=seed, maxIter=50, solver="row", predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _compute_usage_shares(tables: Tables) -> DataFrame:
    per_assignment = (
        tables.answers.filter(is_answer_uploaded())
        .groupBy("assignment_id")
        .agg(
            F.count("*").alias("submissions"),
            F.count_if(is_answer_graded()).alias("graded"),
            F.count_if(
                F.when(is_graded_after_upload(), grading_delay_ms()) <= DAY_MS
            ).alias("quick"),
        )
    )
    assignments = tables.assignments.select("assignment_id", "class_id", "homework_id")
    class_schools = tables.classes.select("class_id", "school_id").dropna()
    with_content = with_platform_id(assignments, tables, "left")
    return (
        lookup_join(with_content, class_schools, "class_id", spot_in=assignments)
        .join(per_assignment, "assignment_id", "left")
        .groupBy("school_id")
        .agg(
            (F.count("platform_id") / F.count("*")).alias("platform_share"),
            (F.sum("graded") / F.sum("submissions")).alias("graded_share"),
            (F.sum("quick") / F.sum("submissions")).alias("quick_share"),
        )
        .dropna(subset="graded_share")
    )
