"""Parent-child relationships and households inferred from phone numbers.

Phone numbers are compared exactly as stored, without trimming or normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.flags import (
    PARENT,
    STUDENT,
    activated_parent,
    has_role,
    is_answer_uploaded,
)
from chalkline.functions.numbers import null_to_zero, sum_columns
from chalkline.operators.activity import resolve_children_by_phone
from chalkline.operators.graphs import connected_components
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import top_k_per_group
from chalkline.sources.tables import Source, load_tables


def parent_child_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Match each parent to a child and school. Rows where ``candidates`` is not 1 need review."""
    tables = load_tables(spark, source)
    parents = tables.users.filter(has_role(PARENT)).select(
        F.col("user_id").alias("parent_id"), "child_phone"
    )
    return lookup_join(
        parents, resolve_children_by_phone(tables), "child_phone", "left"
    ).select("parent_id", null_to_zero("candidates"), "child_id", "school_id")


def parent_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate submissions per school for students with and without an activated parent."""
    tables = load_tables(spark, source)
    child_phones = (
        tables.users.filter(activated_parent()).select("child_phone").distinct()
    )
    students_with_parent = (
        resolve_children_by_phone(tables)
        .join(child_phones, "child_phone")
        .select(F.col("child_id").alias("user_id"), F.lit(True).alias("has_parent"))
    )
    submission_counts = (
        tables.answers.filter(is_answer_uploaded())
        .groupBy(F.col("student_id").alias("user_id"))
        .agg(F.count("*").alias("submissions"))
    )
    return (
        tables.users.filter(has_role(STUDENT))
        .join(students_with_parent, "user_id", "left")
        .join(submission_counts, "user_id", "left")
        .groupBy("school_id", F.col("has_parent").isNotNull().alias("has_parent"))
        .agg(
            F.count("*").alias("students"),
            F.count("submissions").alias("submitting_students"),
            *sum_columns("submissions"),
        )
        .withColumn("submissions_per_student", F.col("submissions") / F.col("students"))
    )


def household_accounts(
    spark: SparkSession, source: Source, max_holders: int = 10
) -> DataFrame:
    """Group accounts into households using connected components over shared phone numbers.

    A number shared by more than ``max_holders`` accounts is treated as a placeholder and ignored.
    The household id is the lowest user id in the household.
    """
    users = load_tables(spark, source).users
    phone_numbers = F.array_distinct(F.array("phone", "child_phone", "bound_phone"))
    user_phones = users.select(
        "user_id", F.explode(phone_numbers).alias("number")
    ).filter("number <> ''")
    # Cap each number at max_holders + 1 rows, which is enough to detect a placeholder.
    edges = (
        top_k_per_group(user_phones, ["number"], [F.asc("user_id")], max_holders + 1)
        .groupBy("number")
        .agg(F.collect_list("user_id").alias("holders"))
        .filter(F.size("holders").between(2, max_holders))
        .select(F.array_min("holders"), F.explode("holders"))
    )
    components = connected_components(edges).toDF("user_id", "component")
    members = (
        users.select("user_id", "role")
        .join(components, "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    households = members.groupBy("component").agg(
        F.min("user_id").alias("household_id"),
        F.count("*").alias("household_size"),
        F.count_if(has_role(STUDENT)).alias("students"),
        F.count_if(has_role(PARENT)).alias("parents"),
    )
    return lookup_join(members, households, "component", spot_in=components).drop(
        "component", "role"
    )
