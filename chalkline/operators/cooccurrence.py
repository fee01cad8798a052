"""Exact co-occurrence counts for item pairs shared by at least two users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.numbers import indicator
from chalkline.operators.joins import many_to_many_join, lookup_join
from chalkline.sources.scratch import materialize


def count_cooccurring_pairs(user_items: DataFrame) -> DataFrame:
    """Count the ``users`` of each item pair ``first`` < ``second``, keeping pairs with two or more.

    ``user_items`` holds distinct rows of ``user`` and ``item``. An item's anchor (the ``keeper``
    column) is its user with the most items. Users generate candidate pairs only from items they do
    not anchor, so a user with more items than every overlapping user generates none, however many
    items they have. Of the users who share a pair, only the one with the most items can be missed,
    and a single lookup checks for that user.
    """
    item_counts = (
        user_items.groupBy("user")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    user_items = materialize(lookup_join(user_items, item_counts, "user"))
    anchors = user_items.groupBy("item").agg(
        F.max(F.struct("length", "user")).alias("keeper")
    )
    non_anchor_items = (
        lookup_join(user_items, anchors, "item")
        .filter(F.col("user") != F.col("keeper.user"))
        .select("user", "item", "keeper.*")
    )
    first_items, second_items = (
        non_anchor_items.toDF("user", side, f"{side}_length", f"{side}_keeper")
        for side in ("first", "second")
    )
    candidate_pairs = (
        many_to_many_join(first_items, second_items, "user")
        .filter("first < second")
        .drop("user")
    )

    # Only the smaller of two anchors can have both items; otherwise the larger would anchor both.
    probe = F.least(
        *(
            F.struct(
                F.col(f"{side}_length").alias("length"),
                F.col(f"{side}_keeper").alias("user"),
                F.col(other_side).alias("item"),
            )
            for side, other_side in (("first", "second"), ("second", "first"))
        )
    )
    pair_counts = (
        candidate_pairs.groupBy(*candidate_pairs.columns)
        .count()
        .withColumns({"user": probe["user"], "item": probe["item"]})
        .select("first", "second", "count", "user", "item")
    )
    user_count = F.col("count") + indicator(F.col("length").isNotNull())
    probed = lookup_join(
        pair_counts, user_items, ["user", "item"], "left", derived=True
    )
    return probed.select("first", "second", user_count.alias("users")).filter(
        "users > 1"
    )
