"""Recommend catalogue entries that a teacher has not yet assigned but similar teachers have."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import THREE_WEEKS_BEFORE_TERM_END
from chalkline.functions.dates import midnight_ms
from chalkline.operators.activity import get_catalogue_uses
from chalkline.operators.joins import lookup_join
from chalkline.operators.paging import select_row_range
from chalkline.operators.ranking import top_k_per_group
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import Source, load_tables

# Community labels are catalogue entry ids, which are positive, so 0 cannot collide.
_GLOBAL_COMMUNITY = 0
# With this exponent, use count * rarity ** exponent peaks for entries used by 5% of teachers.
_RARITY_EXPONENT = 3


def platform_content_recommendations(
    spark: SparkSession,
    source: Source,
    cut: date = THREE_WEEKS_BEFORE_TERM_END,
    places: int = 10,
) -> DataFrame:
    """Recommend ``places`` new entries to every teacher who used the catalogue before ``cut``.

    Teachers of the same subject and grade use the same entries. Label propagation detects these
    communities from usage alone, in time linear in the number of uses and with no pairwise
    comparisons. Entries are ranked by popularity in the teacher's community, then globally.
    """
    tables = load_tables(spark, source)
    past_assignments = tables.assignments.filter(
        F.col("created_ms").between(1, midnight_ms(cut) - 1)
    )
    uses = materialize(get_catalogue_uses(past_assignments, tables))
    with_community = materialize(
        lookup_join(uses, _detect_teacher_communities(uses), "teacher_id", "left")
    )
    communities = F.array_compact(F.array("circle", F.lit(_GLOBAL_COMMUNITY)))
    memberships = with_community.withColumn("circle", F.explode(communities))

    use_counts = memberships.groupBy("circle", "platform_id").count()
    popularity_order = [F.desc("count"), F.asc("platform_id")]
    rankings = materialize(
        select_row_range(
            use_counts, ["circle"], popularity_order, F.lit(1), F.col("total_rows")
        ).select("circle", "row_no", "platform_id")
    )
    # For a teacher who has used n entries, a ranking's top n + places contain enough unused ones.
    candidate_ranks = (
        memberships.groupBy("teacher_id", "circle")
        .count()
        .withColumn("row_no", F.explode(F.sequence(F.lit(1), F.col("count") + places)))
    )
    is_own_community = F.col("circle") != _GLOBAL_COMMUNITY
    candidates = (
        lookup_join(candidate_ranks, rankings, ["circle", "row_no"], derived=True)
        .join(uses, ["teacher_id", "platform_id"], "left_anti")
        .groupBy("teacher_id", "platform_id")
        .agg(
            F.min(F.when(is_own_community, F.col("row_no"))).alias("in_circle"),
            F.min(F.when(~is_own_community, F.col("row_no"))).alias("overall"),
        )
    )
    candidate_order = [F.asc_nulls_last("in_circle"), F.asc("overall")]
    recommendations = top_k_per_group(
        candidates, ["teacher_id"], candidate_order, places
    )
    return recommendations.select("teacher_id", "place", "platform_id")


def _detect_teacher_communities(uses: DataFrame) -> DataFrame:
    """Seed each teacher with their most informative entry, then run one round of label propagation.

    Each use is a vote weighted by the entry's inverse document frequency (IDF). An entry that
    nearly all teachers use thus has little weight and cannot collapse all communities into one.
    """
    teacher_count = uses.select("teacher_id").distinct().count()
    idf = F.log((teacher_count + 1) / F.col("count"))
    popularity = uses.groupBy("platform_id").count().withColumn("rarity", idf)
    weighted_uses = materialize(lookup_join(uses, popularity, "platform_id"))
    seed_score = F.col("count") * F.col("rarity") ** _RARITY_EXPONENT
    seed_votes = weighted_uses.withColumns(
        {"circle": F.col("platform_id"), "votes": seed_score}
    )
    communities = _top_voted_community(seed_votes, "teacher_id")
    # Sum as decimals so that totals are order-independent and ties are deterministic.
    total_votes = F.sum(F.col("rarity").cast("decimal(18, 12)")).alias("votes")
    for src_key, dst_key in (
        ("teacher_id", "platform_id"),
        ("platform_id", "teacher_id"),
    ):
        votes = (
            lookup_join(weighted_uses, communities, src_key)
            .groupBy(dst_key, "circle")
            .agg(total_votes)
        )
        communities = _top_voted_community(votes, dst_key)
    return communities


def _top_voted_community(votes: DataFrame, key: str) -> DataFrame:
    order = [F.desc("votes"), F.asc("circle")]
    return top_k_per_group(votes, [key], order, 1).select(key, "circle")
