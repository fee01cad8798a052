"""Connected components and PageRank, implemented as iterative joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.frames import explode_variants
from chalkline.operators.joins import HotKeys, lookup_join
from chalkline.sources.scratch import eager_checkpoint, materialize

_HOPS = 3
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another in two-column ``edges``.

    A component is labelled with the id of one of its nodes, not necessarily the lowest. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration relabels every node
    as a nearby node with a low hash. The graph shrinks by a constant factor per iteration
    regardless of its shape, so long chains converge in logarithmically many iterations, and
    high-degree nodes are aggregated on the map side.
    """
    edges = edges.toDF("a", "b")
    label_mappings = []
    for iteration in count():
        edges = materialize(
            edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if label_mappings and edges.isEmpty():
            break
        label_mappings.append(materialize(_find_min_hash_nodes(edges, seed=iteration)))
        edges = _relabel_edges(edges, label_mappings[-1])

    # Compose the label mappings in reverse, from the most contracted graph to the original.
    components = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(components)


def _find_min_hash_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the min-hash node on a short walk that follows min-hash neighbours."""

    def node_hash(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    a, b = F.col("a"), F.col("b")
    next_hops = materialize(
        edges.select(explode_variants({"node": a, "next": b}, {"node": b, "next": a}))
        .groupBy("node")
        .agg(F.min_by("next", node_hash("next")).alias("next"))
    )
    min_node = F.when(node_hash("node") < node_hash("met"), F.col("node")).otherwise(
        F.col("met")
    )
    walks = next_hops.withColumn("met", F.col("next"))
    for _ in range(_HOPS - 1):
        walks = lookup_join(
            next_hops, walks.select("node", min_node).toDF("next", "met"), "next"
        )
    return walks.select("node", min_node.alias("component"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for side in ("a", "b"):
        relabelled = lookup_join(
            relabelled, mapping.toDF(side, f"new_{side}"), side, spot_in=edges
        )
    return relabelled.select("new_a", "new_b").toDF("a", "b")


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float = 0.85
) -> DataFrame:
    """Add the weighted PageRank ``score`` after ``steps`` iterations to ``nodes``.

    ``nodes`` is keyed by ``node``. ``edges`` has one row per ``source`` and ``target``, with a
    ``weight``. A dangling node distributes its score evenly over all nodes, so each score is the
    sum of incoming contributions plus a uniform base score. The base score is represented by a null
    sentinel node, so an iteration needs only one join and one aggregation over the edges.
    """
    uniform_prob = 1 / max(nodes.count(), 1)
    weights = materialize(_build_transition_weights(edges, damping, uniform_prob))
    hot_sources = HotKeys(weights, ["source"])
    is_base = F.col("source.node").isNull()

    state = (
        weights.filter(is_base)
        .select("source", F.lit(uniform_prob).alias("amount"))
        .distinct()
    )
    for step in range(1, steps + 1):
        state = (
            hot_sources.join(weights, state)
            .groupBy(F.col("target").alias("source"))
            .agg(F.sum(F.col("amount") * F.col("factor")).alias("amount"))
            .withColumn(
                "amount", F.col("amount") + F.when(is_base, uniform_prob).otherwise(0)
            )
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            state = eager_checkpoint(state)

    base_score = F.coalesce(
        state.filter(is_base).agg(F.max("amount")).scalar(), F.lit(uniform_prob)
    )
    score = base_score + F.coalesce("amount", F.lit(0.0))
    contributions = state.select("source.node", "amount")
    return nodes.join(contributions, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def _build_transition_weights(
    edges: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Compute the transition weight (``factor``) from each ``source`` to each ``target``.

    An edge propagates both its source's base score and its source's incoming contributions. Scores
    sum to 1, so the mass propagated along edges is subtracted from the base score. Node ids are
    wrapped in structs to make the join null-safe.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    damped_weight = F.col("weight") / F.col("total") * damping
    base, source, target = (
        F.struct(node.alias("node"))
        for node in (F.lit(None).cast("long"), F.col("source"), F.col("target"))
    )
    transitions = [
        {"source": src, "target": dst, "factor": factor}
        for src in (source, base)
        for dst, factor in (
            (target, damped_weight),
            (base, -damped_weight * uniform_prob),
        )
    ]
    return (
        lookup_join(edges, out_weights, "source")
        .select(explode_variants(*transitions))
        .groupBy("source", "target")
        .agg(F.sum("factor").alias("factor"))
    )
