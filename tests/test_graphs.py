"""Check connected components, PageRank and co-occurrence counts against brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from chalkline.operators.cooccurrence import count_cooccurring_pairs
from chalkline.operators.graphs import connected_components, page_rank


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *[(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)],
        *[(3000, 3000), (3001, None)],
    ]

    nodes_by_component = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component[row.component].add(row.node)

    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(range(1000, 1300)),
        {2000, 2001, 2002},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("steps", [0, 1, 7])
def test_page_rank_matches_reference_implementation(spark, steps):
    nodes = range(7)
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (2, 3, 2), (4, 3, 1), (5, 0, 1)]
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(steps):
        contributions = Counter()
        for node in nodes:
            weights = {dst: weight for src, dst, weight in edges if src == node}
            weights = weights or dict.fromkeys(nodes, 1)
            for dst, weight in weights.items():
                contributions[dst] += scores[node] * weight / sum(weights.values())
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    ranks_df = page_rank(
        spark.range(len(nodes)).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
        steps,
    )

    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize(
    "lengths", [[35, 30, 12, 6, 5, 4, 4, 3, 2, 1], [9] * 30, [40] * 3]
)
def test_cooccurrence_counts_match_brute_force(spark, no_broadcast, lengths):
    rng = Random(3)
    item_lists = [rng.sample(range(40), length) for length in lengths]
    interactions = [
        (user, item) for user, items in enumerate(item_lists) for item in items
    ]
    pair_counts = Counter(
        pair for items in item_lists for pair in combinations(sorted(items), 2)
    )

    actual_df = count_cooccurring_pairs(
        spark.createDataFrame(interactions, "user long, item long")
    )

    assert sorted(actual_df.collect()) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )


def test_cooccurrence_avoids_self_join_on_skewed_user(spark):
    items_df = spark.range(200_000)
    skewed_user_df = items_df.selectExpr("-1L AS user", "id AS item")
    two_item_users_df = items_df.selectExpr("id DIV 2 AS user", "id AS item")

    actual_df = count_cooccurring_pairs(skewed_user_df.union(two_item_users_df))

    assert actual_df.groupBy("users").count().collect() == [(2, 100_000)]
