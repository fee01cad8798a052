"""Tests for top-k, rank and quantile operators, using sorted Python lists as the reference."""

from collections import Counter
from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from chalkline.operators.ranking import exact_quantiles, rank_by_count, top_k_per_group
from tests.support.compare import to_multiset
from tests.support.settings import settings

_random = Random(7)
GROUPS = {
    1: [_random.randrange(-50, 2000) for _ in range(900)],
    2: [40] * 30 + [41],
    3: [5],
    4: list(range(0, 1000, 100)),
}


@pytest.fixture
def values(spark):
    rows = [(group, value) for group, members in GROUPS.items() for value in members]
    return spark.createDataFrame(rows, "group long, value long")


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_below_and_above_window_group_limit_threshold(spark, values, threshold):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_rows = to_multiset(top_k_per_group(values, ["group"], [F.desc("value")], 3))

    assert top_rows == Counter(
        (group, value, rank)
        for group, members in GROUPS.items()
        for rank, value in enumerate(sorted(members, reverse=True)[:3], 1)
    )


def test_ties_share_a_rank(values):
    assert to_multiset(rank_by_count(values, ["group"], "value", "rank")) == Counter(
        (group, value, 1 + sum(other > value for other in members))
        for group, members in GROUPS.items()
        for value in members
    )


@pytest.mark.parametrize("band_width", [1, 100, 10**6])
def test_quantiles_are_exact_for_any_band_width(values, band_width):
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
    }

    result_df = exact_quantiles(values, "group", "value", quantiles, band_width)

    assert sorted(result_df.collect()) == [
        (
            group,
            *(sorted(members)[ceil(q * len(members)) - 1] for q in quantiles.values()),
        )
        for group, members in GROUPS.items()
    ]
