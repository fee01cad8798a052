"""Test that LSH finds similar pairs with high recall and verification removes false positives."""

import numpy as np
import pytest

from chalkline.llm.cross_polytope import (
    tune_hash_family,
    hadamard_transform,
    l2_normalize,
)
from chalkline.llm.embedding_dedup import link_similar_vectors
from chalkline.llm.queries import read_table, similar_embeddings
from tests.llm import brute_force
from tests.llm.corpora import rows_equal_unordered


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "1 AS vector", "2 AS digest", "3 AS kept")


def linked(df, **options):
    return (
        link_similar_vectors(df, **options)
        .select("vec_id", "component_id", "n_links")
        .collect()
    )


def make_vectors_with_similarity(base_vectors, cosine, rng):
    noise = rng.normal(size=base_vectors.shape)
    orthogonal = l2_normalize(
        noise - base_vectors * (noise * base_vectors).sum(1, keepdims=True)
    )
    return cosine * base_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    assert (hadamard_transform(np.eye(8)) == matrix).all()


@pytest.mark.parametrize(("rows", "length"), [(1000, 64), (10**9, 100)])
def test_recall_holds_for_sparse_vectors_at_any_table_size(rows, length):
    rng = np.random.default_rng(5)
    base_vectors = np.eye(length)[rng.integers(length, size=400)]
    family = tune_hash_family(rows, length, 0.95, 0.99, probes=4, seed=0)

    left = family.buckets(base_vectors)
    right = family.buckets(make_vectors_with_similarity(base_vectors, 0.95, rng))

    assert ((left == right[..., :1]) | (right == left[..., :1])).any(
        (1, 2)
    ).mean() >= 0.97
    assert (left[1:] == right[:-1, :, :1]).any((1, 2)).mean() < 0.05


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1000, 64)))
    cosines = np.repeat([0.9501, 0.9499], 500)[:, None]
    rows = list(
        enumerate(
            np.vstack(
                [
                    base_vectors,
                    7 * make_vectors_with_similarity(base_vectors, cosines, rng),
                ]
            ).tolist()
        )
    )

    actual = {
        tuple(row) for row in linked(make_embeddings_df(spark, rows)) if row.n_links
    }

    expected = {row for row in brute_force.cosine_similarity_join(rows, 0.95) if row[2]}
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) == 990


def test_handles_skewed_buckets_chains_and_edge_case_rows(spark, no_broadcast):
    rng = np.random.default_rng(2)
    centroid, chain_start = rng.normal(size=(2, 24))
    cluster = centroid + 0.12 * rng.normal(size=(150, 24))
    angles = np.arange(0, 2, 0.2)[:, None]
    chain = np.cos(angles) * chain_start + np.sin(angles) * np.roll(chain_start, 1)
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, None],
        [1.0, None],
        [float("nan"), 1.0],
    ]
    edge_cases += [[float("inf"), 1.0]] * 2
    edge_cases += [[1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 0.0], [-1.0, -2.0], [3.0]]
    rows = list(
        enumerate(
            [*np.vstack([cluster, chain, cluster[[0] * 40]]).tolist(), *edge_cases]
        )
    )
    rows += [rows[3], (None, rows[4][1]), (None, [5.0, -1.0])]

    actual = linked(make_embeddings_df(spark, rows), recall=0.999999, tile_vectors=40)

    assert rows_equal_unordered(actual, brute_force.cosine_similarity_join(rows, 0.95))


def test_empty_input_returns_no_rows(spark):
    assert linked(make_embeddings_df(spark, [])) == []


def test_sample_embeddings_match_brute_force(spark, sample):
    rows = (
        read_table(spark, sample, "embeddings").select("vec_id", "embedding").collect()
    )
    reference_rows = brute_force.cosine_similarity_join(rows, 0.95)
    expected = [
        (vec_id, degree, root, vec_id == root)
        for vec_id, root, degree in reference_rows
    ]
    assert rows_equal_unordered(similar_embeddings(spark, sample).collect(), expected)
