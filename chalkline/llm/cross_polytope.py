"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for cosine similarity.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015).
"""

from __future__ import annotations

from math import ceil, log, log2
from typing import NamedTuple

import numpy as np

from chalkline.llm.arrays import mix64

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 32
# Buckets per vector in each table, high enough that most vectors do not share a bucket.
_BUCKETS_PER_VECTOR = 32
_TRIAL_PAIRS = 1000
_CHUNK_VALUES = 2**17


class HashFamily(NamedTuple):
    """LSH family of ``tables`` tables, each with about ``2 ** bits`` buckets and ``probes`` probes."""

    bits: int
    probes: int
    tables: int = 1
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, probe). Probe 0 is the vector's own bucket."""
        chunk_size = max(_CHUNK_VALUES // vectors.shape[1], 1)
        chunks = (
            l2_normalize(vectors[i : i + chunk_size])
            for i in range(0, len(vectors), chunk_size)
        )
        tables = range(self.tables)
        return np.concatenate(
            [np.stack([self._table(chunk, t) for t in tables], 1) for chunk in chunks]
        )

    def _table(self, vectors: np.ndarray, table: int) -> np.ndarray:
        num_vectors, dim = vectors.shape
        padded_dim = max(2 ** ceil(log2(dim)), _MIN_WIDTH)
        padded = np.zeros((padded_dim, num_vectors), np.float32)
        padded[:dim] = vectors.T
        rng = np.random.default_rng([self.seed, dim, table])

        codes = np.full((num_vectors, 1), rng.integers(2**63), np.uint64)
        costs = np.zeros((num_vectors, 1), np.float32)
        for remaining_bits in range(self.bits, 0, -int(log2(2 * padded_dim))):
            # The last polytope uses only as many axes as the remaining bits require.
            num_axes = min(padded_dim, max(2 ** (remaining_bits - 1), self.probes))
            rotated = _random_rotation(padded, rng)[:num_axes].T
            nearest_axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            coords = np.take_along_axis(rotated, nearest_axes, 1)
            vertices = (2 * nearest_axes + (coords < 0)).astype(np.uint64)
            probe_costs = (np.abs(coords[:, :1]) - np.abs(coords)) ** 2

            codes = (codes[:, :, None] + vertices[:, None]).reshape(num_vectors, -1)
            costs = (costs[:, :, None] + probe_costs[:, None]).reshape(num_vectors, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = mix64(np.take_along_axis(codes, best_probes, 1))
            costs = np.take_along_axis(costs, best_probes, 1)
        return codes.view(np.int64)


def tune_hash_family(
    num_vectors: int, length: int, cosine: float, recall: float, probes: int, seed: int
) -> HashFamily:
    """Choose a family with sparse buckets that reaches ``recall`` for pairs at similarity ``cosine``.

    The per-table collision probability depends only on the angle, so it is estimated from random
    pairs.
    """
    family = HashFamily(
        ceil(log2(_BUCKETS_PER_VECTOR * max(num_vectors, 1))), probes, seed=seed
    )
    left, noise = np.random.default_rng(seed).normal(
        size=(2, _TRIAL_PAIRS, max(length, 2))
    )
    left = l2_normalize(left)
    orthogonal = l2_normalize(noise - left * (noise * left).sum(1, keepdims=True))
    right = cosine * left + (1 - cosine**2) ** 0.5 * orthogonal
    left_buckets = family.buckets(left)[:, 0]
    right_buckets = family.buckets(right)[:, 0]
    collisions = (
        (
            (left_buckets == right_buckets[:, :1])
            | (right_buckets == left_buckets[:, :1])
        )
        .any(1)
        .sum()
    )
    collision_prob = (collisions + 1) / (_TRIAL_PAIRS + 2)
    return family._replace(tables=ceil(log(1 - recall) / log(1 - collision_prob)))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, avoiding overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform to each column in place."""
    dim, num_columns = columns.shape
    for level in range(int(log2(dim))):
        halves = columns.reshape(-1, 2, 2**level * num_columns)
        upper, lower = halves[:, 0], halves[:, 1]
        upper[:], lower[:] = upper + lower, upper - lower
    return columns


def _random_rotation(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for _ in range(_ROTATION_ROUNDS):
        columns = hadamard_transform(
            columns * rng.choice(np.float32([-1, 1]), (len(columns), 1))
        )
    return columns
