"""Latent semantic analysis of overlapping passages, using a randomised SVD on Spark.

The SVD uses the subspace iteration of Halko, Martinsson and Tropp (2011), followed by their Nystrom
step. The TF-IDF passage matrix is never materialized: each task multiplies its own rows, and Spark
sums the partial products.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from chalkline.llm.batches import SharedBroadcast, iter_text_chunks, reduce_to_array
from chalkline.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    NUM_HASH_BUCKETS,
    HashedWords,
    split_words,
)

# A passage spans two adjacent blocks of words, so consecutive passages overlap by half.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_NOISE_TOLERANCE = 1e-6


def plain_words(texts: list[bytes]) -> HashedWords:
    """Tokenize texts into hashed words, ignoring case and ASCII punctuation."""
    lowered = [
        t if t.isascii() else t.decode(errors="replace").lower().encode() for t in texts
    ]
    return split_words(lowered, PUNCTUATION_SPLIT_TABLE)


class Passages(NamedTuple):
    """Sparse TF-IDF rows. Passage ``i`` spans ``blocks[first_blocks[i]]`` and the next block."""

    blocks: np.ndarray
    first_blocks: np.ndarray
    texts: np.ndarray
    first_words: np.ndarray
    norms: np.ndarray

    def terms(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return the term ID at each word position of the given passages."""
        first_blocks = self.first_blocks[rows]
        return np.hstack([self.blocks[first_blocks], self.blocks[first_blocks + 1]])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage matrix by ``matrix``, whose term rows are already IDF-weighted."""
        sums = matrix.take(self.blocks[:, 0], 0)
        for term_ids in self.blocks.T[1:]:
            sums += matrix.take(term_ids, 0)
        return (sums[self.first_blocks] + sums[self.first_blocks + 1]) / self.norms[
            :, None
        ]

    def add_transposed_times(self, values: np.ndarray, acc: np.ndarray) -> None:
        """Add the transposed passage matrix times ``values`` to ``acc``, without IDF weighting."""
        values = values / self.norms[:, None]
        block_sums = np.zeros((len(self.blocks), values.shape[1]), values.dtype)
        block_sums[self.first_blocks] += values
        block_sums[self.first_blocks + 1] += values
        positions = np.flatnonzero(self.blocks)
        order = positions[np.argsort(self.blocks.ravel()[positions])]
        term_ids = self.blocks.ravel()[order]
        run_starts = find_run_offsets(term_ids)[:-1]
        acc[term_ids[run_starts]] += np.add.reduceat(
            block_sums[order // BLOCK_WORDS], run_starts
        )


class Vocabulary(NamedTuple):
    """The IDF and term ID of each word hash bucket. Term ID 0 means out of vocabulary."""

    idf: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, buckets: np.ndarray, counts: np.ndarray) -> Vocabulary:
        """Build a vocabulary from ascending ``buckets`` and per-bucket corpus word ``counts``."""
        term_ids = np.zeros(NUM_HASH_BUCKETS, np.int32)
        term_ids[buckets] = np.arange(1, len(buckets) + 1)
        num_passages = counts.sum() / PASSAGE_WORDS + 1
        return cls(np.log1p(num_passages / (counts + 1)).astype(np.float32), term_ids)

    def weighted(self, matrix: np.ndarray) -> np.ndarray:
        """Scale each term's row by its IDF and zero the out-of-vocabulary row."""
        return (matrix * np.append(0, self.idf[self.terms > 0])[:, None]).astype(
            np.float32
        )

    def passages(self, words: HashedWords) -> Passages:
        """Split texts into overlapping passages. Norms include out-of-vocabulary words."""
        lengths = np.diff(words.bounds)
        passage_counts = np.maximum(-(-lengths // BLOCK_WORDS) - 1, lengths > 0)
        offsets = lengths_to_offsets(passage_counts + 1)
        positions = concat_ranges(BLOCK_WORDS * offsets[:-1], lengths)
        buckets = words.cells()
        blocks = np.zeros((offsets[-1], BLOCK_WORDS), np.intp)
        weights = np.zeros(blocks.shape, np.float32)
        blocks.ravel()[positions], weights.ravel()[positions] = (
            self.terms[buckets],
            self.idf[buckets],
        )
        sq_norms = np.einsum("ij,ij->i", weights, weights)
        first_blocks = concat_ranges(offsets[:-1], passage_counts)
        norms = np.sqrt(sq_norms[first_blocks] + sq_norms[first_blocks + 1])
        text_ids = np.repeat(np.arange(len(lengths)), passage_counts)
        return Passages(
            blocks,
            first_blocks,
            text_ids,
            BLOCK_WORDS * concat_ranges(0, passage_counts),
            norms,
        )


class LatentSpace(NamedTuple):
    """The leading right singular vectors as columns of ``basis``, and their singular ``values``."""

    basis: np.ndarray
    values: np.ndarray


def latent_space(
    texts: DataFrame,
    vocabulary: Vocabulary,
    rank: int,
    seed: int,
    guide: DataFrame | None = None,
) -> LatentSpace:
    """Compute the truncated SVD of the passages in ``text``, each scaled by its row's ``weight``.

    If given, ``guide`` must have the same columns and replaces ``texts`` in the power iterations,
    which set the starting subspace for the final step. ``texts`` is then scanned only once.
    """
    broadcast_vocabulary = SharedBroadcast(texts.sparkSession, vocabulary)

    def multiply_by_gram_matrix(df: DataFrame, matrix: np.ndarray) -> np.ndarray:
        broadcast_matrix = SharedBroadcast(
            texts.sparkSession, vocabulary.weighted(matrix)
        )

        def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for rows, chunk in iter_text_chunks(batch["text"]):
                passages = broadcast_vocabulary.value.passages(plain_words(chunk))
                weights = (
                    batch["weight"][rows]
                    .to_numpy()[passages.texts, None]
                    .astype(np.float32)
                )
                passages.add_transposed_times(
                    passages.times(broadcast_matrix.value) * weights**2, acc
                )

        product = reduce_to_array(df, accumulate_batch, matrix.shape, np.float32)
        broadcast_matrix.release()
        return vocabulary.weighted(product)

    shape = (vocabulary.terms.max() + 1, rank + _OVERSAMPLING)
    basis = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(
            multiply_by_gram_matrix(texts if guide is None else guide, basis)
        )[0]
    product = multiply_by_gram_matrix(texts, basis)
    broadcast_vocabulary.release()
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    scales = (
        np.where(eigvals > _NOISE_TOLERANCE * np.abs(eigvals).max(), eigvals, np.inf)
        ** -0.5
    )
    basis, singular_values, _ = np.linalg.svd(
        product @ (eigvecs * scales), full_matrices=False
    )
    return LatentSpace(np.ascontiguousarray(basis[:, :rank]), singular_values[:rank])
