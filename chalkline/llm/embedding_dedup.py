"""Near-duplicate vector detection using cross-polytope LSH and exact cosine verification."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.arrays import lengths_to_offsets, distinct
from chalkline.llm.batches import content_digest
from chalkline.llm.cross_polytope import HashFamily, tune_hash_family, l2_normalize
from chalkline.llm.links import (
    TileLinks,
    summarize_duplicate_groups,
    group_exact_duplicates,
    link_tiles,
    join_group_results,
    assign_tiles,
)
from chalkline.sources.scratch import materialize_with_cleanup, materialize

_MAX_PROBES = 32


def link_similar_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    *,
    recall: float = 0.999,
    probes: int = 4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_vectors: int = 256,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``cosine``.

    There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability; the hash tables are sized from the
    row count to meet this target. Each vector probes ``probes`` buckets per table. Only ids are
    shuffled at first, and vectors are joined in for buckets with collisions. Oversized buckets
    are split into tiles rather than truncated.

    Returns one row per input row with its id, ``n_links`` (the number of other rows directly
    linked to it), ``component_id`` (the lowest id in its connected component) and ``kept``
    (whether it is the first row of that component).

    Null, empty and zero vectors, and those with null or non-finite values, are never linked.
    Vectors of different dimensions are not linked. Duplicate rows link to each other and get the
    same result. Null ids sort last, and the vector's content digest breaks ties between equal ids.
    Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1 and 0 < probes <= _MAX_PROBES):
        raise ValueError(
            f"need 0 < cosine <= 1, 0 < recall < 1 and 1 to {_MAX_PROBES} probes"
        )
    vector = F.when(_is_finite_nonzero(F.col(vector_column)), F.col(vector_column))
    input_df = embeddings.select(F.col(id_column), vector).toDF("id", "vector")
    input_df = input_df.withColumn("digest", content_digest(F.col("vector")))

    def compute_group_results() -> DataFrame:
        valid_df = input_df.dropna(subset="vector")
        row_count, dimension = valid_df.agg(
            F.count("*"), F.mode(F.size("vector"), True)
        ).first()
        family = tune_hash_family(
            row_count, dimension or 1, cosine, recall, probes, seed
        )
        groups_df = materialize(
            group_exact_duplicates(valid_df, "vector").withColumn(
                "buckets", _lsh_buckets(F.col("vector"), family)
            )
        )
        probes_df = groups_df.select(
            "node", F.posexplode("buckets").alias("visit", "bucket")
        ).select(
            "node",
            "bucket",
            F.lit(True).alias("is_probe"),
            (F.col("visit") % probes == 0).alias("is_target"),
        )
        tiles_df = assign_tiles(probes_df, ["bucket"], F.lit(1), tile_vectors)
        candidates_df = tiles_df.join(
            groups_df.select("node", "copies", "vector", "buckets"), "node"
        )
        find_links = partial(_find_tile_links, family=family, cosine=cosine)
        return summarize_duplicate_groups(
            groups_df, materialize(link_tiles(candidates_df, ["bucket"], find_links))
        )

    return join_group_results(
        input_df.drop("vector"),
        materialize_with_cleanup(embeddings.sparkSession, compute_group_results),
    ).select(F.col("id").alias(id_column), "n_links", "component_id", "kept")


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element propagates null through the predicate.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _lsh_buckets(vector: Column, family: HashFamily) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), family.tables, family.probes), np.int64)
        for length in distinct(lengths):
            length_mask = lengths == length
            values = vectors.filter(length_mask).flatten().to_numpy()
            buckets[length_mask] = family.buckets(values.reshape(-1, length))
        offsets = (
            np.arange(len(vectors) + 1, dtype=np.int32) * family.tables * family.probes
        )
        return pa.ListArray.from_arrays(offsets, buckets.ravel())

    return F.arrow_udf(hash_vectors, "array<long>")(vector)


def _find_tile_links(
    batch: pa.RecordBatch, bounds: np.ndarray, family: HashFamily, cosine: float
) -> TileLinks:
    nodes, bucket, is_probe, is_target = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "bucket", "is_probe", "is_target")
    )
    values = batch["vector"].flatten().to_numpy()
    offsets = lengths_to_offsets(batch["vector"].value_lengths().to_numpy())
    probe_buckets = (
        batch["buckets"].flatten().to_numpy().reshape(-1, family.tables, family.probes)
    )
    for start, end in pairwise(bounds.tolist()):
        tile = slice(start, end)
        vectors = l2_normalize(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        (probes,), (targets,) = is_probe[tile].nonzero(), is_target[tile].nonzero()
        is_similar = (vectors[probes] @ vectors[targets].T >= cosine) & (
            probes[:, None] != targets
        )
        left, right = is_similar.nonzero()
        if len(left):
            pairs = probes[left], targets[right]
            left, right = _filter_first_collisions(
                bucket[start], *pairs, nodes[tile], probe_buckets[tile]
            )
        if len(left):
            yield tile, left, right


def _filter_first_collisions(
    bucket: int,
    left: np.ndarray,
    right: np.ndarray,
    nodes: np.ndarray,
    probe_buckets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs that first collide in this bucket, so each is counted once across all tables."""

    def collides(probe: np.ndarray, target: np.ndarray, table: int) -> np.ndarray:
        return (probe_buckets[probe, table] == probe_buckets[target, table, :1]).any(1)

    current_table = np.argmax(probe_buckets[right[0], :, 0] == bucket)
    for table in range(current_table):
        is_new = ~(collides(left, right, table) | collides(right, left, table))
        left, right = left[is_new], right[is_new]
        if not len(left):
            return left, right
    keep_mask = ~collides(right, left, current_table) | (nodes[left] < nodes[right])
    return left[keep_mask], right[keep_mask]
