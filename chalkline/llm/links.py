"""Shared utilities for similarity joins: bounded-size tiles, link counts and connected components.

A ``node`` is a group of exact duplicates. Node pairs exist only inside a task, one tile at a time.
Each tile emits one count and one edge per linked node, regardless of how many pairs match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.batches import Batches, map_groups
from chalkline.operators.joins import lookup_join
from chalkline.sources.scratch import materialize

# Per tile: its slice of the batch, and the left and right endpoints of its links as tile indices.
TileLinks = Iterator[tuple[slice, np.ndarray, np.ndarray]]


def group_exact_duplicates(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``node`` per ``digest``, with its ``copies``, minimum ``id`` and ``extra_cols``.

    Node ids are nondeterministic, so materialize the result before reusing it.
    """
    return (
        df.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("id"),
            *(F.first(name).alias(name) for name in extra_cols),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def assign_tiles(
    members: DataFrame, keys: Sequence[str], weight: Column, limit: int
) -> DataFrame:
    """Split groups into tiles so that each probe-target pair of a group falls in exactly one tile.

    ``members`` has the group's ``keys``, a ``node`` and the flags ``is_probe`` and ``is_target``.
    Each group becomes a grid with rows of probes and columns of targets, each with a total weight
    of about ``limit``. Groups with no candidate pairs are dropped.
    """
    is_probe = F.col("is_probe")
    is_target = F.col("is_target")
    height = F.col("height")
    width = F.col("width")
    tile = F.col("tile")
    grids = (
        members.groupBy(*keys)
        .agg(
            F.count("*").alias("members"),
            F.ceil(F.sum(F.when(is_probe, weight)) / limit).alias("height"),
            F.ceil(F.sum(F.when(is_target, weight)) / limit).alias("width"),
        )
        .filter((F.col("members") > 1) & (height > 0) & (width > 0))
    )
    row_start = F.pmod(F.xxhash64("node"), height) * width
    col_index = F.pmod(F.xxhash64("node"), width)
    tile_ids = F.array_union(
        F.when(is_probe, F.sequence(row_start, row_start + width - 1)).otherwise(
            F.array()
        ),
        F.when(is_target, F.sequence(col_index, height * width - 1, width)).otherwise(
            F.array()
        ),
    )
    return (
        lookup_join(members, grids, keys)
        .withColumn("tile", F.explode(tile_ids))
        .select(
            *keys,
            "tile",
            "node",
            (is_probe & (tile - tile % width == row_start)).alias("is_probe"),
            (is_target & (tile % width == col_index)).alias("is_target"),
        )
    )


def flag_first_tile_row(
    members: DataFrame, keys: Sequence[str], weight: Column, limit: int
) -> DataFrame:
    """Flag the probes in each group's first row of tiles, and whether the group has more rows."""
    height = F.ceil(F.sum(F.when(F.col("is_probe"), weight)) / limit).alias("height")
    return (
        lookup_join(members, members.groupBy(*keys).agg(height).dropna(), keys)
        .withColumn(
            "is_scout", F.col("is_probe") & (F.xxhash64("node") % F.col("height") == 0)
        )
        .withColumn("is_large", F.col("height") > 1)
        .drop("height")
    )


def prune_connected_members(
    members: DataFrame, keys: Sequence[str], links: DataFrame
) -> DataFrame:
    """Exclude candidate pairs that lie within each group's largest known component.

    The remaining comparisons are split by ``part``: nodes outside the component probe all targets,
    and nodes inside it probe only those outside. Few remain if a group consists of near-duplicates.
    """
    roots = connected_components(links.select("node", "root"))
    with_roots = materialize(
        members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    sizes = with_roots.groupBy(*keys, "root").count()
    largest = sizes.groupBy(*keys).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    in_largest = F.col("root") == F.col("largest")
    part = F.col("part")
    return (
        lookup_join(with_roots, largest, keys)
        .withColumn("part", F.explode(F.lit([0, 1])))
        .withColumn("is_probe", F.col("is_probe") & (in_largest == (part == 1)))
        .withColumn("is_target", F.col("is_target") & ((part == 0) | ~in_largest))
        .drop("root", "largest")
    )


def link_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    find_links: Callable[[pa.RecordBatch, np.ndarray], TileLinks],
) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and tile-local ``root``.

    ``links`` counts matching rows of other nodes. ``find_links`` receives a batch of complete tiles
    and their boundaries, and must report each link only once.
    """

    def summarize_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        all_nodes = batch["node"].to_numpy()
        all_copies = batch["copies"].to_numpy()
        results = []
        for tile_slice, left, right in find_links(batch, bounds):
            nodes = all_nodes[tile_slice]
            copies = all_copies[tile_slice]
            links = np.zeros(len(nodes), np.int64)
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            results.append(
                np.stack([nodes, links, _find_local_roots(nodes, left, right)])[
                    :, links > 0
                ]
            )
        if results:
            yield pa.record_batch(
                list(np.hstack(results)), names=["node", "links", "root"]
            )

    return map_groups(
        tiles, [*keys, "tile"], "node long, links long, root long", summarize_batch
    )


def _find_local_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's connected component within a tile."""
    labels = np.arange(len(nodes))
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        left, right = labels[left], labels[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return min_nodes[labels]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots have no row.

    Each iteration repoints a node from its minimum parent to that parent's own minimum parent, and
    connects its other parents to the minimum one (Liu and Tarjan, 2019). Path lengths halve each
    time, and the star graphs that tiles produce are already converged, so few iterations are needed.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        pairs = pairs.toDF("a", "b", "moved").filter(F.col("a") != F.col("b"))
        endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        return materialize(pairs.groupBy(*endpoints).agg(F.max("moved").alias("moved")))

    edges = normalize_edges(edges.withColumn("moved", F.lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        joined = lookup_join(edges, parents.toDF("root", "above"), "root", "left").join(
            parents, "node"
        )
        is_extra_parent = F.col("root") != F.col("lowest")
        edges = normalize_edges(
            joined.select(
                F.when(is_extra_parent, F.col("lowest")).otherwise(F.col("node")),
                F.coalesce("above", "root"),
                is_extra_parent | F.col("above").isNotNull(),
            )
        )
    return edges.drop("moved")


def summarize_duplicate_groups(
    groups: DataFrame, links: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``n_links`` per copy, ``component_id`` and the ``leads`` flag for each ``digest``.

    ``leads`` marks the component's representative: the group with the minimum id, with ties broken
    by digest.
    """
    groups = groups.select("node", "digest", "copies", "id", *extra_cols)
    roots = connected_components(links.select("node", "root"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = materialize(
        groups.join(link_counts, "node")
        .join(roots, "node", "left")
        .select(
            "node", "id", "digest", "links", F.coalesce("root", "node").alias("root")
        )
    )
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")
    representatives = linked.groupBy("root").agg(F.min(sort_key).alias("leader"))
    resolved = lookup_join(linked, representatives, "root").select(
        "node", "links", "leader"
    )
    return groups.join(resolved, "node", "left").select(
        "digest",
        *extra_cols,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("leader.id", "id").alias("component_id"),
        (F.coalesce("leader.digest", "digest") == F.col("digest")).alias("leads"),
    )


def join_group_results(df: DataFrame, group_results: DataFrame) -> DataFrame:
    """Join group results onto rows with an ``id`` and a ``digest``; unmatched rows are singletons."""
    is_representative = F.col("leads") & F.col("id").eqNullSafe(F.col("component_id"))
    return lookup_join(df, group_results, "digest", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
            "kept": F.col("leads").isNull() | is_representative,
        }
    )
