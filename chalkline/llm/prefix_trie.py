"""A prefix trie of conversation turns, built by bottom-up aggregation.

From the maximum depth to the root, the conversations that end at each depth are merged with the
totals rolled up from their children. This finalizes the nodes at that depth, including subtree
totals. Their last turn is then stripped, and they are regrouped by parent.

A pass aggregates many depths at once, each subtree in one task, as long as all subtrees stay small.
On skewed data, such as a system prompt shared by a third of all conversations, it falls back to
native Spark aggregation for that depth, so no task ever holds all the children of a hot node.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.numbers import sum_columns
from chalkline.llm.batches import (
    Batches,
    content_digest,
    map_batches,
    map_groups,
    text_or_empty,
)
from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.sources.scratch import materialize_with_cleanup, materialize

ROOT_NODE_ID = bytes(16)
_MIN_SUBTREE_ROWS = 128
_BATCH_ROWS = 2**14


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node_id``."""

    nodes: DataFrame
    ends: DataFrame


class _NodeTotals(NamedTuple):
    conv_id: int
    n_convs: int
    n_ends: int
    n_children: int
    n_leaves: int
    saved_tokens: int


_NODE_COLUMNS = ["node_id", "parent_id", "depth", *_NodeTotals._fields]
_SUBTREE_SCHEMA = (
    "node_id binary, parent_id binary, depth long, conv_id long, n_convs long, n_ends long,"
    " n_children long, n_leaves long, saved_tokens long, path array<binary>, sizes array<long>"
)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    subtree_turns: int = 2**19,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, rooted at the empty prefix.

    ``turns`` has an integer ``conv_id``, a ``turn`` to order by, a ``role`` and a ``text``.
    ``conversations`` may list additional ``conv_id`` values, which end at the root if they have no
    turns. A node's members are the conversations that start with its prefix; prefixes are compared
    by 128-bit hashes. No task aggregates a subtree of more than about ``subtree_turns`` turns.

    Each node has a ``node_id``, ``parent_id`` and ``depth``; ``conv_id`` and ``parent_conv_id``, the
    minimum member ids of the node and its parent; ``n_convs`` members, of which ``n_ends`` end there;
    ``n_children``; and the subtree totals ``n_leaves`` and ``saved_tokens``. The latter counts the
    code points saved by processing each node's last text once for all its members.

    A null ``turn`` sorts first, and ties are broken by role and text. A null role or text is treated
    as empty, and long texts are not truncated. Duplicate rows count as repeated turns. Turns with a
    null ``conv_id`` are dropped. Other columns are ignored, and empty input produces no nodes.
    """
    spark = turns.sparkSession
    paths = materialize_with_cleanup(spark, lambda: _build_paths(turns, conversations))

    def build_nodes() -> DataFrame:
        nodes = union_by_name(_aggregate_bottom_up(paths, subtree_turns)).select(
            *_NODE_COLUMNS
        )
        parents = nodes.filter(F.col("n_children") > 0).select("node_id", "conv_id")
        joined = lookup_join(
            nodes, parents.toDF("parent_id", "parent_conv_id"), "parent_id", "left"
        )
        return joined.select(*_NODE_COLUMNS, "parent_conv_id")

    ends = paths.select("conv_id", F.element_at("path", -1).alias("node_id"))
    return PrefixTrie(materialize_with_cleanup(spark, build_nodes), ends)


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending at each.

    The ids are sorted and serialized in blocks. SHA-256 cannot be parallelized, so a node's blocks
    are then streamed through a single task, which holds one block at a time.
    """
    sorted_ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    blocks = (
        trie.ends.groupBy("node_id", F.shiftright("conv_id", 14).alias("block"))
        .agg(F.array_join(sorted_ids, ",").alias("ids"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "block")
    )
    digests = map_batches(
        blocks.drop("block"), _compute_end_digests, "node_id binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node_id", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` of node ids from the root, and their text ``sizes``."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    message = F.struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    rows = turns.select(conv_id, F.struct(conv_id, "turn"), message).toDF(
        "conv_id", "slot", "said"
    )
    rows = rows.dropna(subset="conv_id")
    # Only shuffle texts that are needed as tiebreakers.
    ties = materialize(rows.groupBy("slot").count().filter(F.col("count") > 1))
    conv_window = Window.partitionBy("conv_id")
    prefix_window = conv_window.orderBy("depth").rowsBetween(
        Window.unboundedPreceding, 0
    )
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "depth", "digest")).over(prefix_window)
        for seed in (1, 2)
    ]
    steps = (
        lookup_join(rows, ties, "slot", "left")
        .select(
            "conv_id",
            "slot.turn",
            F.when(F.col("count") > 1, F.col("said")).alias("tie"),
            content_digest(F.col("said")).alias("digest"),
            F.length("said.text").cast("long").alias("size"),
        )
        .withColumn("depth", F.row_number().over(conv_window.orderBy("turn", "tie")))
        .withColumn("node", F.array(*hashes))
        .select(
            "conv_id",
            F.struct("depth", content_digest(F.col("node")).alias("node"), "size"),
        )
        .toDF("conv_id", "step")
    )
    if conversations is not None:
        steps = union_by_name([steps, conversations.select(conv_id).dropna()])
    sorted_steps = F.sort_array(F.collect_list("step"))
    return steps.groupBy("conv_id").agg(
        F.array_prepend(sorted_steps["node"], ROOT_NODE_ID).alias("path"),
        F.array_prepend(sorted_steps["size"], F.lit(0).cast("long")).alias("sizes"),
    )


def _aggregate_bottom_up(paths: DataFrame, subtree_turns: int) -> Iterator[DataFrame]:
    """Yield the nodes finalized by each pass, deepest first."""
    initial_totals = {
        "n_convs": 1,
        "n_ends": 1,
        "n_children": 0,
        "n_leaves": 0,
        "saved_tokens": 0,
    }
    terminals = materialize(
        _aggregate_by_path(_with_literal_columns(paths, **initial_totals))
    )
    depth, n_rows = terminals.agg(
        F.coalesce(F.max("depth"), F.lit(0)), F.count("*")
    ).first()
    n_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = max(n_rows // n_partitions, _MIN_SUBTREE_ROWS), subtree_turns
    pending, check_skew = terminals, True
    while depth >= 0:
        top = (
            _choose_pass_depth(pending, depth, *limits)
            if depth and check_skew
            else None
        )
        # A hot node's parent is usually hot too, so skip the skew check at the parent's depth.
        check_skew = top is not None or not check_skew
        if top is None:
            top = depth
            nodes = _aggregate_single_depth(pending.filter(F.col("depth") == depth))
        else:
            subtrees = pending.filter(F.col("depth") >= top).select(
                "path", "sizes", *_NodeTotals._fields
            )
            subtrees = subtrees.withColumn("subtree", F.xxhash64(F.get("path", top)))
            nodes = map_groups(
                subtrees,
                ["subtree"],
                _SUBTREE_SCHEMA,
                partial(_aggregate_subtrees, top=top),
            )
        yield (nodes := materialize(nodes))

        depth = top - 1
        rolled_up = _with_literal_columns(
            nodes.dropna(subset="path"), n_ends=0, n_children=1, depth=depth
        )
        pending = terminals.filter(F.col("depth") <= depth).union(
            rolled_up.select(terminals.columns)
        )


def _with_literal_columns(rows: DataFrame, **values: int) -> DataFrame:
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})


def _aggregate_by_path(rows: DataFrame) -> DataFrame:
    """Aggregate the totals to one row per ``path``."""
    return (
        rows.groupBy("path", "sizes")
        .agg(F.min("conv_id").alias("conv_id"), *sum_columns(*_NodeTotals._fields[1:]))
        .withColumn("depth", F.size("path") - 1)
    )


def _aggregate_single_depth(rows: DataFrame) -> DataFrame:
    """Like ``_aggregate_subtrees``, but for a single depth with any number of rows per node."""
    depth = F.col("depth")
    n_reuses = F.col("n_convs") - 1
    return _aggregate_by_path(rows).withColumns(
        {
            "node_id": F.get("path", depth),
            "parent_id": F.get("path", depth - 1),
            "depth": depth.cast("long"),
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "saved_tokens": F.col("saved_tokens") + n_reuses * F.get("sizes", depth),
            "path": F.slice("path", 1, depth),
            "sizes": F.slice("sizes", 1, depth),
        }
    )


def _choose_pass_depth(
    rows: DataFrame, depth: int, max_rows: int, max_turns: int
) -> int | None:
    """Return the shallowest candidate depth up to ``depth`` with no oversized subtree, or None."""
    strides = [2**power - 1 for power in range((depth + 1).bit_length())]
    candidates = {*strides, *(depth - stride for stride in strides)}
    # Subtrees of up to two rows are exempt from the turn limit, however long their paths are.
    is_large = (F.count("*") > max_rows) | (
        (F.count("*") > 2) & (F.sum("depth") > max_turns)
    )
    oversized = (
        rows.withColumn("top", F.explode(F.lit(sorted(candidates))))
        .filter(F.col("top") <= F.col("depth"))
        .groupBy("top", F.get("path", F.col("top")))
        .agg(is_large.alias("is_large"))
        .filter("is_large")
    )
    (max_oversized_depth,) = oversized.agg(F.coalesce(F.max("top"), F.lit(-1))).first()
    return min((top for top in candidates if top > max_oversized_depth), default=None)


def _aggregate_subtrees(batch: pa.RecordBatch, _: np.ndarray, top: int) -> Batches:
    """Compute the nodes of complete subtrees. Nodes at depth ``top`` include their parent's path."""
    pending, records = defaultdict(list), []
    for path, sizes, *counts in zip(
        *(column.to_pylist() for column in batch.columns[:-1])
    ):
        pending[len(path) - 1].append((path, sizes, _NodeTotals(*counts)))

    for depth in range(max(pending), top - 1, -1):
        nodes = {}
        for path, sizes, new in pending.pop(depth):
            if path[depth] in nodes:
                old = nodes[path[depth]][-1]
                new = _NodeTotals(
                    min(old.conv_id, new.conv_id), *map(add, old[1:], new[1:])
                )
            nodes[path[depth]] = path, sizes, new
        for node_id, (path, sizes, totals) in nodes.items():
            saved_tokens = totals.saved_tokens + (totals.n_convs - 1) * sizes[depth]
            totals = totals._replace(
                n_leaves=totals.n_leaves or 1, saved_tokens=saved_tokens
            )
            parent_prefix = (
                (path[:depth], sizes[:depth]) if depth == top else (None, None)
            )
            records.append(
                (
                    node_id,
                    path[depth - 1] if depth else None,
                    depth,
                    *totals,
                    *parent_prefix,
                )
            )
            pending[depth - 1].append(
                (path, sizes, totals._replace(n_ends=0, n_children=1))
            )

    int64, binary = pa.int64(), pa.binary()
    types = [
        binary,
        binary,
        *[int64] * (len(_NODE_COLUMNS) - 2),
        pa.list_(binary),
        pa.list_(int64),
    ]
    yield pa.record_batch(
        list(map(pa.array, zip(*records), types)),
        names=[*_NODE_COLUMNS, "path", "sizes"],
    )


def _compute_end_digests(batches: Batches) -> Batches:
    def hash_blocks(blocks: Iterator[tuple[bytes, str]]) -> str:
        hasher = sha256(next(blocks)[1].encode())
        for _, ids in blocks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (node_id, hash_blocks(blocks))
        for node_id, blocks in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(digests, _BATCH_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), names=["node_id", "ends_sha256"]
        )
