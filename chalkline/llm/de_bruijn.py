"""A single task's partition of a weighted, word-level de Bruijn graph.

In the graph of order k, an edge is a k-gram weighted by its count. It connects the node for its
first k - 1 words to the node for its last k - 1. Every text segment ends with an end marker, so the
edge to that marker corrects a node's outflow for the segments that end there.

Paths are serialized as text, one per line. Buckets are assigned by minimizer, as in Chikhi, Limasset
and Medvedev, "Compacting de Bruijn graphs from sequencing data quickly and in low memory" (2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from chalkline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from chalkline.llm.words import HashedWords, hash_words

# Delimiters never appear inside a word, so the first one also serves as the end marker.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEGMENT_DELIMITERS + ascii_uppercase.encode(),
    b"." * len(_SEGMENT_DELIMITERS) + ascii_lowercase.encode(),
)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LEVELS_PER_DOUBLING = 4
_PATHS_PER_TEXT = 256


def as_paths(text: bytes) -> bytes:
    """Normalize a text and split it into one segment per line, each followed by the end marker."""
    words = text.translate(_NORMALIZATION_TABLE).replace(b".", b" . ").split()
    return b" ".join([*words, b". "]).replace(b". ", b".\n")


class Spans(NamedTuple):
    """Weighted ranges of consecutive words within a ``Paths`` instance."""

    starts: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray

    def take(self, indexer: np.ndarray) -> Spans:
        return Spans(self.starts[indexer], self.lengths[indexer], self.weights[indexer])


class Paths:
    """Word sequences parsed from texts, one per line. Each line inherits the weight of its text."""

    def __init__(self, texts: Sequence[bytes], weights: ArrayLike) -> None:
        self._data = b"".join(texts)
        chars = np.frombuffer(self._data, np.uint8)
        ends = np.flatnonzero((chars == ord(" ")) | (chars == ord("\n")))
        self._offsets = np.append(0, ends + 1)
        starts = self._offsets[:-1]
        line_bounds = np.append(0, np.flatnonzero(chars[ends] == ord("\n")) + 1)
        self.words = HashedWords(
            hash_words(self._data + bytes(8), starts, ends - starts), line_bounds
        )
        self.is_mark = chars[starts] == ord(".")
        text_bounds = np.searchsorted(
            self._offsets[line_bounds], lengths_to_offsets(list(map(len, texts)))
        )
        self._weights = np.repeat(np.asarray(weights, np.int64), np.diff(text_bounds))

    def edges(self, order: int) -> Spans:
        """Return all n-grams of ``order`` words in sequence. A shorter segment yields one edge."""
        line_lengths = np.diff(self.words.bounds)
        edge_counts = np.maximum(line_lengths - order + 1, line_lengths > 1)
        lengths = np.minimum(line_lengths, order).repeat(edge_counts)
        weights = self._weights.repeat(edge_counts)
        return Spans(
            concat_ranges(self.words.bounds[:-1], edge_counts), lengths, weights
        )

    def hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of the words in each span."""
        prefix_sums, inverse_powers = self._running_hashes
        return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
            starts
        ]

    def merged(self, spans: Spans) -> Spans:
        """Deduplicate spans with the same words, summing their weights."""
        hashes = self.hash(spans.starts, spans.lengths)
        sort_idx = np.argsort(hashes)
        bounds = find_run_offsets(hashes[sort_idx])
        unique_idx = sort_idx[bounds[:-1]]
        weights = np.diff(lengths_to_offsets(spans.weights[sort_idx])[bounds])
        return Spans(spans.starts[unique_idx], spans.lengths[unique_idx], weights)

    def texts(
        self, spans: Spans, line_bounds: np.ndarray, texts: np.ndarray
    ) -> pa.Array:
        """Serialize the spans in order.

        ``line_bounds`` and ``texts`` are offsets into ``spans`` that delimit lines and output texts.
        """
        _, offsets, data = self._spellings.take(
            concat_ranges(spans.starts, spans.lengths)
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64)[lengths_to_offsets(spans.lengths)]
        chars = np.frombuffer(data, np.uint8).copy()
        chars[offsets[line_bounds[1:]] - 1] = ord("\n")
        return _to_binary_array(offsets[texts], chars).cast(pa.binary())

    def phrases(self, spans: Spans) -> pa.Array:
        """Return the words of each span, joined by spaces."""
        span_bounds = np.arange(len(spans.starts) + 1)
        return pc.binary_slice(self.texts(spans, span_bounds, span_bounds), 0, -1)

    @cached_property
    def _spellings(self) -> pa.Array:
        return _to_binary_array(self._offsets, self._data.replace(b"\n", b" "))

    @cached_property
    def _running_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = self.words.hashes
        powers, inverse_powers = (
            np.full(len(hashes), base).cumprod()
            for base in (GOLDEN_RATIO_64, _GOLDEN_RATIO_INVERSE)
        )
        return np.append(np.uint64(0), (hashes * powers).cumsum()), inverse_powers


def _to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class EdgePartitioner:
    """Assigns each edge to a bucket by the minimizer (rarest word) of its source node.

    This colocates a node's outgoing edges. The exception is a *hot* node, whose words are all
    frequent enough to fill a bucket. Its edges are bucketed by their own hashes to avoid skew, so
    its flow must be aggregated across buckets afterwards.
    """

    def __init__(self, word_counts: np.ndarray, count: int) -> None:
        self._count = count
        self._levels = self._level(word_counts)
        self._crowded = self._level(word_counts.sum() / count / 2)

    def anchors(self, paths: Paths, nodes: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each node's minimizer and whether the node is hot."""
        levels = self._levels[paths.words.cells()]
        ranks = levels.astype(np.uint64) << 56 | paths.words.hashes >> 8
        minimizers = nodes.starts
        min_ranks = ranks[nodes.starts]
        for shift in range(1, nodes.lengths.max(initial=0)):
            positions = nodes.starts + np.minimum(shift, nodes.lengths - 1)
            word_ranks = ranks[positions]
            minimizers = np.where(word_ranks < min_ranks, positions, minimizers)
            min_ranks = np.minimum(min_ranks, word_ranks)
        return minimizers, levels[minimizers] > self._crowded

    def deal(self, paths: Paths, order: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Split paths where their edges change bucket, and return the bucket ids, weights and texts."""
        edges = paths.edges(order)
        nodes = edges._replace(lengths=np.minimum(edges.lengths, order - 1))
        minimizers, is_hot = self.anchors(paths, nodes)
        partition_keys = paths.words.hashes[minimizers]
        partition_keys[is_hot] = paths.hash(edges.starts[is_hot], edges.lengths[is_hot])
        bucket_by_position = np.zeros(len(paths.is_mark), np.int64)
        bucket_by_position[edges.starts] = (partition_keys >> 16) % self._count

        run_bounds = find_run_offsets(minimizers, partition_keys)
        first_edges = edges.take(run_bounds[:-1])
        runs = paths.merged(
            first_edges._replace(lengths=first_edges.lengths + np.diff(run_bounds) - 1)
        )
        runs = runs.take(
            np.argsort(bucket_by_position[runs.starts] << 20 | runs.weights % 2**20)
        )
        buckets = bucket_by_position[runs.starts]
        text_bounds = find_run_offsets(buckets, runs.weights)
        line_bounds = np.arange(len(buckets) + 1)
        return (
            buckets[text_bounds[:-1]],
            runs.weights[text_bounds[:-1]],
            paths.texts(runs, line_bounds, text_bounds),
        )

    @staticmethod
    def _level(counts: np.ndarray) -> np.ndarray:
        return (np.log2(counts + 1) * _LEVELS_PER_DOUBLING).astype(np.uint8)


class DeBruijnGraph:
    """The distinct edges of a set of paths, each with its total weight."""

    def __init__(self, paths: Paths, order: int) -> None:
        self.paths, self.order = paths, order
        self.edges = paths.merged(paths.edges(order))
        self._ends_piece = paths.is_mark[self.edges.starts + self.edges.lengths - 1]

    def flows(self, width: int) -> Spans:
        """Return the n-grams of ``width`` words with the partial counts from this graph's edges.

        Each edge contributes its weight to its prefix. The last edge of a segment has no successor,
        so it also contributes to the n-grams that start later within it.
        """
        if width == self.order:
            return self.edges.take(~self._ends_piece)
        ngrams_per_edge = np.where(
            self._ends_piece, np.maximum(self.edges.lengths - width, 0), 1
        )
        starts = concat_ranges(self.edges.starts, ngrams_per_edge)
        weights = self.edges.weights.repeat(ngrams_per_edge)
        return self.paths.merged(Spans(starts, np.full(len(starts), width), weights))

    def compacted(self, order: int) -> tuple[np.ndarray, pa.Array]:
        """Return the weights and texts of the non-branching paths, as input to a graph of ``order``.

        If ``order`` is lower than this graph's, each path omits the trailing words that belong to
        its successors, unless it ends a segment.
        """
        heads, positions = self._unary_paths()
        sort_idx = np.lexsort((heads * len(heads) + positions, self.edges.weights))
        edges = self.edges.take(sort_idx)
        line_bounds = find_run_offsets(heads[sort_idx])
        last_idx = line_bounds[1:] - 1
        lengths = np.ones(len(heads), np.int64)
        lengths[last_idx] = np.where(
            self._ends_piece[sort_idx[last_idx]], edges.lengths[last_idx], order
        )
        text_bounds = line_bounds[
            find_run_offsets(
                edges.weights[last_idx], np.arange(len(last_idx)) // _PATHS_PER_TEXT
            )
        ]
        serialized = self.paths.texts(
            edges._replace(lengths=lengths), line_bounds, text_bounds
        )
        return edges.weights[text_bounds[:-1]], serialized

    def _unary_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's path head and position in that path. Cycles are not compacted."""
        predecessors = self._previous_edges()
        successors = np.full(len(predecessors), -1)
        successors[predecessors[predecessors >= 0]] = np.flatnonzero(predecessors >= 0)
        heads = np.arange(len(predecessors))
        positions = np.zeros(len(predecessors), np.int64)
        frontier = heads[predecessors < 0]
        while len(frontier := frontier[successors[frontier] >= 0]):
            parents, frontier = frontier, successors[frontier]
            heads[frontier], positions[frontier] = (
                heads[parents],
                positions[parents] + 1,
            )
        return heads, positions

    def _previous_edges(self) -> np.ndarray:
        """Return each edge's predecessor, or -1 if it has none.

        Only a node's sole outgoing edge can have one: the incoming edge that supplies all its weight.
        """
        starts, lengths, weights = self.edges
        sources = self.paths.hash(starts, np.minimum(lengths, self.order - 1))
        by_source = np.argsort(sources)
        node_bounds = find_run_offsets(sources[by_source])
        sole_out_edges = by_source[node_bounds[:-1][np.diff(node_bounds) == 1]]

        in_edges = np.flatnonzero(~self._ends_piece)
        targets = self.paths.hash(starts[in_edges] + 1, lengths[in_edges] - 1)
        match_idx = (
            pc.index_in(targets, pa.array(sources[sole_out_edges]))
            .fill_null(-1)
            .to_numpy()
        )
        in_edges = in_edges[match_idx >= 0]
        out_edges = sole_out_edges[match_idx[match_idx >= 0]]
        has_same_weight = weights[in_edges] == weights[out_edges]
        predecessors = np.full(len(starts), -1)
        predecessors[out_edges[has_same_weight]] = in_edges[has_same_weight]
        return predecessors
