"""Exact Jaccard similarity join within one tile, with index-level and answer-level skipping.

The algorithm follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017). Thresholds are integer percentages, so every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from chalkline.llm.arrays import lengths_to_offsets, distinct, concat_ranges


class BlockIndex:
    """Inverted index from tokens to sets, with postings blocked by set size and sorted by position.

    Tokens are ordered by ascending frequency. Those that occur in only one set come first and can
    never match, so they occupy positions but are not stored.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        _, token_ids, freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        rank = np.empty_like(freqs)
        rank[np.argsort(freqs.astype(np.uint16), kind="stable")] = np.arange(len(freqs))
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        entries = np.sort((set_ids << 32 | rank[token_ids])[freqs[token_ids] > 1])
        set_ids = entries >> 32
        self._tokens = entries & 0xFFFFFFFF

        self.shared = np.bincount(set_ids, minlength=len(sets))
        self._bounds = lengths_to_offsets(self.shared)
        self._block_sizes, block_ids = np.unique(self.sizes, return_inverse=True)
        self._block_span = self.sizes.max()
        self._list_span = self._block_span * len(self._block_sizes)
        positions = concat_ranges(self.sizes - self.shared, self.shared)
        keys = (
            self._tokens * self._list_span
            + block_ids[set_ids] * self._block_span
            + positions
        )
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._owners = set_ids[order]
        self._marks = np.zeros(len(freqs), bool)

    def tokens(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def candidates(self, set_id: int, percent: int) -> np.ndarray:
        """Return the sets that pass the prefix, length and position filters.

        All sets in a block require the same minimum overlap, so once an entry fails the position
        filter, the rest of the block fails too and is skipped.
        """
        size = self.sizes[set_id]
        tokens = self.tokens(set_id)
        min_overlap = -(-percent * (size + self._block_sizes) // (100 + percent))
        blocks = np.flatnonzero(
            min_overlap <= np.minimum(len(tokens), self._block_sizes)
        )
        prefix_lens = len(tokens) - min_overlap[blocks] + 1
        block_ids = np.repeat(blocks, prefix_lens)
        starts = (
            tokens[concat_ranges(0, prefix_lens)] * self._list_span
            + block_ids * self._block_span
        )
        return distinct(
            self._owners_in(starts, (self._block_sizes - min_overlap + 1)[block_ids])
        )

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Count the indexed tokens the set shares with each of ``other_ids``, scanning each fully."""
        self._marks[self.tokens(set_id)] = True
        hits = self._marks[
            self._tokens[concat_ranges(self._bounds[other_ids], self.shared[other_ids])]
        ]
        self._marks[self.tokens(set_id)] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.shared[other_ids])[:-1], dtype=np.int64
        )

    def gains(self, set_id: int, base_id: int) -> np.ndarray:
        """For every set, count its tokens that are in set ``set_id`` but not in set ``base_id``."""
        extra_tokens = np.setdiff1d(
            self.tokens(set_id), self.tokens(base_id), assume_unique=True
        )
        matching_ids = self._owners_in(extra_tokens * self._list_span, self._list_span)
        return np.bincount(matching_ids, minlength=len(self.sizes))

    def _owners_in(self, starts: np.ndarray, spans: np.ndarray | int) -> np.ndarray:
        first = self._keys.searchsorted(starts)
        return self._owners[
            concat_ranges(first, self._keys.searchsorted(starts + spans) - first)
        ]


def find_similar_sets(
    sets: list[np.ndarray], is_probe: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probes, each with all other sets at least ``percent`` similar. Sets must be non-empty.

    Only pivot sets query the index. A pivot's neighbors derive their overlaps incrementally from the
    pivot's, using the few tokens in which they differ. Jaccard distance is a metric, so widening the
    pivot's search radius by the maximum neighbor distance finds all of their matches.
    """
    index = BlockIndex(sets)
    neighbor_percent = max(percent, 101 - percent)
    search_percent = percent + neighbor_percent - 100

    def is_similar(
        threshold: int, set_id: int, other_ids: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        union = index.sizes[set_id] + index.sizes[other_ids] - overlap
        return (100 * overlap >= threshold * union) & (other_ids != set_id)

    pending = is_probe & (100 * index.shared >= percent * index.sizes)
    for pivot in np.flatnonzero(pending):
        if not pending[pivot]:
            continue
        pending[pivot] = False
        candidates = index.candidates(pivot, search_percent)
        overlap = index.overlaps(pivot, candidates)
        yield pivot, candidates[is_similar(percent, pivot, candidates, overlap)]
        for neighbor in candidates[
            is_similar(neighbor_percent, pivot, candidates, overlap)
            & pending[candidates]
        ]:
            pending[neighbor] = False
            delta = index.gains(neighbor, pivot) - index.gains(pivot, neighbor)
            yield neighbor, candidates[
                is_similar(percent, neighbor, candidates, overlap + delta[candidates])
            ]
