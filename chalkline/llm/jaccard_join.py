"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Order shingles by word frequency, rarest first. Similar sets must then share several tokens
   within their short prefixes (prefix filtering), and boilerplate stays out of the prefixes.
2. Use each set's most frequent prefix token as its anchor, so near-duplicates cluster under a few
   anchors. Assign each set to its own anchor and to every other anchor that may contain a match.
3. Split each anchor pair into tiles of bounded size, and join each tile with ``set_relations``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.arrays import GOLDEN_RATIO_64, distinct, mix64
from chalkline.llm.batches import (
    iter_text_chunks,
    content_digest,
    text_or_empty,
    with_computed_columns,
)
from chalkline.llm.links import (
    TileLinks,
    summarize_duplicate_groups,
    group_exact_duplicates,
    link_tiles,
    prune_connected_members,
    join_group_results,
    assign_tiles,
    flag_first_tile_row,
)
from chalkline.llm.set_relations import find_similar_sets
from chalkline.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    HashedWords,
    count_words,
    split_words,
)
from chalkline.operators.joins import lookup_join
from chalkline.operators.key_filters import KeyFilter
from chalkline.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    release_shuffles,
)

# Approximate number of shingles per side of a tile, including a fixed overhead for each set.
_TILE_SHINGLES = 2**19
_SET_OVERHEAD = 1024
_RARITY_BITS = 8
# Extend prefixes by 1 / _PREFIX_EXTENSION of their minimum length. Similar sets must share that
# many extra prefix tokens, which filters out pairs that only share a quoted passage.
_PREFIX_EXTENSION = 4
_ANCHOR_COLUMNS = ("low_anchor", "high_anchor")


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = _TILE_SHINGLES,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Shingles are compared by their 64-bit hashes.

    Returns one row per input row with its id, ``n_shingles``, ``component_id`` (the lowest id in
    its connected component), ``n_links`` (the number of other rows directly linked to it) and
    ``kept`` (whether it is the first row of its component). Counting links is quadratic in the
    number of distinct near-duplicates in a group. With ``count_links=False``, ``n_links`` is
    omitted and the same components are found without comparing sets already known to be connected.

    Null texts and texts with no words have no shingles and are never linked. Long texts are not
    truncated. Duplicate rows link to each other and get the same result. Null ids sort last, and
    the text's content digest breaks ties between equal ids. Other columns are ignored, and empty
    input returns no rows.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    text = text_or_empty(text_column)
    input_df = docs.select(F.col(id_column), content_digest(text), text).toDF(
        "id", "digest", "text"
    )
    weight = F.col("size") + _SET_OVERHEAD

    def compute_links(
        members_df: DataFrame, keys: Sequence[str], sets_df: DataFrame
    ) -> DataFrame:
        tiles_df = assign_tiles(members_df, keys, weight, tile_shingles)
        nodes_df = members_df.select("node").distinct()
        candidates_df = materialize(
            sets_df.select("node", "digest", "copies").join(nodes_df, "node")
        )
        # Most sets have no candidate match, so filter out their texts before the shuffle.
        texts_df = input_df.drop("id").filter(
            KeyFilter(candidates_df.select("digest")).passes("digest")
        )
        tile_members_df = tiles_df.join(candidates_df, "node")
        tile_texts_df = (
            texts_df.dropDuplicates(["digest"])
            .join(tile_members_df, "digest")
            .drop("digest")
        )
        find_links = partial(
            _find_tile_links, width=shingle_words, percent=percent, once=count_links
        )
        links_df = materialize(link_tiles(tile_texts_df, keys, find_links))
        release_shuffles(docs.sparkSession)
        return links_df

    def compute_group_results() -> DataFrame:
        sets_df = materialize(_build_prefix_sets(input_df, shingle_words, percent))
        release_shuffles(docs.sparkSession)
        anchor_pairs_df = materialize(_assign_anchor_pairs(sets_df, percent))
        if count_links:
            return summarize_duplicate_groups(
                sets_df,
                compute_links(anchor_pairs_df, _ANCHOR_COLUMNS, sets_df),
                "size",
            )

        flagged_df = materialize(
            flag_first_tile_row(anchor_pairs_df, _ANCHOR_COLUMNS, weight, tile_shingles)
        )
        links_df = compute_links(
            flagged_df.withColumn("is_probe", F.col("is_scout")),
            _ANCHOR_COLUMNS,
            sets_df,
        )
        if not (large_groups_df := flagged_df.filter("is_large")).isEmpty():
            remaining_df = materialize(
                prune_connected_members(large_groups_df, _ANCHOR_COLUMNS, links_df)
            )
            links_df = links_df.union(
                compute_links(remaining_df, [*_ANCHOR_COLUMNS, "part"], sets_df)
            )
        return summarize_duplicate_groups(sets_df, links_df, "size")

    return join_group_results(
        input_df.drop("text"),
        materialize_with_cleanup(docs.sparkSession, compute_group_results),
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        "component_id",
        *(["n_links"] if count_links else []),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per connected component of ``jaccard_join``, preserving all columns.

    The row with the lowest id is kept, and rows with the same id and text are deduplicated.
    """
    doc_id = F.col(id_column)
    key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id,
        content_digest(text_or_empty(text_column)).alias("digest"),
    )
    keyed_df = docs.select(key, text_column, F.struct("*")).toDF("key", "text", "row")
    components_df = jaccard_join(
        keyed_df, shingle_words, percent, count_links=False, id_column="key"
    )
    deduplicated_df = keyed_df.drop("text").dropDuplicates(["key"])
    return deduplicated_df.join(
        components_df.filter("kept").select("key").distinct(), "key"
    ).select("row.*")


def _words(texts: list[bytes]) -> HashedWords:
    return split_words(texts, WHITESPACE_SPLIT_TABLE)


def _shingle_sets(
    texts: list[bytes], width: int, word_frequencies: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes, rarest first given ``word_frequencies``."""
    words = _words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than the shingle width still forms its own shingle.
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    positions = np.arange(len(words.hashes)) + width * np.repeat(
        np.arange(len(texts)), word_counts
    )
    padded_length = len(words.hashes) + width * len(texts)

    def rolling_polynomial(values: np.ndarray, base: np.integer) -> np.ndarray:
        padded = np.zeros(padded_length + width, base.dtype)
        padded[positions] = values
        result = padded[:padded_length]
        for shift in range(1, width):
            result = result * base + padded[shift : shift + padded_length]
        return result

    hashes = mix64(rolling_polynomial(words.hashes, GOLDEN_RATIO_64))
    if word_frequencies is not None:
        mean_frequency = (
            rolling_polynomial(word_frequencies[words.cells()], np.uint32(1)) // width
        ).astype(np.uint64)
        hashes = mean_frequency << 64 - _RARITY_BITS | hashes >> _RARITY_BITS
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    for start, count in zip(starts.tolist(), shingle_counts.tolist()):
        yield distinct(hashes[start : start + count])


def _build_prefix_sets(docs_df: DataFrame, width: int, percent: int) -> DataFrame:
    """Group identical texts and return the ``size`` and ``prefix`` of each non-empty shingle set."""
    log_counts = np.log1p(count_words(docs_df, _words))
    scale = (2**_RARITY_BITS - 1) / max(log_counts.max(), 1)
    word_frequencies = docs_df.sparkSession.sparkContext.broadcast(
        (log_counts * scale).astype(np.uint8)
    )

    def compute_prefixes(texts: list[bytes]) -> Iterator[tuple]:
        for tokens in _shingle_sets(texts, width, word_frequencies.value):
            max_unmatched = len(tokens) * (100 - percent) // 100
            yield len(tokens), tokens[
                : max_unmatched + 1 + max_unmatched // _PREFIX_EXTENSION
            ].view(np.int64)

    prefixes_df = with_computed_columns(
        docs_df, "size long, prefix array<long>", compute_prefixes, F.col("text")
    )
    return group_exact_duplicates(prefixes_df, "size", "prefix").filter(
        F.col("size") > 0
    )


def _assign_anchor_pairs(sets_df: DataFrame, percent: int) -> DataFrame:
    """Pair each set's own anchor with every anchor that may contain a similar set.

    Sets with a token in their prefix are anchored on that token or a more frequent one. This leaves
    few anchors per token, so sets are joined to anchors here rather than to each other.
    """

    def prefix_extension_sql(size: str) -> str:
        return f"({size}) * {100 - percent} div 100 div {_PREFIX_EXTENSION}"

    min_match_size = f"(size * {percent} + 99) div 100"
    min_overlap = F.expr(
        f"least({prefix_extension_sql(min_match_size)} + 1, {min_match_size})"
    )
    # Positional filter: the largest set size that can match if this token is in the required overlap.
    max_overlap = f"size - greatest(position - {prefix_extension_sql('size')}, 0)"
    max_match_size = F.expr(
        f"({max_overlap}) * {100 + percent} div {percent} - size"
    ).alias("reach")

    postings_df = sets_df.select(
        "node", "size", F.posexplode("prefix").alias("position", "token")
    )
    shared_tokens_df = postings_df.groupBy("token").count().filter(F.col("count") > 1)
    anchored_df = materialize(
        lookup_join(postings_df, shared_tokens_df, "token")
        .repartition("node")
        .groupBy("node", "size")
        .agg(
            F.collect_list(F.struct("count", "token", max_match_size)).alias("entries")
        )
        .filter(F.size("entries") >= min_overlap)
        .select(
            "node", "size", F.array_max("entries")["token"].alias("anchor"), "entries"
        )
        .select("node", "size", "anchor", F.inline("entries"))
        .drop("count")
    )
    release_shuffles(sets_df.sparkSession)

    anchor_stats_df = anchored_df.groupBy("token", F.col("anchor").alias("other")).agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    anchor = F.col("anchor")
    other_anchor = F.col("other")
    return (
        lookup_join(anchored_df, anchor_stats_df, "token")
        .filter(
            (F.col("least_size") <= F.col("reach"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .filter((anchor != other_anchor) | (F.col("members") > 1))
        .groupBy("node", "size", "anchor", "other")
        .count()
        .filter(F.col("count") >= min_overlap)
        .select(
            F.least(anchor, other_anchor).alias("low_anchor"),
            F.greatest(anchor, other_anchor).alias("high_anchor"),
            "node",
            "size",
            (anchor <= other_anchor).alias("is_probe"),
            (anchor >= other_anchor).alias("is_target"),
        )
    )


def _find_tile_links(
    batch: pa.RecordBatch, bounds: np.ndarray, width: int, percent: int, once: bool
) -> TileLinks:
    nodes, low_anchors, high_anchors, is_probe, is_target = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", *_ANCHOR_COLUMNS, "is_probe", "is_target")
    )
    shingle_sets = (
        tokens
        for _, texts in iter_text_chunks(batch["text"])
        for tokens in _shingle_sets(texts, width)
    )
    for start, end in pairwise(bounds):
        tile = slice(start, end)
        tile_sets = [next(shingle_sets) for _ in range(start, end)]
        if matches_by_probe := dict(
            find_similar_sets(tile_sets, is_probe[tile], percent)
        ):
            left = np.repeat(
                list(matches_by_probe),
                [len(matches) for matches in matches_by_probe.values()],
            )
            right = np.concatenate(list(matches_by_probe.values()))
            keep_mask = is_target[tile][right]
            if once and low_anchors[start] == high_anchors[start]:
                # Pairs with the same anchor are found in both directions, so keep only one.
                keep_mask &= nodes[tile][left] < nodes[tile][right]
            yield tile, left[keep_mask], right[keep_mask]
