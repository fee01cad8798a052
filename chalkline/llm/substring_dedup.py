"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

A window is a string of ``length`` bytes. Its anchor (minimizer) is the half-length substring with
the lowest hash, so equal windows have equal anchors. Consecutive windows that share an anchor form
a fragment. This partitions the corpus into collections of short strings that sort independently:

1. Fragments with a unique anchor are filtered out before any text is shuffled.
2. The rest are grouped by anchor. Skewed anchors are split by their surrounding bytes.
3. ``collection_bwt`` sorts the suffixes of each collection column by column, and the longest
   common prefixes identify duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    read_uint64_at,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from chalkline.llm.batches import (
    Batches,
    to_utf8_bytes,
    content_digest,
    map_groups,
    text_or_empty,
    with_computed_columns,
)
from chalkline.llm.collection_bwt import validate_scratch_folder, sort_suffixes
from chalkline.llm.links import group_exact_duplicates
from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    release_shuffles,
    create_scratch_folder,
)

_MAX_WINDOW_LENGTH = 1000
_POSITION_BITS = 16
_BLOCK_WINDOWS = 2**15
_COLLECTION_SYMBOLS = 2**20
_BAND_SHRINK_FACTOR = 4
_FRAGMENTS_SCHEMA = "size long, fragments array<struct<key long, start int, size int, lead int, echo int>>"
_RESULT_SCHEMA = "n_bytes long, spans array<struct<start long, end long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_fragments: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. All
    occurrences are removed, including overlapping ones and those within a single document.
    ``group_fragments`` caps the number of fragments in any group sent to a task. The suffix sorter
    writes to the shared scratch folder. If PyArrow cannot access it, an ``OSError`` is raised
    before any work is done.

    Returns one row per input row with its id, ``n_bytes``, the removed ``spans`` (maximal ranges
    from ``start`` to ``end``, exclusive) and the ``kept`` bytes, which may be cut mid-character.

    Null text is treated as empty, and long texts are not truncated. Rows with the same text are
    duplicates regardless of their ids, which are only passed through. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 2 <= length <= _MAX_WINDOW_LENGTH:
        raise ValueError(f"length must be from 2 to {_MAX_WINDOW_LENGTH}")
    text = text_or_empty(text_column).cast("binary")
    input_df = docs.select(F.col(id_column), content_digest(text), text).toDF(
        "id", "digest", "text"
    )
    repeats = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_repeats(input_df, length, group_fragments)
    )
    release_shuffles(docs.sparkSession)
    joined = lookup_join(input_df, repeats, "digest", "left")
    deduped = with_computed_columns(
        joined,
        _RESULT_SCHEMA,
        _remove_spans,
        F.col("text"),
        F.col("starts"),
        F.col("ends"),
    )
    return deduped.select(F.col("id").alias(id_column), "n_bytes", "spans", "kept")


def _find_repeats(docs: DataFrame, length: int, max_group_size: int) -> DataFrame:
    """Return ``starts`` and ``ends`` of repeated spans per ``digest``, sorted but not merged."""
    spark = docs.sparkSession
    validate_scratch_folder(folder := create_scratch_folder(spark).uri())
    fragmented_docs = with_computed_columns(
        docs, _FRAGMENTS_SCHEMA, _Fragmenter(length), F.col("text")
    )
    texts = materialize(group_exact_duplicates(fragmented_docs, "size", "fragments"))
    release_shuffles(spark)

    fragment_metadata = texts.select("node", F.inline("fragments"))
    candidates = materialize(
        _filter_shared_keys(fragment_metadata.drop("echo"), max_group_size)
    )
    release_shuffles(spark)
    fragments = materialize(_with_fragment_bytes(candidates, texts, docs))
    release_shuffles(spark)

    # Duplicates excluded from the sort: whole texts, and consecutive repeats of a fragment.
    duplicate_texts = texts.filter((F.col("copies") > 1) & (F.col("size") >= length))
    spans = [
        duplicate_texts.select(
            "node", F.lit(0).alias("start"), F.col("size").alias("end")
        ),
        _fragments_to_spans(
            fragment_metadata.filter(F.col("echo") > 0), F.col("size") + F.col("echo")
        ),
    ]
    unskewed_dfs = [fragments.filter(~F.col("crowded"))]
    band_width = length - length // 2 + 1
    while not (skewed_df := fragments.filter("crowded")).isEmpty():
        band_width = -(-band_width // _BAND_SHRINK_FACTOR)
        duplicate_spans, fragments = _split_skewed_keys(
            skewed_df, length, band_width, max_group_size
        )
        spans.append(duplicate_spans)
        unskewed_dfs.append(fragments.filter(~F.col("crowded")))

    find_spans = partial(_find_repeated_spans, length=length, folder=folder)
    collections = union_by_name(unskewed_dfs).select(
        "key", "node", "start", "lead", "bytes"
    )
    spans.append(
        map_groups(collections, ["key"], "node long, start long, end long", find_spans)
    )
    return (
        union_by_name(spans)
        .repartition("node")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        .join(texts.select("node", "digest"), "node")
        .select(
            "digest",
            F.col("spans.start").alias("starts"),
            F.col("spans.end").alias("ends"),
        )
    )


def _fragments_to_spans(fragments: DataFrame, size: Column) -> DataFrame:
    return fragments.select("node", "start", (F.col("start") + size).alias("end"))


def _filter_shared_keys(fragments: DataFrame, max_group_size: int) -> DataFrame:
    """Keep fragments whose ``key`` occurs more than once, and flag skewed keys as ``crowded``."""
    key_counts = fragments.groupBy("key").count().filter(F.col("count") > 1)
    return lookup_join(
        fragments,
        key_counts.select("key", (F.col("count") > max_group_size).alias("crowded")),
        "key",
    )


def _with_fragment_bytes(
    fragments: DataFrame, texts: DataFrame, docs: DataFrame
) -> DataFrame:
    fragments_by_text = (
        fragments.repartition("node")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("key", "start", "size", "lead", "crowded")).alias(
                "wanted"
            )
        )
        .join(texts.select("node", "digest"), "node")
    )
    return (
        docs.drop("id")
        .dropDuplicates(["digest"])
        .join(fragments_by_text, "digest")
        .select("node", "text", F.inline("wanted"))
        .withColumn("bytes", F.substring("text", F.col("start") + 1, F.col("size")))
        .drop("text", "size")
    )


def _split_skewed_keys(
    skewed_df: DataFrame, length: int, band_width: int, max_group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate fragments, and the distinct fragments under finer keys.

    Equal windows have their anchor at the same offset, so each fragment is split into bands of
    ``band_width`` offsets, keyed by the bytes that every window in the band must contain. At a band
    width of one the key is the window itself, so no skew remains after deduplication.
    """
    skewed_df = skewed_df.withColumn("variant", content_digest(F.col("bytes")))
    earliest = F.min(F.struct("node", "start", "lead", "bytes"))
    variants = materialize(
        skewed_df.groupBy("variant")
        .agg(F.count("*").alias("count"), earliest.alias("earliest"))
        .select("variant", "count", "earliest.*")
    )
    duplicates = lookup_join(
        skewed_df, variants.filter(F.col("count") > 1).select("variant"), "variant"
    )

    anchor_offset = F.col("lead")
    last_window = F.length("bytes") - length
    min_offset = F.col("band") * band_width
    max_offset = F.least(min_offset + band_width - 1, F.lit(length - length // 2))
    first = F.greatest(anchor_offset - max_offset, F.lit(0))
    last = F.least(anchor_offset - min_offset, last_window)
    common_bytes = F.substring(
        "bytes", anchor_offset - min_offset + 1, length - max_offset + min_offset
    )
    bands = F.sequence(
        ((anchor_offset - last_window) / band_width).cast("int"),
        (anchor_offset / band_width).cast("int"),
    )
    subfragments = variants.withColumn("band", F.explode(bands)).select(
        F.xxhash64(min_offset, common_bytes).alias("key"),
        "node",
        (F.col("start") + first).alias("start"),
        (anchor_offset - first).alias("lead"),
        F.substring("bytes", first + 1, last - first + length).alias("bytes"),
    )
    return _fragments_to_spans(duplicates, F.length("bytes")), materialize(
        _filter_shared_keys(subfragments, max_group_size)
    )


class _Fragmenter:
    """Splits texts into fragments, each with an anchor ``key``, ``start``, ``size`` and ``lead``.

    ``lead`` is the anchor's offset within the fragment. Periodic text produces consecutive repeats
    of one fragment. Only the first is emitted, and its ``echo`` is the number of additional bytes
    covered by the repeats.
    """

    def __init__(self, length: int) -> None:
        self._length = length
        self._powers: tuple[np.ndarray, ...] = ()

    def __call__(self, texts: list[bytes]) -> pa.Array:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        block_starts = range(0, len(data) - self._length + 1, _BLOCK_WINDOWS)
        blocks = [
            self._block(data, block_start, text_offsets) for block_start in block_starts
        ]
        text_idx, *columns = np.hstack(blocks or [np.zeros((6, 0), np.int64)])
        fragments = pa.StructArray.from_arrays(
            [columns[0], *(column.astype(np.int32) for column in columns[1:])],
            ["key", "start", "size", "lead", "echo"],
        )
        list_offsets = text_idx.searchsorted(np.arange(len(text_offsets))).astype(
            np.int32
        )
        fragment_lists = pa.ListArray.from_arrays(list_offsets, fragments)
        return pa.StructArray.from_arrays(
            [np.diff(text_offsets), fragment_lists], ["size", "fragments"]
        )

    def _block(
        self, data: np.ndarray, block_start: int, text_offsets: np.ndarray
    ) -> np.ndarray:
        length = self._length
        anchor_length = self._length // 2
        if not self._powers:
            bases = GOLDEN_RATIO_64, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
            self._powers = tuple(
                np.full(_BLOCK_WINDOWS + length, base).cumprod() for base in bases
            )
        powers, inverses = self._powers
        data = data[block_start : block_start + _BLOCK_WINDOWS + length - 1]
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
        hashes = (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * inverses[: len(prefix_sums) - anchor_length]

        # Pack the position into the low bits so the sliding minimum also gives the leftmost argmin.
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        num_candidates = length - anchor_length + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        is_boundary = np.ones(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[
            np.clip(
                [text_offsets - block_start, text_offsets - block_start - length + 1],
                0,
                len(minimizers),
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_idx = text_offsets.searchsorted(block_start + boundaries[:-1], "right") - 1
        in_bounds = block_start + boundaries[:-1] + length <= text_offsets[text_idx + 1]
        text_idx = text_idx[in_bounds]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds] + length - 1

        run_offsets = find_run_offsets(
            text_idx,
            ends - starts,
            (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts],
        )
        repeat_lengths = ends[run_offsets[1:] - 1] - ends[run_offsets[:-1]]
        text_idx = text_idx[run_offsets[:-1]]
        starts = starts[run_offsets[:-1]]
        ends = ends[run_offsets[:-1]]
        anchors = (minimizers[starts] & 2**_POSITION_BITS - 1).view(np.int64)
        keys = mix64(hashes[anchors]).view(np.int64)
        starts_in_text = block_start + starts - text_offsets[text_idx]
        return np.stack(
            [
                text_idx,
                keys,
                starts_in_text,
                ends - starts,
                anchors - starts,
                repeat_lengths,
            ]
        )


def _find_repeated_spans(
    batch: pa.RecordBatch, groups: np.ndarray, length: int, folder: str
) -> Batches:
    """Suffix-sort whole fragment groups in bounded-size collections and yield repeated spans."""
    width = max(size for size in range(1, 9) if length % size == 0 and size < length)
    fragments_per_collection = _COLLECTION_SYMBOLS * width // (2 * length)
    boundaries = groups[find_run_offsets(groups[:-1] // fragments_per_collection)]
    for collection in (
        batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
    ):
        fragments = to_utf8_bytes(collection["bytes"])
        offsets = lengths_to_offsets([len(fragment) for fragment in fragments])
        data = b"".join([*fragments, bytes(8)])
        aligned_starts = offsets[:-1] + collection["lead"].to_numpy() % width
        is_repeated = _flag_repeated_windows(
            data, offsets, aligned_starts, length, width, folder
        )

        edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
        fragment_idx = offsets.searchsorted(edges[::2], "right") - 1
        shift = collection["start"].to_numpy()[fragment_idx] - offsets[fragment_idx]
        columns = [
            collection["node"].take(fragment_idx),
            edges[::2] + shift,
            edges[1::2] + shift + length - 1,
        ]
        yield pa.record_batch(columns, names=["node", "start", "end"])


def _flag_repeated_windows(
    data: bytes,
    offsets: np.ndarray,
    aligned_starts: np.ndarray,
    length: int,
    width: int,
    folder: str,
) -> np.ndarray:
    """Return a mask of the byte positions in the fragments where a repeated window starts.

    Symbols are ``width`` bytes wide and aligned to the anchor, so equal windows split identically
    and sort in few rounds. A window is a core of whole symbols plus ``width`` flanking bytes in
    total. Suffixes with the same core sort together, leaving only the flanking bytes to compare.
    """
    symbol_counts = (offsets[1:] - aligned_starts) // width
    fragment_idx = np.repeat(np.arange(len(aligned_starts)), symbol_counts)
    positions = aligned_starts[fragment_idx] + width * concat_ranges(0, symbol_counts)
    symbols = (
        np.unique(read_uint64_at(data, positions, width), return_inverse=True)[1] + 1
    )
    core_length = length - width
    blocks = sort_suffixes(symbols, lengths_to_offsets(symbol_counts), folder)
    starts, matches_previous = map(
        np.concatenate,
        zip(
            *((block.starts, block.common >= core_length // width) for block in blocks)
        ),
    )
    has_duplicate_core = matches_previous | np.roll(matches_previous, -1)
    core_ids = np.cumsum(~matches_previous)[has_duplicate_core]
    starts = starts[has_duplicate_core]
    positions = positions[starts]
    fragment_idx = fragment_idx[starts]

    is_repeated = np.zeros(len(data), bool)
    for prefix_length in range(width):
        window_starts = positions - prefix_length
        in_bounds = (window_starts >= offsets[fragment_idx]) & (
            window_starts + length <= offsets[fragment_idx + 1]
        )
        window_starts = window_starts[in_bounds]
        trailing_bytes = read_uint64_at(
            data, window_starts + prefix_length + core_length, width - prefix_length
        )
        flanking_bytes = trailing_bytes << 8 * prefix_length | read_uint64_at(
            data, window_starts, prefix_length
        )
        is_repeated[
            window_starts[_is_duplicate_in_group(core_ids[in_bounds], flanking_bytes)]
        ] = True
    return is_repeated


def _is_duplicate_in_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Flag values duplicated within their group. Runs of equal values collapse before sorting."""
    run_offsets = find_run_offsets(groups, values)
    groups = groups[run_offsets[:-1]]
    values = values[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    is_duplicate = run_lengths > 1
    runs_per_group = np.diff(find_run_offsets(groups))
    candidate_runs = np.flatnonzero(np.repeat(runs_per_group > 2, runs_per_group))
    order = candidate_runs[np.lexsort((values[candidate_runs], groups[candidate_runs]))]
    runs_per_value = np.diff(find_run_offsets(groups[order], values[order]))
    is_duplicate[order] |= np.repeat(runs_per_value > 1, runs_per_value)
    return np.repeat(is_duplicate, run_lengths)


def _remove_spans(
    texts: list[bytes], all_starts: pa.Array, all_ends: pa.Array
) -> Iterator[tuple]:
    for text, starts, ends in zip(texts, all_starts, all_ends):
        if not starts.is_valid:
            yield len(text), [], text
            continue
        starts, ends = starts.values.to_numpy(), np.maximum.accumulate(
            ends.values.to_numpy()
        )
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts, ends = (
            starts[np.append(0, gaps + 1)].tolist(),
            ends[np.append(gaps, -1)].tolist(),
        )
        deduped_text = b"".join(
            text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
        )
        yield len(text), list(zip(starts, ends)), deduped_text
