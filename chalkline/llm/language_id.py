"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored as bit slices, one bit per language, so a single lookup returns a bitmask
of all languages that contain an n-gram.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.llm.arrays import lengths_to_offsets, find_run_offsets
from chalkline.llm.batches import (
    Batches,
    SharedBroadcast,
    iter_text_chunks,
    map_batches,
    reduce_to_array,
    text_or_empty,
    with_computed_columns,
)
from chalkline.sources.scratch import materialize, scratch_scope

UNDETERMINED_LANGUAGE = "und"

_NGRAM_ORDERS = (1, 3, 5)
_FILTER_INDEX_BITS = 22
# Odd 32-bit multipliers: one for the polynomial n-gram hash, and one per Bloom hash function.
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOOM_HASH_MULTIPLIERS = (np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
_MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)
_MAX_BUFFERED_NGRAMS = 2**21


class LanguageFilters(NamedTuple):
    """Bloom filters of 512 KB each. ``languages[i]`` uses bit ``i % 8`` of ``planes[i // 8]``."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray


def train_language_filters(
    labelled_df: DataFrame,
    *,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.3,
    most_languages: int = 256,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageFilters:
    """Count the n-grams in all labelled texts and build a Bloom filter for each language.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_frequency``, and at least ``min_ratio`` times its highest relative frequency in any
    language. The first threshold bounds the filter's fill ratio for any corpus; the second excludes
    quotations from other languages.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    Raises ``ValueError`` if there are more than ``most_languages`` distinct labels, which bounds
    the broadcast size.
    """
    training_df = labelled_df.select(
        F.col(label_column).cast("string"), text_or_empty(text_column)
    )
    training_df = training_df.toDF("lang", "text").dropna(subset="lang")
    with scratch_scope():
        counts_df = materialize(
            map_batches(
                training_df, _count_ngrams, "lang string, gram long, count long"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
        )
        totals = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
        totals = totals.orderBy(F.desc("total"), "lang").take(most_languages + 1)
        if len(totals) > most_languages:
            raise ValueError(
                f"{label_column} has more than {most_languages} different values"
            )
        languages = [row.lang for row in totals]
        if not languages:
            return LanguageFilters([], np.zeros((0, 0), np.uint8), np.zeros(0))

        lang_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
        frequency = F.col("count") / F.lit([row.total for row in totals])[lang_index]
        selected_ngrams_df = (
            counts_df.select(
                "gram", lang_index.alias("number"), frequency.alias("rate")
            )
            .withColumn("best", F.max("rate").over(Window.partitionBy("gram")))
            .filter(
                F.col("rate")
                >= F.greatest(F.col("best") * min_ratio, F.lit(min_frequency))
            )
            .select("gram", "number")
        )
        shape = (-(-len(languages) // 8), 2**_FILTER_INDEX_BITS)
        planes = reduce_to_array(
            selected_ngrams_df, _insert_ngrams, shape, np.uint8, "bitwise_or"
        )

    set_bits = np.concatenate(
        [np.bincount(plane, minlength=256) @ _MASK_BITS for plane in planes]
    )
    fill_ratios = set_bits[: len(languages)] / 2**_FILTER_INDEX_BITS
    return LanguageFilters(
        languages, planes, fill_ratios ** len(_BLOOM_HASH_MULTIPLIERS)
    )


def identify_languages(
    docs_df: DataFrame, filters: LanguageFilters, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language that best matches each text's n-grams, and its ``score``.

    The score is the fraction of n-grams matched, from 0 to 1, corrected for the filter's false
    positive rate. Texts are not truncated, and each row is scored independently. Ties go to the
    language with more training text. A text that is null or has no letters gets ``und`` and 0, as
    does every text if ``filters`` has no languages. Existing ``lang_pred`` and ``score`` columns
    are replaced, all other columns pass through, and empty input returns no rows.
    """
    broadcast_filters = SharedBroadcast(docs_df.sparkSession, filters)
    return with_computed_columns(
        docs_df,
        "lang_pred string, score double",
        lambda texts: _predict_languages(texts, broadcast_filters.value),
        text_or_empty(text_column),
    )


def _predict_languages(
    texts: list[bytes], filters: LanguageFilters
) -> list[tuple[str, float]]:
    if not filters.languages:
        return [(UNDETERMINED_LANGUAGE, 0.0)] * len(texts)
    mask_counts = np.zeros((len(filters.planes), len(texts) * 256), np.int64)
    for hashes, text_ids in _hash_ngrams(texts):
        first_indices, second_indices = _cells(hashes)
        for plane_counts, plane in zip(mask_counts, filters.planes):
            language_masks = plane[first_indices] & plane[second_indices]
            plane_counts += np.bincount(
                text_ids * 256 + language_masks, minlength=len(plane_counts)
            )
    mask_counts = mask_counts.reshape(len(mask_counts), len(texts), 256)
    totals = mask_counts[0].sum(1, keepdims=True)
    hits = np.hstack(mask_counts @ _MASK_BITS)[:, : len(filters.languages)]
    fp_rates = filters.false_positive_rates
    scores = np.clip((hits / np.maximum(totals, 1) - fp_rates) / (1 - fp_rates), 0, 1)
    return [
        (
            (filters.languages[text_scores.argmax()], text_scores.max())
            if any(map(str.isalpha, text.decode(errors="replace")))
            else (UNDETERMINED_LANGUAGE, 0.0)
        )
        for text, text_scores in zip(texts, scores)
    ]


def _hash_ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their source text indices for each n-gram order.

    Texts are lowercased, and each run of characters other than letters and combining marks is
    collapsed to a single space.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    translation_table = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(translation_table):
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        translation_table[code_point] = ord(
            chr(code_point).lower()[0] if is_letter else " "
        )
    code_points = translation_table[code_points]

    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    lengths = [len(text) for text in padded]
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep_mask]
    code_points = hashes = code_points[keep_mask]
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        if order in _NGRAM_ORDERS:
            start_text_ids = text_ids[: len(hashes)]
            is_valid = (
                start_text_ids == text_ids[order - 1 :]
                if order > 1
                else hashes != ord(" ")
            )
            yield hashes[is_valid], start_text_ids[is_valid]
        hashes = hashes[:-1] * _NGRAM_HASH_MULTIPLIER + code_points[order:]


def _cells(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        (hashes * factor >> 32 - _FILTER_INDEX_BITS).astype(np.intp)
        for factor in _BLOOM_HASH_MULTIPLIERS
    ]


def _insert_ngrams(planes: np.ndarray, batch: pa.RecordBatch) -> None:
    plane_indices, bit_offsets = np.divmod(batch["number"].to_numpy(), 8)
    for filter_indices in _cells(batch["gram"].to_numpy().astype(np.uint32)):
        np.bitwise_or.at(
            planes, (plane_indices, filter_indices), (1 << bit_offsets).astype(np.uint8)
        )


def _count_ngrams(batches: Batches) -> Batches:
    """Yield partial counts by language and n-gram, pre-aggregated in a bounded buffer."""
    buffers, num_buffered = defaultdict(list), 0

    def flush_buffers() -> Batches:
        while buffers:
            lang, chunks = buffers.popitem()
            entries = np.sort(np.concatenate(chunks))
            run_starts = find_run_offsets(entries >> 31)[:-1]
            counts = np.add.reduceat(entries & 2**31 - 1, run_starts)
            columns = [
                pa.repeat(lang, len(run_starts)),
                entries[run_starts] >> 31,
                counts,
            ]
            yield pa.record_batch(columns, names=["lang", "gram", "count"])

    for batch in batches:
        for lang in batch["lang"].unique():
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for hashes, _ in _hash_ngrams(texts):
                    hashes.sort()
                    run_offsets = find_run_offsets(hashes)
                    entries = hashes[run_offsets[:-1]].astype(np.int64) << 31 | np.diff(
                        run_offsets
                    )
                    buffers[lang.as_py()].append(entries)
                    num_buffered += len(entries)
                if num_buffered > _MAX_BUFFERED_NGRAMS:
                    yield from flush_buffers()
                    num_buffered = 0
    yield from flush_buffers()
