"""Convert texts to arrays of 64-bit word hashes, and count word frequencies in a corpus."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    read_uint64_at,
    mix64,
    concat_ranges,
)
from chalkline.llm.batches import iter_text_chunks, reduce_to_array

_HASH_BUCKET_BITS = 20
NUM_HASH_BUCKETS = 2**_HASH_BUCKET_BITS

# Byte translation tables that lowercase A-Z and map word separators to a space.
_LOWERCASE_BYTES = [bytes([byte]).lower() for byte in range(256)]
WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte for byte in _LOWERCASE_BYTES
)
PUNCTUATION_SPLIT_TABLE = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _LOWERCASE_BYTES
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. Text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def cells(self) -> np.ndarray:
        """Return each word's bucket index in a table of ``NUM_HASH_BUCKETS`` buckets."""
        return (self.hashes >> 64 - _HASH_BUCKET_BITS).view(np.int64)

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


def split_words(texts: list[bytes], translation_table: bytes) -> HashedWords:
    """Split the texts into words and hash each word."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    hashes = hash_words(data, starts, boundaries[1::2] - starts)
    return HashedWords(
        hashes, np.searchsorted(starts, lengths_to_offsets([len(t) + 1 for t in texts]))
    )


def hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the byte ranges, eight bytes at a time. ``data`` must end in eight padding bytes."""
    sums = (
        read_uint64_at(data, starts, np.minimum(lengths, 8))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    if len(long_words := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = read_uint64_at(
            data, starts[word_idx] + offsets, np.minimum(lengths[word_idx] - offsets, 8)
        )
        prefix_sums = np.cumsum(
            mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        )
        sums[long_words] += np.diff(
            prefix_sums[np.cumsum(tail_counts) - 1], prepend=np.uint64(0)
        )
    return mix64(sums)


def count_words(
    texts: DataFrame, split_fn: Callable[[list[bytes]], HashedWords]
) -> np.ndarray:
    """Count the words of the whole ``text`` column in each of ``NUM_HASH_BUCKETS`` buckets."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, chunk in iter_text_chunks(batch["text"]):
            np.add.at(counts, split_fn(chunk).cells(), 1)

    return reduce_to_array(
        texts.select("text"), update_counts, NUM_HASH_BUCKETS, np.int64
    )
