"""Tokenize documents and split them into pieces that each fit in one training sequence."""

from __future__ import annotations

import json
import os
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from chalkline.llm.arrays import lengths_to_offsets
from chalkline.llm.batches import (
    BATCH_BYTES,
    Batches,
    iter_text_chunks,
    map_batches,
    text_or_empty,
)

ID_BYTES = 4
# Larger chunks have a lower proportion of distinct words to tokenize.
_CHUNK_BYTES = 2 * BATCH_BYTES

# A byte-level vocabulary maps these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {
    **{chr(byte): byte for byte in _PRINTABLE_BYTES},
    **{chr(code): byte for code, byte in enumerate(_UNPRINTABLE_BYTES, 0x100)},
}
# Latin-1 letters in UTF-8, with an optional leading space. The pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = r"\A ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+\z"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE definition under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that has one"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_split(
    docs: DataFrame,
    max_length: int = 1024,
    *,
    tokenizer: str | None = None,
    eos_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of up to ``max_length`` tokens.

    ``tokenizer`` is the path of a JSON definition for the ``tokenizers`` library. Returns one row
    per piece with the document id, ``piece`` (zero-based), ``start``, ``length`` and ``ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``max_length``.

    Null or empty text produces one piece containing only ``eos_id``. Null and duplicate document
    ids are passed through, and each row gets its own pieces. Other columns are ignored, and empty
    input produces empty output.
    """
    if max_length < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _extract_bpe_ranks(tokenizer_json))
    )
    input_df = docs.select(F.col(id_column), text_or_empty(text_column)).toDF(
        "id", "text"
    )
    eos_bytes = struct.pack("<I", eos_id)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(*tokenizer_broadcast.value)
            for chunk_rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                pieces = []
                for row_idx, ids in enumerate(encoder.encode(texts), chunk_rows.start):
                    ids += eos_bytes
                    num_tokens = len(ids) // ID_BYTES
                    boundaries = [
                        0,
                        *range(
                            (num_tokens - 1) % max_length + 1,
                            num_tokens + 1,
                            max_length,
                        ),
                    ]
                    pieces += [
                        (
                            row_idx,
                            piece_idx,
                            start,
                            stop - start,
                            ids[ID_BYTES * start : ID_BYTES * stop],
                        )
                        for piece_idx, (start, stop) in enumerate(pairwise(boundaries))
                    ]
                row_idx, piece_idx, *other_columns = map(pa.array, zip(*pieces))
                columns = [
                    batch["id"].take(row_idx),
                    piece_idx.cast(pa.int32()),
                    *other_columns,
                ]
                yield pa.record_batch(
                    columns, names=["id", "piece", "start", "length", "ids"]
                )

    schema = (
        f"id {input_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return map_batches(input_df, tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )


def _extract_bpe_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if ``_Encoder`` cannot encode word by word.

    Per-word encoding requires a byte-level BPE whose ids follow merge order and whose tokens never
    span a word boundary.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_supported = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            set(token["content"]) & set(" .,\n")
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config.get("added_tokens", [])
        )
    )
    if not is_supported or not (vocab := model["vocab"]).keys() >= _CHAR_TO_BYTE.keys():
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if any(vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)):
        return None
    return {
        bytes(map(_CHAR_TO_BYTE.get, token)): vocab[token]
        for token in [*_CHAR_TO_BYTE, *merged_tokens]
    }


class _Encoder:
    """Produces the same ids as the tokenizer, encoding each distinct word only once if possible.

    Words of plain letters are encoded in bulk by ``tiktoken``, using the same vocabulary.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = ranks is not None
        if self._by_word:
            self._lines = Encoding(
                "lines", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [self._whole(text) for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = _slices(data, word_offsets).dictionary_encode()

        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        fallback_ids = map(
            self._whole, words.dictionary.filter(pc.invert(is_plain)).to_pylist()
        )
        encoded = pa.concat_arrays(
            [
                pa.array(fallback_ids, pa.large_binary()),
                self._plain(words.dictionary.filter(is_plain)),
            ]
        )
        encoded = encoded.take(pc.sort_indices(pc.sort_indices(is_plain)))
        _, id_offsets, ids = encoded.take(words.indices).buffers()
        output_offsets = np.frombuffer(id_offsets, np.int64)[
            word_offsets.searchsorted(text_offsets)
        ]
        return [
            ids[start:stop].to_pybytes()
            for start, stop in pairwise(output_offsets.tolist())
        ]

    def _plain(self, words: pa.Array) -> pa.Array:
        lines = b"\n".join(words.to_numpy(zero_copy_only=False)).decode()
        ids = self._lines.encode_to_numpy(lines, disallowed_special=()).astype("<u4")
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return _slices(
            ids,
            ID_BYTES
            * lengths_to_offsets(self._token_bytes[ids]).searchsorted(word_offsets),
        )

    def _whole(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return np.array(ids, "<u4").tobytes()


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of wider context.

    These are before a word's leading space, before a period or comma that ends a word, and before
    a word that follows a single line feed.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    can_start_word = is_letter | (data - 0xC3 <= 0xDF - 0xC3)
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & can_start_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= (
        (is_letter | is_punctuation)[:-2]
        & (data[1:-1] == ord("\n"))
        & can_start_word[2:]
    )
    return np.flatnonzero(is_boundary)


def _slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
