"""Burrows-Wheeler transform (BWT), LCP array and suffix array for a collection of short strings.

Uses the column-wise construction from Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
Construction for Next-Generation Sequencing Datasets" (2012). Iteration j inserts each string's
suffix of length j. It reads the previous iteration's file sequentially and writes a new one, so
only one block of the arrays is in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow import fs

from chalkline.llm.arrays import find_run_offsets

# Each sorted suffix is packed into one integer: its BWT symbol (the symbol preceding it), its
# start offset, and the length of its longest common prefix (LCP) with the previous row.
_START_BITS, _COMMON_BITS = 23, 16
MOST_SYMBOLS = 2**_START_BITS - 1
LONGEST_STRING = 2 ** (_COMMON_BITS - 1) - 1
_END_MARKER = 0
_BLOCK_ROWS = 2**17


class SuffixBlock(NamedTuple):
    """A block of the BWT (``symbols``), suffix array (``starts``) and LCP array (``common``)."""

    symbols: np.ndarray
    starts: np.ndarray
    common: np.ndarray


def validate_scratch_folder(folder: str) -> None:
    """Raise an ``OSError`` naming the folder if PyArrow cannot write to it.

    PyArrow does not have access to Hadoop's mounts or credentials.
    """
    try:
        filesystem, probe_path = _new_scratch_path(folder)
        filesystem.open_output_stream(probe_path).close()
        filesystem.delete_file(probe_path)
    except (OSError, ValueError) as error:
        raise OSError(
            f"PyArrow cannot keep the suffix sorter's files in {folder}"
        ) from error


def _new_scratch_path(folder: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return filesystem, f"{path}/{uuid4().hex}"


def sort_suffixes(
    symbols: np.ndarray, offsets: np.ndarray, folder: str, block_rows: int = _BLOCK_ROWS
) -> Iterator[SuffixBlock]:
    """Yield the sorted suffixes of the strings ``symbols[offsets[i]:offsets[i + 1]]`` in blocks.

    Symbols are numbered from 1. Empty suffixes sort first, ties are broken by string index, and a
    suffix that spans its whole string has BWT symbol 0. Temporary files are written under the
    ``folder`` URI and deleted once they have been read.
    """
    lengths = np.diff(offsets)
    if len(symbols) > MOST_SYMBOLS or lengths.max(initial=0) > LONGEST_STRING:
        raise ValueError("the collection is too large to be sorted in one piece")
    filesystem, path_prefix = _new_scratch_path(folder)

    def read_blocks(suffix_length: int) -> Iterator[np.ndarray]:
        with filesystem.open_input_stream(f"{path_prefix}-{suffix_length}") as source:
            while data := source.read_buffer(8 * block_rows):
                yield np.frombuffer(data, np.int64)
        filesystem.delete_file(f"{path_prefix}-{suffix_length}")

    preceding_symbols = np.concatenate([[_END_MARKER], symbols])
    symbol_counts = np.zeros(preceding_symbols.max() + 1, np.int64)
    string_ids = insert_rows = np.arange(len(lengths))
    lcp_updates = (insert_rows[:0], insert_rows[:0])
    for suffix_length in count():
        starts = offsets[string_ids + 1] - suffix_length
        is_active = lengths[string_ids] > suffix_length
        bwt_symbols = np.where(is_active, preceding_symbols[starts], _END_MARKER)
        new_entries = (bwt_symbols << _START_BITS | starts) << _COMMON_BITS
        np.add.at(symbol_counts, bwt_symbols[is_active], 1)
        step = _BackwardStep(bwt_symbols[is_active], len(lengths), symbol_counts)

        old_blocks = read_blocks(suffix_length - 1) if suffix_length else []
        with filesystem.open_output_stream(f"{path_prefix}-{suffix_length}") as sink:
            for block, is_new in _merged(
                old_blocks, insert_rows, new_entries, *lcp_updates
            ):
                sink.write(block)
                step.scan(block, is_new)
        if not is_active.any():
            break
        insert_rows, lcp_updates = step.results()
        order = np.argsort(insert_rows)
        string_ids = string_ids[is_active][order]
        insert_rows = insert_rows[order]

    for block in read_blocks(suffix_length):
        yield SuffixBlock(
            _unpack_symbols(block),
            block >> _COMMON_BITS & MOST_SYMBOLS,
            _unpack_lcp(block),
        )


def _unpack_symbols(block: np.ndarray) -> np.ndarray:
    return block >> _START_BITS + _COMMON_BITS


def _unpack_lcp(block: np.ndarray) -> np.ndarray:
    return block.astype(np.int16)


def _merged(
    old_blocks: Iterable[np.ndarray],
    insert_rows: np.ndarray,
    new_entries: np.ndarray,
    update_rows: np.ndarray,
    update_lcp: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Insert new entries into the old blocks, apply LCP updates and yield ``(block, is_new)``."""
    old_rows_before = insert_rows - np.arange(len(insert_rows))
    num_read = num_inserted = 0

    def merge_block(
        old_block: np.ndarray, insert_end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        first_row = num_read + num_inserted
        size = len(old_block) + insert_end - num_inserted
        is_new = np.zeros(size, bool)
        is_new[insert_rows[num_inserted:insert_end] - first_row] = True
        block = np.empty(size, np.int64)
        block[insert_rows[num_inserted:insert_end] - first_row], block[~is_new] = (
            new_entries[num_inserted:insert_end],
            old_block,
        )
        in_block = (update_rows >= first_row) & (update_rows < first_row + size)
        positions = update_rows[in_block] - first_row
        block[positions] = (
            block[positions] >> _COMMON_BITS << _COMMON_BITS | update_lcp[in_block]
        )
        return block, is_new

    for old_block in old_blocks:
        insert_end = old_rows_before.searchsorted(num_read + len(old_block), "right")
        yield merge_block(old_block, insert_end)
        num_read, num_inserted = num_read + len(old_block), insert_end
    if num_inserted < len(insert_rows):
        yield merge_block(new_entries[:0], len(insert_rows))


class _BackwardStep:
    """Compute the next iteration's insert positions and LCP updates in one pass over the rows.

    Uses the LF mapping: the k-th row preceded by a symbol maps to the k-th row that starts with it.
    The LCP of two consecutive mapped rows is one plus the minimum LCP between their source rows.
    """

    def __init__(
        self, new_symbols: np.ndarray, strings: int, symbol_counts: np.ndarray
    ) -> None:
        self._is_followed = np.zeros(len(symbol_counts), bool)
        self._is_followed[new_symbols] = True
        self._followed = np.flatnonzero(self._is_followed)
        self._next_row = strings + np.cumsum(symbol_counts)[self._followed - 1]
        # Minimum LCP since each symbol's last occurrence, or -1 if it has not occurred yet.
        self._least_since = np.full(len(self._followed), -1, np.int16)
        self._found: list[tuple[np.ndarray, ...]] = []

    def scan(self, block: np.ndarray, is_new: np.ndarray) -> None:
        symbols = _unpack_symbols(block)
        lcp = _unpack_lcp(block)
        positions = np.flatnonzero(self._is_followed[symbols])
        sorted_keys = np.sort(symbols[positions] << 32 | positions)
        positions = sorted_keys & 0xFFFFFFFF
        run_offsets = find_run_offsets(sorted_keys >> 32)
        run_starts = run_offsets[:-1]
        run_lengths = np.diff(run_offsets)
        symbol_indices = self._followed.searchsorted(symbols[positions[run_starts]])

        range_starts = np.roll(positions, 1) + 1
        range_starts[run_starts] = 0
        tail_starts = positions[run_offsets[1:] - 1] + 1
        minima = _range_minima(
            np.append(lcp, np.int16(LONGEST_STRING)),
            np.concatenate([range_starts, tail_starts]),
            np.concatenate([positions, np.full(len(run_starts), len(block))]) + 1,
        )
        min_lcp = minima[: len(positions)]
        tail_min_lcp = minima[len(positions) :]
        min_lcp[run_starts] = np.minimum(
            min_lcp[run_starts], self._least_since[symbol_indices]
        )
        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        self._least_since[symbol_indices] = tail_min_lcp

        target_rows = np.arange(len(positions)) + np.repeat(
            self._next_row[symbol_indices] - run_starts, run_lengths
        )
        self._next_row[symbol_indices] += run_lengths
        insert_rows = (
            np.sort((positions << 32 | target_rows)[is_new[positions]]) & 0xFFFFFFFF
        )
        self._found.append((insert_rows, target_rows, min_lcp + 1))

    def results(self) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the next insert rows for the active strings, and the ``(rows, lcp)`` updates."""
        insert_rows, target_rows, lcp = map(np.concatenate, zip(*self._found))
        return insert_rows, (target_rows, lcp)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range, using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
