"""Whole texts as flat NumPy arrays: word bounds and 64-bit word keys.

Texts arrive in Arrow batches.  Everything here works on the UTF-8 bytes of many
texts at once, so the cost per word is a few array operations, not a Python
call.  ``blocks`` bounds how many bytes are looked at together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def worker_state(name: str, make):
    """A value made once per Python worker and kept between its tasks."""
    kept = sys.__dict__.setdefault("_panelspark_llm", {})
    if name not in kept:
        kept[name] = make()
    return kept[name]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(starts, kind)[column.offset: column.offset + len(column) + 1]
    starts = starts.astype(np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]: starts[-1]], starts - starts[0]


def blocks(batches, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows of about ``most`` bytes of text;
    a longer text is a block of its own."""
    for batch in batches:
        _, starts = utf8(batch.column(column))
        row, rows = 0, batch.num_rows
        while row < rows:
            end = int(np.searchsorted(starts, starts[row] + most, "right")) - 1
            end = min(rows, max(end, row + 1))
            yield batch.slice(row, end - row)
            row = end


def word_bytes() -> np.ndarray:
    """Per byte: what it is inside a word after lower-casing A-Z, 0 between words.

    Words are runs of digits, ASCII letters and anything beyond ASCII.
    """
    table = np.zeros(256, np.uint8)
    for first, last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[first: last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


def word_bounds(low: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of non-zero bytes; no run crosses a text's start."""
    inside = low != 0
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = np.zeros(len(low) + 1, bool)
    begins[starts] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | begins[1:-1]
    last[:-1] &= ~inside[1:] | begins[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_keys(low: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit key for each byte run; equal runs have equal keys, and two different
    runs share one with a chance of about 2**-64."""
    padded = np.concatenate([low, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(low) + 1,), "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    keys = mixed(size.astype(np.uint64))
    at = None
    for done in range(0, int(size.max(initial=0)), 8):
        if at is None:
            part = eight[first] & masks[np.minimum(size, 8)]
            keys = mixed(keys ^ part)
        else:
            part = eight[first[at] + done] & masks[np.minimum(size[at] - done, 8)]
            keys[at] = mixed(keys[at] ^ part)
        at = np.flatnonzero(size > done + 8) if at is None else at[size[at] > done + 8]
    return keys


def mixed(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys one to one, so that near values end far apart."""
    keys = keys * _ODD
    keys ^= keys >> np.uint64(32)
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(29)
    return keys


class Words:
    """The words of a block of texts: bounds, keys, and the text each belongs to."""

    def __init__(self, column: pa.Array, table: np.ndarray | None = None):
        data, starts = utf8(column)
        self.low = (word_bytes() if table is None else table)[data]
        self.first, self.last = word_bounds(self.low, starts)
        #: of each text, the index of its first word; one more entry at the end
        self.begin = np.searchsorted(self.first, starts)
        self.keys = word_keys(self.low, self.first, self.last - self.first)

    def __getitem__(self, word: int) -> str:
        return self.low[self.first[word]: self.last[word]].tobytes().decode("utf-8", "replace")


class KeyTable:
    """Rows found by 64-bit key.  It grows as unknown keys come; past ``most`` rows it
    starts anew, so that a worker's memory stays bounded on any number of words."""

    def __init__(self, most: int = 1_000_000):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where it is unknown."""
        if not self.size:
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), self.size - 1)
        return np.where(self.keys[at] == keys, self.rows[at], -1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Give new distinct keys the next rows."""
        rows = np.arange(self.size, self.size + len(keys))
        both = np.concatenate([self.keys, keys])
        order = np.argsort(both, kind="stable")
        self.keys, self.rows = both[order], np.concatenate([self.rows, rows])[order]
        self.size += len(keys)
        return rows
