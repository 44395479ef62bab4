"""Sorted suffixes of short byte strings, by two-stage sorting.

Only suffixes smaller than the one that follows them in the text are sorted directly.  The
others are induced: going through all suffixes in order, each places the suffix before
it, if that is a larger one, at the next free place of the bucket of its first byte.
"""

from __future__ import annotations

import numpy as np

#: Ends every string; no UTF-8 text holds this byte.
END = 0xFF


def _smaller(data: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successors: the next change of byte tells."""
    change = np.flatnonzero(data[1:] != data[:-1])
    at = np.searchsorted(change, np.arange(len(data)))
    up = np.append(data[change + 1] > data[change], True)
    return up[at]


def sorted_suffixes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``begin[k]`` to ``end[k] - 1`` of every string k, in order of the ``depth``
    bytes (at least) that start there.

    Each string ends with the byte ``END`` some place at or after ``end[k]``.  Suffixes
    past ``end[k]`` may be in the result where others were induced from them.
    """
    smaller = _smaller(data)
    seeds = np.flatnonzero(smaller)
    # Induction starts from a suffix that was sorted directly, so each string goes on to the next one.
    end = seeds[np.searchsorted(seeds, end - 1)] + 1
    wanted = np.zeros(len(data) + 1, np.int32)
    np.add.at(wanted, begin, 1)
    np.add.at(wanted, end, -1)
    wanted = np.cumsum(wanted)[:-1] > 0
    seeds = np.flatnonzero(smaller & wanted)
    text = data.tobytes()
    seeds = np.array(sorted(seeds.tolist(), key=lambda at: text[at: at + depth]), np.int64)
    firsts = data[seeds]
    induced = np.append(wanted & ~smaller, False)  # so that position -1 is none of them
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def scan(some: np.ndarray) -> None:
        order.append(some)
        before = some - 1
        before = before[induced[before]]
        into = data[before]
        sort = np.argsort(into, kind="stable")
        before, into = before[sort], into[sort]
        cuts = np.flatnonzero(into[1:] != into[:-1]) + 1
        if len(before):
            for part, byte in zip(np.split(before, cuts), into[np.append(0, cuts)].tolist()):
                buckets[byte].append(part)

    for byte in range(256):
        # A bucket's larger suffixes come first; those of runs of its byte join while it is scanned.
        while buckets[byte]:
            parts, buckets[byte] = buckets[byte], []
            scan(np.concatenate(parts))
        low, high = np.searchsorted(firsts, [byte, byte + 1])
        if high > low:
            scan(seeds[low:high])
    return np.concatenate(order) if order else np.zeros(0, np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, at most ``most``."""
    padded = np.concatenate([data, np.zeros(most + 8, np.uint8)])
    eight = np.ndarray((len(data) + most,), ">u8", padded, strides=(1,))
    shared = np.zeros(len(order), np.int64)
    left = np.arange(1, len(order))
    for done in range(0, most, 8):
        differ = eight[order[left] + done] ^ eight[order[left - 1] + done]
        equal = differ == 0
        ended = left[~equal]
        # Leading zero bytes of the difference are equal bytes.
        bytes_equal = (differ[~equal, None].astype(np.uint64) < (np.uint64(1) << np.arange(56, 0, -8).astype(np.uint64))).sum(1)
        shared[ended] = done + bytes_equal
        left = left[equal]
    shared[left] = most
    return np.minimum(shared, most)
