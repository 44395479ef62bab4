"""Byte-pair merges compiled into a transducer whose transitions carry token counts.

Merging bytes by rank looks at a whole piece of text at once.  Read from left to right,
though, the tokens of every prefix differ from those of a shorter one by one last token:
the only one that ends there and that merging would never join to the token before it.
A state therefore holds just the places where a token may still be open, each with the
token before it and how many tokens fewer it has than the text so far.  Reading a byte
leads to one next state and emits the change in the number of tokens, which is negative
where earlier tokens become one.  States are finite in number, since tokens are, but far
more than texts ever reach; so each transition is compiled when it is first taken.
"""

from __future__ import annotations

import json
from math import inf

import numpy as np
import pandas as pd

from panelspark.llm.text import KeyTable, word_keys


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the files of byte-level tokenizers:
    printable Latin-1 characters stand for themselves, the rest for code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class MergeTransducer:
    """Counts the tokens of byte strings; past ``most_states`` states it is compiled anew,
    which bounds its memory and changes no count."""

    def __init__(self, merges: list[tuple[bytes, bytes]], most_states: int = 200_000):
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.halves = {left + right: (left, right) for left, right in merges}
        if len(self.halves) < len(merges):
            raise ValueError("two merges make the same token, so its history is not known")
        self.open = {token[:end] for token in self.halves for end in range(1, len(token))}
        self.most_states = most_states
        self.whole: dict[bytes, bool] = {}
        self.edges: tuple[dict[bytes, list], dict[bytes, list]] = {}, {}
        self.states: list[tuple] = []
        #: by state * 256 + byte: the next state and the change in the number of tokens
        self.moves: dict[int, tuple[int, int]] = {}
        self.numbers: dict[tuple, int] = {}
        self._number(self.START)

    #: One token may be open, with none before it.
    START = ((b"", None, 0),)

    @classmethod
    def of_file(cls, text: str) -> MergeTransducer:
        """From the text of a byte-level BPE file of the ``tokenizers`` library."""
        model = json.loads(text)["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only a byte-level BPE file that always merges by rank can be compiled")
        letters = byte_letters()
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
        return cls([tuple(bytes(letters[char] for char in half) for half in pair) for pair in pairs])

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float, float]]:
        """What stands at the left (0) or right (1) end of ``token`` while it is merged:
        each part with the ranks at which it appears and is gone."""
        edge = self.edges[side].get(token)
        if edge is None:
            found, part, gone = [], token, inf
            while part:
                halves = self.halves.get(part)
                made = self.rank[halves] if halves else -1
                found.append((part, made, gone))
                part, gone = halves[side] if halves else b"", made
            self.edges[side][token] = edge = found
        return edge

    def joined_at(self, left: bytes, right: bytes) -> float:
        """The first rank at which a merge crosses from ``left`` into ``right``; infinite if none does.
        Of equal pairs in a row the leftmost merges first."""
        first = inf
        for y, y_made, y_gone in self._edge(right, 0):
            for x, x_made, x_gone in self._edge(left, 1):
                rank = self.rank.get((x, y))
                if rank is not None and x_made < rank < x_gone and y_made < rank <= y_gone and rank < first:
                    first = rank
        return first

    def _is_token(self, run: bytes) -> bool:
        """Whether merging ever leaves ``run`` as one token."""
        halves = self.halves.get(run)
        if halves is None:
            return len(run) == 1
        if run not in self.whole:
            self.whole[run] = self.joined_at(*halves) == self.rank[halves] and all(map(self._is_token, halves))
        return self.whole[run]

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            if len(self.states) >= self.most_states:
                for table in (self.states, self.moves, self.numbers):
                    table.clear()
                self._number(self.START)
            if state not in self.numbers:
                self.numbers[state] = len(self.states)
                self.states.append(state)
        return self.numbers[state]

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and the change in the number of tokens."""
        opened, last, emitted = [], None, 0
        char = bytes([byte])
        for start, before, fewer in self.states[number]:
            run = start + char
            if last is None and self._is_token(run) and (before is None or self.joined_at(before, run) == inf):
                last, emitted = run, fewer + 1
            if run in self.open:
                opened.append((run, before, fewer))
        state = (*((run, before, fewer - emitted) for run, before, fewer in opened), (b"", last, 0))
        compiled = len(self.states)
        move = self._number(state), emitted
        if len(self.states) >= compiled:  # else the numbers are new, and this one means another state
            self.moves[number << 8 | byte] = move
        return move

    def count(self, run: bytes) -> int:
        """The number of tokens of ``run``."""
        state, tokens, moves = 0, 0, self.moves
        for byte in run:
            move = moves.get(state << 8 | byte)
            state, emitted = move or self._compile(state, byte)
            tokens += emitted
        return tokens


class PieceCounts:
    """Token counts of many pieces at once; a distinct piece is read once and then found by its key."""

    def __init__(self, transducer: MergeTransducer, most: int = 1_000_000):
        self.transducer, self.table, self.counts = transducer, KeyTable(most), np.zeros(0, np.int64)

    def __call__(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece ``data[first:last]``."""
        codes, keys = pd.factorize(word_keys(data, first, last - first))
        rows = self.table.find(keys)
        new = np.flatnonzero(rows < 0)
        if self.table.size and self.table.size + len(new) > self.table.most:
            self.table.clear()
            self.counts = self.counts[:0]
            new = np.arange(len(keys))
        if len(new):
            example = np.zeros(len(keys), np.int64)
            example[codes] = np.arange(len(codes))
            at = example[new]
            found = [self.transducer.count(data[begin:end].tobytes())
                     for begin, end in zip(first[at].tolist(), last[at].tolist())]
            rows[new] = self.table.add(keys[new])
            self.counts = np.concatenate([self.counts, np.array(found, np.int64)])
        return self.counts[rows[codes]]
