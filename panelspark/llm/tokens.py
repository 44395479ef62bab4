"""Token ids of many short byte runs at once, from a public tokenizer's file."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession

from panelspark.llm.text import KeyTable, word_keys, worker_state

#: Runs given to the library together; its results hold offsets and strings besides the ids.
RUNS_AT_ONCE = 2000


def share_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Send a ``tokenizers`` JSON file (a few MB, whatever the data) to all executors."""
    with open(file, encoding="utf-8") as opened:
        return spark.sparkContext.broadcast(opened.read())


class TokenTable:
    """The ids of every distinct run seen so far by this worker.

    A run is tokenized once by the library and then found by its key, which is
    what makes counting cheap: texts repeat their words.
    """

    def __init__(self, text: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table = KeyTable(most)
        self._clear()

    @staticmethod
    def of(shared: Broadcast) -> TokenTable:
        return worker_state(f"tokens {hash(shared.value)}", lambda: TokenTable(shared.value))

    def _clear(self) -> None:
        self.table.clear()
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def rows(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """For each run ``data[first:last]`` its row: ``ids[begin[row]:begin[row + 1]]``.
        Rows hold until the next call."""
        codes, keys = pd.factorize(word_keys(data, first, last - first))
        rows = self.table.find(keys)
        new = np.flatnonzero(rows < 0)
        if self.table.size and self.table.size + len(new) > self.table.most:
            self._clear()
            rows[:] = -1
            new = np.arange(len(keys))
        if len(new):
            example = np.zeros(len(keys), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            texts = [data[first[i]:last[i]].tobytes().decode() for i in example[new]]
            rows[new] = self.table.add(keys[new])
            sizes, ids = [], []
            for at in range(0, len(texts), RUNS_AT_ONCE):
                found = [run.ids for run in
                         self.tokenizer.encode_batch(texts[at:at + RUNS_AT_ONCE], add_special_tokens=False)]
                sizes += map(len, found)
                ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, *ids])
        return rows[codes]


def special_places(tokenizer, data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
    """Where texts spell out one of the tokenizer's added tokens, as byte ranges."""
    import re

    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if not added:
        return []
    whole = data.tobytes()
    places = []
    if any(text.encode() in whole for text in added):
        pattern = re.compile("|".join(re.escape(x) for x in sorted(added, key=len, reverse=True)).encode())
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            places += [match.span() for match in pattern.finditer(whole, begin, end)]
    return places
