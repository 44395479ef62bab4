"""Pack tokenized documents into as few fixed-length training sequences as possible.

Bin packing over any number of documents, where only piece lengths matter: the
number of pieces per length (``capacity`` numbers at most) is all that is planned
with.  The plan first applies the dominance reduction of Martello and Toth: for the
longest open piece, a set of at most two partners that provably does no worse than
any other choice is fixed for good, for as many pieces as there are at once.  What
no rule settles is placed by best fit, longest pieces first.

The plan says which sequences take the i-th piece of each length.  Spark numbers the
pieces of each length, in groups of bounded size, and looks their places up.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.text import blocks, utf8, word_bounds
from panelspark.llm.tokens import TokenTable, share_tokenizer
from panelspark.session import checkpoint_root

END_ID = 0
#: Tokens of pieces of one length that one task numbers.
GROUP_TOKENS = 1 << 22


class Plan:
    """Where pieces go.  A step places ``rows`` pieces of one length, in their order, into
    successive sequences, ``each`` to a sequence, from ``offset`` on."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.open = np.zeros(capacity + 1, np.int64)  # pieces by length still to place
        for length, rows in counts.items():
            self.open[length] = rows
        self.first = np.concatenate([[0], np.cumsum(self.open)])  # number of each length's first piece
        self.next = self.first.copy()
        self.steps: list[tuple[int, int, int, int, int]] = []
        while self._reduce():
            pass
        self.reduced = self.sequences
        self._best_fit()
        self.table = np.array(sorted(self.steps), np.int64).reshape(-1, 5)

    def _place(self, length: int, rows: int, sequence: int, each: int, offset: int) -> None:
        self.steps.append((int(self.next[length]), length, sequence, each, offset))
        self.next[length] += rows
        self.open[length] -= rows

    def _largest(self, most: int, taken: Counter) -> int:
        """The longest open piece of at most ``most`` tokens besides those taken, or 0."""
        for length in np.flatnonzero(self.open[:max(most, 0) + 1])[::-1]:
            if self.open[length] > taken[int(length)]:
                return int(length)
        return 0

    def _smallest(self, above: int, number: int, taken: Counter) -> list[int]:
        """The shortest open pieces longer than ``above`` besides those taken."""
        found: list[int] = []
        for length in np.flatnonzero(self.open[above + 1:])[:number + len(taken)] + above + 1:
            found += [int(length)] * min(number, int(self.open[length]) - taken[int(length)])
        return found[:number]

    def _dominant(self, length: int) -> list[int] | None:
        """Partners of a piece that no other choice beats, or None if no rule tells."""
        room, own = self.capacity - length, Counter([length])
        best = self._largest(room, own)
        if not best:
            return []
        least = self._smallest(0, 3, own)
        if best == room or sum(least[:2]) > room or len(least) < 2:
            return [best]
        if len(least) == 3 and sum(least) <= room:
            return None
        second = self._largest(room - best, own + Counter([best]))
        between = self._smallest(second, 2, own)
        if second and (len(between) < 2 or sum(between) > room):
            return [best, second]
        return None

    def _reduce(self) -> bool:
        """Fix what is dominant, from the longest pieces down; whether anything was."""
        before = self.sequences
        for length in range(self.capacity, 0, -1):
            while self.open[length] and (partners := self._dominant(length)) is not None:
                group = Counter([length, *partners])
                times = min(int(self.open[x]) // each for x, each in group.items())
                offset = 0
                for x, each in group.items():
                    self._place(x, times * each, self.sequences, each, offset)
                    offset += x * each
                self.sequences += times
        return self.sequences > before

    def _best_fit(self) -> None:
        room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences
        for length in range(self.capacity, 0, -1):
            while rows := int(self.open[length]):
                free = min((x for x in room if x >= length), default=0)
                if free:
                    first, number = room[free].pop()
                    if not room[free]:
                        del room[free]
                else:
                    free, first = self.capacity, self.sequences
                    number = -(-rows // (free // length))
                    self.sequences += number
                each = min(free // length, rows)
                full = min(number, rows // each)
                self._place(length, full * each, first, each, self.capacity - free)
                for left, run in ((free - each * length, (first, full)),
                                  (free, (first + full, number - full))):
                    if left and run[1]:
                        room.setdefault(left, []).append(run)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks (from 0) within their length."""
        number = self.first[length] + rank
        step = self.table[np.searchsorted(self.table[:, 0], number, "right") - 1]
        start, _, sequence, each, offset = step.T
        into, place = np.divmod(number - start, each)
        return sequence + into, offset + place * length


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                     with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents, end each with id 0, and cut those longer than
    ``capacity`` into pieces of that length; the last piece may be shorter.

    The tokenizer must drop white space.  ``with_ids`` adds the ids themselves.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)

    def pieces(batches):
        tokens = TokenTable.of(shared)
        gaps = np.arange(256, dtype=np.uint8)
        gaps[0] = 0xFF  # any byte but 0, which separates
        gaps[[9, 10, 11, 12, 13, 32]] = 0
        for block in blocks(batches, "text"):
            data, starts = utf8(block.column("text"))
            first, last = word_bounds(gaps[data], starts)
            rows = tokens.rows(data, first, last)
            sizes = np.diff(tokens.begin)[rows]
            before = np.concatenate([[0], np.cumsum(sizes)])
            text_ids = before[np.searchsorted(first, starts)]
            # each text's ids, then one place left for END_ID
            from_row = np.repeat(tokens.begin[rows] - before[:-1], sizes)
            ids = np.full(before[-1] + block.num_rows, END_ID, "<u4")
            place = np.arange(before[-1])
            text = np.repeat(np.arange(block.num_rows), np.diff(text_ids))
            ids[place + text] = tokens.ids[place + from_row]
            length = np.diff(text_ids) + 1
            begin = text_ids[:-1] + np.arange(block.num_rows)
            number = -(-length // capacity)
            of = np.repeat(np.arange(block.num_rows), number)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * capacity
            size = np.minimum(capacity, length[of] - start)
            cuts = [(a, a + n) for a, n in zip((begin[of] + start).tolist(), size.tolist())]
            columns = {"doc_id": block.column("doc_id").take(pa.array(of)),
                       "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                       "length": pa.array(size),
                       "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in cuts], pa.int64())}
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(pieces, schema + (", ids array<int>" if with_ids else "")))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs ``length``, and ``doc_id`` and ``piece`` to order pieces of the
    same length; other columns stay.  Pieces equal in all three are
    interchangeable, so repeated rows each get a place of their own.  An empty
    table gives an empty result.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()  # tokenized once, though read three times
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = Plan(counts, capacity)
    groups = pieces.sparkSession.createDataFrame(
        [(length, 1 + rows * length // GROUP_TOKENS) for length, rows in counts.items()] or [(0, 1)],
        "length long, groups long")
    dealt = (pieces.join(groups, "length")
             .withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), "groups")).drop("groups")
             .repartition("length", "_group"))  # else Spark deals them by length alone
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_rows"))
    before = sizes.select("length", "_group", F.coalesce(
        F.sum("_rows").over(Window.partitionBy("length").orderBy("_group")
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1)
              .join(before, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    # Python gets two numbers a piece; its tokens stay with Spark.
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``; other columns are ignored) and pack them.

    One row per piece.  A NULL or empty text is one piece holding only id 0.
    """
    return pack(tokenized_pieces(docs, tokenizer_file, capacity, with_ids), capacity)
