"""Repair the structure of damaged chats at the lowest cost.

A sound chat has at most one opening system message and then pairs of a user's and an
assistant's message.  Every row can be kept, given another role or deleted, and empty
messages can be inserted, each at its cost.  The cheapest repair is a lightest
derivation: an item says that some rows are repaired up to some state of the chat, and a
rule extends it by one edit.  Items are popped from an agenda by cost, rows done and edits
so far; no rule makes any of these smaller, so an item popped is final.

Chats arrive sorted, row by row.  Only ``BLOCK_ROWS`` rows are held at a time: a longer
chat carries on from the best repair to each of its four possible states.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.text import worker_state

BLOCK_ROWS = 256
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
_SPACE = " \t\n\x0b\x0c\r"
#: States of a chat: nothing yet, after a system, a user's and an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _due(state: int) -> int:
    """The message that a new or changed row becomes."""
    return ASSISTANT if state == USER else USER


def lightest_repairs(codes: str, starts: dict[int, int], last: bool = True) -> dict[int, tuple[int, str]]:
    """The cheapest repair of some rows to each state they can end in: cost and edits.

    ``codes`` has one letter a row: its role's initial (``s``, ``u``, ``a``, else ``o``), in
    capitals if the text is cut off, or ``x`` if the row must go.  ``starts`` gives the
    states to start from with their costs so far, the preferred first; the edits begin with
    the digit of the one used.  Ties go to the edits least in ASCII order.  With ``last``, the
    chat ends here, and only its one best ending is returned.
    """
    agenda = [(cost, 0, str(rank), state) for rank, (state, cost) in enumerate(starts.items())]
    heapq.heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, row, edits, state = heapq.heappop(agenda)
        if (row, state) in final:
            continue
        final.add((row, state))
        if row == len(codes):
            if not last:
                ends[state] = cost, edits
                continue
            if state in (START, ASSISTANT):
                return {state: (cost, edits)}
        heapq.heappush(agenda, (cost + INSERT, row, edits + "I", _due(state)))
        if row == len(codes):
            continue
        code = codes[row]
        heapq.heappush(agenda, (cost + DELETE, row + 1, edits + "D", state))
        if code != "x":
            extra = TRUNCATED if code.isupper() else 0
            if (state, code.lower()) in _KEPT:
                heapq.heappush(agenda, (cost + extra, row + 1, edits + "K", _KEPT[state, code.lower()]))
            heapq.heappush(agenda, (cost + extra + REROLE, row + 1, edits + "R", _due(state)))
    return ends


def repaired_lines(rows: list[tuple[str, str]], edits: str, state: int) -> list[str]:
    """``role:text`` of each message after ``edits``, starting from ``state``."""
    lines, at = [], 0
    for edit in edits:
        if edit == "I":
            state = _due(state)
            lines.append(f"{_ROLES[state]}:")
            continue
        role, text = rows[at]
        at += 1
        if edit == "K":
            state = _KEPT[state, role[0]]
            lines.append(f"{role}:{text}")
        elif edit == "R":
            state = _due(state)
            lines.append(f"{_ROLES[state]}:{text}")
    return lines


class _Chat:
    """What is known of one chat while its rows pass by."""

    def __init__(self, key):
        self.key, self.rows, self.codes = key, [], []
        self.turn = self.first_turn = None
        self.turns = self.illegal = 0
        self.counts = [0, 0, 0, 0]
        self.role = None
        #: per state: cost, edits of earlier blocks as nested pairs, hash and number of lines so far
        self.best = {START: (0, None, hashlib.sha256(), 0)}

    def add(self, turn, role: str, text: str, fault: int, code: str) -> None:
        if turn is not None and turn != self.turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turn = turn
            self.turns += 1
        self.counts[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        self.rows.append((role, text))
        self.codes.append(code)
        if len(self.rows) > BLOCK_ROWS:
            self._advance(BLOCK_ROWS, last=False)

    def _advance(self, size: int, last: bool) -> None:
        rows, codes = self.rows[:size], "".join(self.codes[:size])
        del self.rows[:size], self.codes[:size]
        starts = {state: best[0] for state, best in self.best.items()}
        known = worker_state("chat repairs", dict)  # short chats are damaged alike
        key = codes, tuple(starts.items()), last
        if key not in known:
            if len(known) > 50_000:
                known.clear()
            known[key] = lightest_repairs(codes, starts, last)
        before, self.best = list(self.best.items()), {}
        # In order of the edits, so that later ties are settled by them.
        for state, (cost, edits) in sorted(known[key].items(), key=lambda end: end[1][1]):
            origin, (_, earlier, sha, lines) = before[int(edits[0])]
            new, sha = repaired_lines(rows, edits[1:], origin), sha.copy()
            if new:
                sha.update((("\n" if lines else "") + "\n".join(new)).encode())
            self.best[state] = cost, (earlier, edits[1:]), sha, lines + len(new)

    def result(self) -> tuple:
        self._advance(len(self.rows), last=True)
        (cost, edits, sha, _), = self.best.values()
        parts = []
        while edits:
            edits, part = edits
            parts.append(part)
        gaps = self.turn - self.first_turn + 1 - self.turns if self.turns else 0
        _, blank, duplicate, truncated = self.counts
        return (self.key, gaps, blank, duplicate, truncated, self.illegal, cost, "".join(reversed(parts)),
                sha.hexdigest())


def _repair(batches):
    chat = None
    for batch in batches:
        done = []
        names = ["conv_id", "turn", "role", "text", "fault", "code"]
        for key, turn, role, text, fault, code in zip(*(batch.column(name).to_pylist() for name in names)):
            if chat is None or key != chat.key:
                if chat is not None:
                    done.append(chat.result())
                chat = _Chat(key)
            if code:
                chat.add(turn, role, text, fault, code)
        if done:
            yield _batch(done, batch.schema.field("conv_id").type)
        ids = batch.schema.field("conv_id").type
    if chat is not None:
        yield _batch([chat.result()], ids)


def _batch(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", *(part.split()[0] for part in RESULT.split(", "))]
    types = [ids, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every chat in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per ``conv_id``, NULL ids being one chat: ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate`` and ``truncated`` (rows by their first fault: no text, role and text
    seen earlier, text without a closing ``.``, ``!`` or ``?``), ``illegal`` (neighbours whose
    roles cannot follow each other), ``cost`` and ``audit`` of the repair (K keep, R other role,
    D delete, I insert; the least in ASCII order among the cheapest) and ``repaired_sha256`` of
    its ``role:text`` lines.  Blank and duplicate rows must go; a truncated row that stays costs extra.

    Rows are taken by turn, NULL turns first, equal turns by role and text.  NULL roles and
    texts count as empty.  ``expected`` may name chats (``conv_id``) that get a row even if all
    their rows are lost: no faults, an empty repair.  Other columns are ignored.

    All rows of a chat pass through one task, since their hash must be taken in order;
    sorting spills to disk, and memory holds ``BLOCK_ROWS`` rows.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("real"))
    if expected is not None:
        rows = rows.unionByName(expected.select(
            "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
            F.lit(False).alias("real")).distinct())
    # Dealt by chat once; both the search for repeats and the final order only sort within that.
    same = Window.partitionBy("conv_id", "real", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ending = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(ending == "", 1).when(F.col("nth") > 1, 2)
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0))
    initial = F.left("role", F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    coded = (rows.repartition("conv_id").withColumn("nth", F.row_number().over(same)).withColumn("fault", fault)
             .withColumn("code", F.when(~F.col("real"), "").when(F.col("fault").isin(1, 2), "x")
                         .when(F.col("fault") == 3, F.upper(code)).otherwise(code)))
    ordered = coded.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "turn", "role", "text", "fault", "code").mapInArrow(
        _repair, f"conv_id {kind}, {RESULT}")
