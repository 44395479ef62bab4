"""Chat repair against every possible repair.  All chats here are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from panelspark.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, nth string"
SPACE = " \t\n\x0b\x0c\r"
SOUND = re.compile("(s?(ua)+)?")


def chats(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def faults(rows):
    seen = set()
    for role, text in rows:
        ending = text.rstrip(SPACE)
        yield ("blank" if not ending else "duplicate" if (role, text) in seen
               else "truncated" if ending[-1] not in ".!?" else "")
        seen.add((role, text))


def every_repair(rows, inserts=2):
    """Cost, edits and lines of every repair with at most ``inserts`` new messages in a row."""
    found = faults(rows)
    options = []
    for (role, text), fault in zip(rows, found):
        extra = 5 if fault == "truncated" else 0
        choices = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            choices.append((extra, "K", [(role, text)]))
            choices += [(extra + 1, "R", [(new, text)]) for new in ("user", "assistant")]
        options.append(choices)
    new = [(5 * n, "I" * n, [(role, "") for role in roles])
           for n in range(inserts + 1) for roles in itertools.product(("user", "assistant"), repeat=n)]
    steps = [new]
    for choices in options:
        steps += [choices, new]
    for parts in itertools.product(*steps):
        lines = [line for part in parts for line in part[2]]
        if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in lines)):
            yield sum(part[0] for part in parts), "".join(part[1] for part in parts), lines


def test_repair_is_the_cheapest_of_all(spark):
    pick = random.Random(5)
    rows = [(chat, turn, pick.choice(["system", "user", "assistant", "tool", ""]), pick.choice(["Yes.", "No", "Why?", " "]))
            for chat in range(60) for turn in range(pick.randrange(4))]
    got = {row.conv_id: row for row in C.repair_conversations(chats(spark, rows)).collect()}
    for chat, group in itertools.groupby(rows, key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        cost, audit, lines = min(every_repair(turns), key=lambda repair: repair[:2])
        text = "\n".join(f"{role}:{text}" for role, text in lines)
        assert (got[chat].cost, got[chat].audit) == (cost, audit), turns
        assert got[chat].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        kinds = list(faults(turns))
        assert [got[chat].blank, got[chat].duplicate, got[chat].truncated] == [
            kinds.count(kind) for kind in ("blank", "duplicate", "truncated")]


@pytest.mark.parametrize("size", [1, 2, 7])
def test_long_chats_carry_on_from_block_to_block(size, monkeypatch):
    pick = random.Random(6)
    for _ in range(100):
        rows = [(turn, pick.choice(["user", "user", "assistant", "system"]), pick.choice(["a.", "b", "c!"]), 0, "")
                for turn in range(20)]
        results = []
        for block in (1000, size):
            monkeypatch.setattr(C, "BLOCK_ROWS", block)
            chat = C._Chat(1)
            for turn, role, text, _, _ in rows:
                code = role[0].upper() if text == "b" else role[0]
                chat.add(turn, role, text, 3 if text == "b" else 0, code)
            results.append(chat.result())
        assert results[0] == results[1]


def test_odd_chats(spark):
    empty = hashlib.sha256(b"").hexdigest()
    rows = [(1, None, "user", "Late?"), (1, 3, "assistant", "Yes."), (1, 6, None, None), (2, 1, "user", "Hi."),
            (2, 1, "user", "Hi."), (None, 1, "user", "Who?")]
    expected = chats(spark, [(key, 0, "", "") for key in (1, 2, 2, 3)])
    got = {row.conv_id: row for row in C.repair_conversations(chats(spark, rows), expected).collect()}
    assert set(got) == {1, 2, 3, None}
    assert (got[1].gaps, got[1].blank, got[1].illegal, got[1].cost, got[1].audit) == (2, 1, 1, 2, "KKD")
    assert (got[2].gaps, got[2].duplicate, got[2].audit) == (0, 1, "DD")
    assert (got[3].cost, got[3].audit, got[3].repaired_sha256) == (0, "", empty)
    assert C.repair_conversations(chats(spark, [])).count() == 0
