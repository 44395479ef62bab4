"""Count the tokens of whole texts with a tokenizer compiled into finite-state transducers.

A byte-level BPE tokenizer first splits a text into pieces by a fixed pattern and
then merges bytes inside each piece.  Both steps are deterministic transducers:

* the split pattern reads character classes (``STEP``, ``CUT``); its transitions say
  where a piece begins;
* the merges read the bytes of a piece; their transitions carry the number of tokens
  emitted (:class:`~panelspark.llm.merges.MergeTransducer`).

Texts are read as equal chunks side by side.  Every chunk is first run from every
state, which gives a map from entry to exit state; a parallel prefix scan composes
the maps, so each chunk then knows the state it is entered in.  The cost does not
depend on how the characters are dealt to texts: one very long text takes as
long as many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.llm.merges import MergeTransducer, PieceCounts
from panelspark.llm.text import blocks, utf8, worker_state
from panelspark.llm.tokens import TokenTable, share_tokenizer, special_places

#: Character classes.  ONE, TWO, ELL and E are the letters of 's 't 'm 'd, 're 've, 'll.
LETTER, NUMBER, OTHER, SPACE, BLANK, APOSTROPHE, ONE, TWO, ELL, E = range(10)
CLASSES, UNKNOWN = 10, 255
#: States: the open piece.  SPACES and BLANKS are white space that ends in a space or in
#: another blank, alone or after more of it; QUOTE is an apostrophe that may begin a
#: contraction, QUOTE_TWO and QUOTE_ELL one letter further, SHORT a finished contraction.
(WORD, DIGITS, MARKS, SPACE_ALONE, SPACES, BLANK_ALONE, BLANKS, QUOTE, QUOTE_TWO, QUOTE_ELL,
 SHORT) = range(11)
STATES = 11
#: A piece begins at this character, or at the one before it.
HERE, BEFORE = 1, 2
CHUNK = 256


def _begin(kind: int) -> int:
    """The state after a piece's first character."""
    return {NUMBER: DIGITS, OTHER: MARKS, SPACE: SPACE_ALONE, BLANK: BLANK_ALONE,
            APOSTROPHE: QUOTE}.get(kind, WORD)


def _joined(kind: int) -> int:
    """The state after a character that follows a piece's leading space."""
    return MARKS if kind == APOSTROPHE else _begin(kind)


def _move(state: int, kind: int) -> tuple[int, int]:
    """Next state and cuts when ``kind`` is read in ``state``."""
    letter, blank = kind in (LETTER, ONE, TWO, ELL, E), kind in (SPACE, BLANK)
    if state in (SPACE_ALONE, SPACES, BLANK_ALONE, BLANKS):
        if blank:
            return (SPACES if kind == SPACE else BLANKS), 0
        cut = BEFORE if state in (SPACES, BLANKS) else 0
        if state in (SPACE_ALONE, SPACES):
            return _joined(kind), cut
        return _begin(kind), cut | HERE
    if state == QUOTE:
        if kind in (ONE, TWO, ELL):
            return {ONE: SHORT, TWO: QUOTE_TWO, ELL: QUOTE_ELL}[kind], 0
        state = MARKS
    if (state, kind) in ((QUOTE_TWO, E), (QUOTE_ELL, ELL)):
        return SHORT, 0
    if state in (QUOTE_TWO, QUOTE_ELL):
        return (WORD, BEFORE) if letter else (_begin(kind), BEFORE | HERE)
    goes_on = (state == WORD and letter or state == DIGITS and kind == NUMBER
               or state == MARKS and kind in (OTHER, APOSTROPHE))
    return (state, 0) if goes_on else (_begin(kind), HERE)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """``STEP`` and ``CUT`` by symbol * STATES + state; a symbol is a class, plus
    CLASSES where a new text begins."""
    step = np.zeros((2 * CLASSES, STATES), np.uint8)
    cut = np.full((2 * CLASSES, STATES), HERE, np.uint8)
    for kind in range(CLASSES):
        step[kind + CLASSES] = _begin(kind)
        for state in range(STATES):
            step[kind, state], cut[kind, state] = _move(state, kind)
    return step.ravel(), cut.ravel()


STEP, CUT = _tables()


class CharacterClasses:
    """Class of each code point, asked of the tokenizer's own splitter when first met."""

    def __init__(self, splitter):
        self.splitter = splitter
        self.table = np.full(0x110000, UNKNOWN, np.uint8)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        classes = self.table[points]
        if (classes == UNKNOWN).any():
            for point in np.unique(points[classes == UNKNOWN]).tolist():
                self.table[point] = self._ask(chr(point))
            classes = self.table[points]
        return classes

    def _ask(self, char: str) -> int:
        special = {" ": SPACE, "'": APOSTROPHE, "l": ELL, "e": E} | dict.fromkeys("stmd", ONE) | dict.fromkeys("rv", TWO)
        if char in special:
            return special[char]
        for kind, before in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(self.splitter.pre_tokenize_str(before + char)) == 1:
                return kind
        return BLANK


def states_before(symbols: np.ndarray) -> np.ndarray:
    """The transducer's state before each symbol; the first symbol begins a text."""
    chunks = -(-len(symbols) // CHUNK)
    padded = np.zeros(chunks * CHUNK, np.int16)
    padded[:len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T) * np.int16(STATES)
    maps = np.broadcast_to(np.arange(STATES, dtype=np.uint8), (chunks, STATES))
    for column in columns:
        maps = STEP[column[:, None] + maps]
    reach = 1
    while reach < chunks:  # after each round a map spans twice as many chunks
        maps = np.concatenate(
            [maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)])
        reach *= 2
    state = np.concatenate([np.zeros(1, np.uint8), maps[:-1, 0]])
    before = np.empty((CHUNK, chunks), np.uint8)
    for place, column in enumerate(columns):
        before[place] = state
        state = STEP[column + state]
    return before.T.ravel()[:len(symbols)]


def piece_starts(data: np.ndarray, starts: np.ndarray, classes: CharacterClasses,
                 special: list[tuple[int, int]]) -> np.ndarray:
    """Byte positions where the pieces of all texts begin."""
    at = np.flatnonzero((data & 0xC0) != 0x80)  # bytes that begin a character
    symbols = classes(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32))
    new = np.zeros(len(data) + 1, bool)
    new[starts] = True
    for span in special:
        new[list(span)] = True
    new = new[at]
    symbols = symbols + CLASSES * new.astype(np.uint8)
    before = states_before(symbols)
    moves = symbols.astype(np.int16) * np.int16(STATES) + before
    cuts = CUT[moves]
    begins = (cuts & HERE) > 0
    begins[:-1] |= (cuts[1:] & BEFORE) > 0
    # a text that ends in 'r, 'v or 'l holds no contraction after all
    ends = np.append(np.flatnonzero(new)[1:] - 1, len(symbols) - 1)
    after = STEP[moves[ends]]
    begins[ends] |= (after == QUOTE_TWO) | (after == QUOTE_ELL)
    found = at[begins]
    if not special:
        return found
    first, last = np.array(special).T  # in order, and apart
    before = np.searchsorted(first, found) - 1
    return found[(before < 0) | (found >= last[before])]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it has more than ``limit`` tokens.

    Counts equal those of the ``tokenizers`` library for a byte-level BPE file that
    uses the common split pattern, without tokens added around a text; strings of
    special tokens inside a text count as that token.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  NULL and empty texts have 0 tokens, and
    repeated rows are counted each.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)

    def count(batches):
        table = TokenTable.of(shared)
        classes = worker_state(f"classes {hash(shared.value)}",
                               lambda: CharacterClasses(table.tokenizer.pre_tokenizer))
        pieces = worker_state(f"merges {hash(shared.value)}",
                              lambda: PieceCounts(MergeTransducer.of_file(shared.value)))
        for block in blocks(batches, "text"):
            data, starts = utf8(block.column("text"))
            tokens = np.zeros(block.num_rows, np.int64)
            if len(data):
                special = special_places(table.tokenizer, data, starts)
                first = piece_starts(data, starts, classes, special)
                counts = pieces(data, first, np.append(first[1:], len(data)))
                counts[np.searchsorted(first, [begin for begin, _ in special])] = 1
                emitted = np.concatenate([[0], np.cumsum(counts)])
                tokens = np.diff(emitted[np.searchsorted(first, starts)])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(starts)), pa.array(tokens),
                 pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"))
