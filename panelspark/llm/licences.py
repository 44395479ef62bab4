"""Find licence notices in texts.

The words of all known notices and short phrases go into one generalised suffix
automaton.  Streaming a text through it yields matching statistics: at each
word, the longest run of words ending there that stands in some notice.  Runs
of at least ``MIN_RUN`` words that follow each other in both the text and a
notice are chained into one span, and the share of the notice that a span
covers decides whether the text carries that licence.  One-line notices must stand there whole.

Only runs of three words or more matter, so the automaton is entered where three
successive words also stand together in a notice; every other word of a text is
handled by array operations alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.llm.text import Words, blocks, word_keys, worker_state

#: Short phrases that name a licence outright.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Public licence notices, a template for each part that may stand alone, and the usual one-line grants.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this
        software and associated documentation files the software to deal in the software without
        restriction including without limitation the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the software"""),
    ("mit", """and to permit persons to whom the software is furnished to do so subject to the following
        conditions"""),
    ("mit", """the above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the software"""),
    ("mit", """the software is provided as is without warranty of any kind express or implied including
        but not limited to the warranties of merchantability fitness for a particular purpose and
        noninfringement"""),
    ("mit", """in no event shall the authors or copyright holders be liable for any claim damages or other
        liability whether in an action of contract tort or otherwise arising from out of or in
        connection with the software or the use or other dealings in the software"""),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", """you may not use this file except in compliance with the license you may obtain a
        copy of the license at http www apache org licenses license 2 0"""),
    ("apache-2", """unless required by applicable law or agreed to in writing software distributed under the
        license is distributed on an as is basis without warranties or conditions of any kind either
        express or implied"""),
    ("apache-2", """see the license for the specific language governing permissions and limitations under
        the license"""),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", """this program is free software you can redistribute it and or modify it under the terms
        of the gnu general public license as published by the free software foundation"""),
    ("gpl", "either version 3 of the license or at your option any later version"),
    ("gpl", """this program is distributed in the hope that it will be useful but without any warranty
        without even the implied warranty of merchantability or fitness for a particular purpose see
        the gnu general public license for more details"""),
    ("gpl", """you should have received a copy of the gnu general public license along with this program
        if not see https www gnu org licenses"""),
    ("bsd", """redistribution and use in source and binary forms with or without modification are
        permitted provided that the following conditions are met"""),
    ("bsd", """redistributions of source code must retain the above copyright notice this list of conditions
        and the following disclaimer"""),
    ("bsd", """redistributions in binary form must reproduce the above copyright notice this list of
        conditions and the following disclaimer in the documentation and or other materials provided
        with the distribution"""),
    ("bsd", """neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission"""),
    ("bsd", """this software is provided by the copyright holders and contributors as is and any express or
        implied warranties including but not limited to the implied warranties of merchantability and
        fitness for a particular purpose are disclaimed"""),
    ("bsd", """in no event shall the copyright holder or contributors be liable for any direct indirect
        incidental special exemplary or consequential damages including but not limited to procurement
        of substitute goods or services loss of use data or profits or business interruption however
        caused and on any theory of liability whether in contract strict liability or tort including
        negligence or otherwise arising in any way out of the use of this software even if advised of
        the possibility of such damage"""),
    ("isc", """permission to use copy modify and or distribute this software for any purpose with or
        without fee is hereby granted provided that the above copyright notice and this permission
        notice appear in all copies"""),
    ("isc", """the software is provided as is and the author disclaims all warranties with regard to this
        software including all implied warranties of merchantability and fitness"""),
    ("isc", """in no event shall the author be liable for any special direct indirect or consequential
        damages or any damages whatsoever resulting from loss of use data or profits whether in an
        action of contract negligence or other tortious action arising out of or in connection with
        the use or performance of this software"""),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", """if a copy of the mpl was not distributed with this file you can obtain one at https mozilla
        org mpl 2 0"""),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-3", "gnu general public license v3"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-2", "gnu general public license v2"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
]
MIN_RUN = 3
MAX_GAP = 12
MIN_COVER = 0.6
#: Notices of fewer words count only where they stand whole: their parts are ordinary phrases.
SHORT_NOTICE = 16

SCHEMA = """doc_id long, n_words long, n_phrases long, first_word long, last_word long,
    phrase_labels array<string>, labels array<string>, score double,
    spans array<struct<label: string, first_word: long, last_word: long, cover: double>>"""


class LicenceAutomaton:
    """Generalised suffix automaton over the words of phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        self.phrases = [(text.split(), label) for text, label in phrases.items()]
        self.notices = ([(label, re.findall(r"\S+", text)) for label, text in notices]
                        + [(label, words) for words, label in self.phrases])
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # notice: where the state's words first end in it
        for number, (_, words) in enumerate(self.notices):
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, word)
                self.ends[state].setdefault(number, place)
        by_length = sorted(range(1, len(self.next)), key=lambda s: -self.length[s])
        for state in by_length:
            for number, place in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[number] = min(place, above.get(number, place))
        self.named: list[list[int]] = [[] for _ in self.next]  # phrases that end the state's words
        for number, (words, _) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.next[state][word]
            self.named[state].append(number)
        for state in reversed(by_length):
            self.named[state] = self.named[state] + self.named[self.link[state]]
        grams = sorted({tuple(w[i:i + 3]) for _, w in self.notices for i in range(len(w) - 2)})
        known = sorted({word for gram in grams for word in gram})
        size = np.array([len(word.encode()) for word in known])
        low = np.frombuffer("".join(known).encode(), np.uint8)
        keys = dict(zip(known, word_keys(low, np.cumsum(size) - size, size)))
        self.words = np.sort(np.array(list(keys.values()), np.uint64))
        number = {word: int(np.searchsorted(self.words, key)) for word, key in keys.items()}
        self.grams = np.sort([self._gram(*(number[w] for w in gram)) for gram in grams])

    def _gram(self, a, b, c):
        return (a * len(self.words) + b) * len(self.words) + c

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _extend(self, last: int, word: str) -> int:
        """Add ``word`` after the words of state ``last``; returns their joint state."""
        if word in self.next[last]:
            return self._right_length(last, word)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        self.ends.append({})
        new, state = len(self.next) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._right_length(state, word)
        return new

    def _right_length(self, state: int, word: str) -> int:
        """The state after ``word``, split off first if it also stands for longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._copy(target, self.length[state] + 1)
        self.link[target] = split
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def seeds(self, keys: np.ndarray) -> np.ndarray:
        """Indices of words that start three words standing together in a notice."""
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == keys)
        known = known[:-2][(known[2:] - known[:-2]) == 2] if len(known) > 2 else known[:0]
        grams = self._gram(at[known], at[known + 1], at[known + 2])
        place = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return known[self.grams[place] == grams]

    def statistics(self, words: list[str]):
        """Per word: automaton state and length of the longest run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def scan(self, start: int, words: list[str], phrases: list, spans: dict) -> None:
        """Read one stretch of a text whose first word has index ``start``: note phrase
        places, and lengthen or begin the spans of each notice."""
        seen = list(self.statistics(words))
        for i, (state, length) in enumerate(seen):
            for number in self.named[state]:
                size = len(self.phrases[number][0])
                if size <= length:
                    phrases.append((start + i - size + 1, self.phrases[number][1]))
            grows = i + 1 < len(seen) and seen[i + 1][1] == length + 1
            if length < MIN_RUN or grows:
                continue
            first = start + i - length + 1
            for number, end in self.ends[state].items():
                open_spans = spans.setdefault(number, [])
                begin = end - length + 1
                if open_spans:
                    last = open_spans[-1]
                    skipped = max(0, last["next"] - begin, last["last"] + 1 - first)
                    if (begin + skipped <= end and skipped < length
                            and first - last["last"] - 1 <= MAX_GAP):
                        last |= {"last": start + i, "next": end + 1,
                                 "covered": last["covered"] + length - skipped}
                        continue
                open_spans.append({"first": first, "last": start + i, "next": end + 1,
                                   "covered": length})

    def report(self, phrases: list, spans: dict) -> dict:
        """Labels, score and covered spans of one text."""
        found = {}
        for number, chains in spans.items():
            label, words = self.notices[number]
            for chain in chains:
                cover = min(1.0, chain["covered"] / len(words))
                whole = cover == 1 and chain["last"] - chain["first"] + 1 == len(words)
                if whole or cover >= MIN_COVER and len(words) >= SHORT_NOTICE:
                    at = (label, chain["first"], chain["last"])
                    found[at] = max(cover, found.get(at, 0.0))
        named = {label for _, label in phrases}
        return {
            "n_phrases": len(phrases),
            "first_word": min((at for at, _ in phrases), default=None),
            "last_word": max((at for at, _ in phrases), default=None),
            "phrase_labels": sorted(named),
            "labels": sorted(named | {label for label, _, _ in found}),
            "score": max([*found.values(), 1.0 if named else 0.0]),
            "spans": [{"label": label, "first_word": first, "last_word": last, "cover": cover}
                      for (label, first, last), cover in sorted(found.items())],
        }


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document: word count, phrase places, licence labels and spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL or
    empty text has no words, no labels and score 0.  Repeated rows are reported
    each.  Columns: ``n_phrases`` counts all places of ``phrases``, ``first_word``
    and ``last_word`` are the smallest and largest of their starts (from 0),
    ``score`` is the largest share of a notice found in one span.  Phrases need
    three words or more and are lower-case, split at anything but letters and digits.
    """
    if any(len(text.split()) < MIN_RUN for text in phrases):
        raise ValueError(f"phrases need at least {MIN_RUN} words")

    def scan(batches):
        automaton = worker_state(f"licences {sorted(phrases.items())} {notices}",
                                 lambda: LicenceAutomaton(phrases, notices))
        schema = None
        for block in blocks(batches, "text"):
            words = Words(block.column("text"))
            n_words = np.diff(words.begin)
            empty = automaton.report([], {})
            rows = [empty] * block.num_rows
            seeds = automaton.seeds(words.keys)
            text = np.searchsorted(words.begin, seeds, "right") - 1
            inside = seeds + 2 < words.begin[text + 1]
            seeds, text = seeds[inside], text[inside]
            # seeds one or two words apart belong to one stretch
            breaks = np.flatnonzero((np.diff(seeds) > 2) | (np.diff(text) > 0)) + 1
            found: dict[int, tuple[list, dict]] = {}
            for stretch, of in zip(np.split(seeds, breaks), np.split(text, breaks)):
                if len(stretch):
                    first, last = int(stretch[0]), int(stretch[-1]) + 3
                    automaton.scan(first - int(words.begin[of[0]]),
                                   [words[i] for i in range(first, last)],
                                   *found.setdefault(int(of[0]), ([], {})))
            for row, (places, spans) in found.items():
                rows[row] = automaton.report(places, spans)
            schema = schema or pa.schema([
                ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_phrases", pa.int64()),
                ("first_word", pa.int64()), ("last_word", pa.int64()),
                ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())),
                ("score", pa.float64()),
                ("spans", pa.list_(pa.struct([
                    ("label", pa.string()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("cover", pa.float64())])))])
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": doc, "n_words": int(n)} | row for doc, n, row in
                 zip(block.column("doc_id").to_pylist(), n_words, rows)], schema)

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(scan, SCHEMA))
