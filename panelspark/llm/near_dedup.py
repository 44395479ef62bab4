"""Group near-duplicate documents with Order MinHash and banded alignment.

Texts are sequences of five-word shingles, numbered where they repeat.  A sketch
holds, for each of ``SKETCHES`` hash functions, the ``SAMPLE`` shingles of smallest
hash in the order in which they stand in the text.  Texts with an equal entry are
candidates; they are linked if they have at least ``SIMILARITY`` of all their different
shingles in common, and an alignment limited to the diagonals that can matter shows
``ALIGNED`` of those in the same order.  Linked texts, directly or through others,
form a class.

How often a passage repeats must not hide a near copy, so every other hash function
passes over repeats, as the alignment does.

Large groups are not compared pair by pair: equal texts are one node from the start, and
nodes that share an entry are first compared with one of them only, the one that shares
its entries with the most others.  Other pairs are compared only if the links found so
far leave them in different classes.  Parity bits of the shingle sets rule out most pairs
that aren't alike, and never one that is, before any text is read again.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.text import Words, blocks, mixed
from panelspark.llm.selection import text_key
from panelspark.session import checkpoint_root, session_setting

SHINGLE, SIMILARITY, ALIGNED = 5, 0.8, 0.9
#: 24 entries of 4 shingles find a pair of similarity 0.8 with a chance of 0.99999, and
#: the 12 that pass over repeats find it with 0.998 however often passages repeat.
SKETCHES, SAMPLE = 24, 4
#: Shorter texts also get entries of 2: few shingles make 4 common ones unlikely.
SHORT, SHORT_SAMPLE = 80, 2
#: 64-bit words of a text's parity bits, which tell most texts of up to 2,000 shingles apart.
PARITY_WORDS = 16
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


class Shingles:
    """Numbered shingles of a block of texts, and a 128-bit key of each text's words."""

    def __init__(self, column: pa.Array):
        words = Words(column)
        number = np.diff(words.begin)
        text = np.repeat(np.arange(len(number)), number)
        place = np.arange(len(words.keys)) - words.begin[text]
        powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(int(number.max(initial=0)), _BASE))])
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(keys * powers[place])])
                for keys in (words.keys, mixed(words.keys))]
        self.content = np.column_stack([mixed((s[words.begin[1:]] - s[words.begin[:-1]]) ^ number.astype(np.uint64))
                                        for s in sums])
        keys = words.keys.copy()
        for ahead in range(1, SHINGLE):
            keys[:-ahead] = keys[:-ahead] * _BASE if ahead == 1 else keys[:-ahead]
            keys[:-ahead] ^= mixed(words.keys[ahead:] + np.uint64(ahead))
        whole = place + SHINGLE <= number[text]
        short = np.flatnonzero((number > 0) & (number < SHINGLE))  # one shingle of all words
        whole[words.begin[short]] = True
        keys[words.begin[short]] = self.content[short, 0]
        self.text = text[whole]
        self.begin = np.searchsorted(self.text, np.arange(len(number) + 1))
        self.keys = self._numbered(keys[whole])

    def _numbered(self, keys: np.ndarray) -> np.ndarray:
        """Tell apart the first, second, ... place of a shingle in its text."""
        own = keys ^ mixed(self.text.astype(np.uint64))
        order = np.argsort(own, kind="stable")
        new = np.ones(len(own), bool)
        new[1:] = own[order][1:] != own[order][:-1]
        run = np.flatnonzero(new)
        before = np.arange(len(own)) - np.repeat(run, np.diff(np.append(run, len(own))))
        times = np.zeros(len(own), np.uint64)
        times[order] = before
        self.repeats = times > 0
        return mixed(keys + times * _BASE)

    def different(self) -> np.ndarray:
        """Different shingles of each text."""
        return np.bincount(self.text[~self.repeats], minlength=len(self.begin) - 1)

    def parities(self) -> np.ndarray:
        """For each text, whether an odd number of its different shingles falls into each of
        ``64 * PARITY_WORDS`` bins.  Each bit in which two texts differ stands for at least one
        shingle that only one of them holds."""
        keys = self.keys[~self.repeats]
        bits = np.zeros((len(self.begin) - 1) * PARITY_WORDS, np.uint64)
        word = self.text[~self.repeats] * PARITY_WORDS + ((keys >> np.uint64(6)) % np.uint64(PARITY_WORDS)).astype(np.int64)
        np.bitwise_xor.at(bits, word, np.uint64(1) << (keys & np.uint64(63)))
        return bits.view(np.int64)

    def once(self) -> list[np.ndarray]:
        """Each text's shingles in order, without repeats."""
        return np.split(self.keys[~self.repeats], np.cumsum(self.different())[:-1])

    def sketches(self) -> list[np.ndarray]:
        """Entries of each text; none for a text without words."""
        number = self.different()
        held = np.flatnonzero(number)
        found = [np.zeros(0, np.int64)] * len(number)
        if not len(held):
            return found
        first, bits = self.begin[held], np.uint64(max(1, int(len(self.keys)).bit_length()))
        low, used = (np.uint64(1) << bits) - np.uint64(1), np.uint64(2 ** 64 - 1)
        place = np.arange(len(self.keys), dtype=np.uint64)
        entries = []
        for sketch in range(SKETCHES):
            order = (self.keys ^ mixed(np.array([sketch], np.uint64))) * _BASE
            order = ((order ^ (order >> np.uint64(31))) & ~low) | place  # smallest hash, with its place
            if sketch % 2:
                order[self.repeats] = used
            least = np.empty((SAMPLE, len(held)), np.uint64)
            for n in range(SAMPLE):
                least[n] = np.minimum.reduceat(order, first)
                taken = least[n] != used
                order[(least[n] & low)[taken]] = used
            for size, tag in ((SAMPLE, 0), (SHORT_SAMPLE, SKETCHES)):
                at = np.sort(np.where(least[:size] == used, used, least[:size] & low), axis=0)
                entry = np.full(len(held), mixed(np.array([sketch + tag], np.uint64))[0])
                for row in at:
                    key = np.where(row == used, np.uint64(0), self.keys[np.minimum(row, len(self.keys) - 1).astype(np.int64)])
                    entry = mixed(entry ^ key)
                entries.append(entry.view(np.int64))
        table = np.column_stack(entries)
        for row, text in enumerate(held):
            found[text] = table[row] if number[text] <= SHORT else table[row, ::2]
        return found


def alike(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY, aligned: float = ALIGNED) -> bool:
    """Whether two texts share ``least`` of their shingles, ``aligned`` of them in the same order.

    Neither text may repeat a shingle.  An alignment that long leaves few shingles
    unmatched, so none of its matches is further off the diagonal than their number;
    other matches are not looked at.
    """
    if min(len(one), len(other)) < least * max(len(one), len(other)):
        return False
    if len(one) == len(other) and (one == other).all():
        return True
    _, left, right = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    union = len(one) + len(other) - len(left)
    if len(left) < least * union - 1e-9:
        return False
    enough = aligned * len(left)
    near = np.abs(left - right) <= union - enough
    places = right[near][np.argsort(left[near])]
    if (places[1:] > places[:-1]).all():
        return len(places) >= enough
    ends: list[int] = []  # longest rising run of places
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends) >= enough


def _sketch(batches):
    for block in blocks(batches, "text"):
        shingles = Shingles(block.column("text"))
        content = pa.array([c.tobytes() if n else None for c, n in
                            zip(np.ascontiguousarray(shingles.content), np.diff(shingles.begin))], pa.binary())
        entries = shingles.sketches()
        ends = np.concatenate([[0], np.cumsum([len(x) for x in entries])]).astype(np.int32)
        rows = np.arange(block.num_rows + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("text_key"), content, pa.array(shingles.different()),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(entries))),
             pa.ListArray.from_arrays(rows * PARITY_WORDS, pa.array(shingles.parities()))],
            ["doc_id", "text_key", "content", "shingles", "entries", "parities"])


def _with_content(batches):
    for block in blocks(batches, "text"):
        content = np.ascontiguousarray(Shingles(block.column("text")).content)
        yield pa.RecordBatch.from_arrays(
            [pa.array([c.tobytes() for c in content], pa.binary()), block.column("text")], ["content", "text"])


def _linked(batches):
    for block in blocks(batches, "one_text"):
        one, other = Shingles(block.column("one_text")), Shingles(block.column("other_text"))
        linked = [alike(a, b) for a, b in zip(one.once(), other.once())]
        yield block.select(["one", "other"]).filter(pa.array(linked, pa.bool_()))


def _texts(some: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``content`` and ``text`` of some nodes, and perhaps of others whose documents share an id with them."""
    needed = nodes.join(some, "content", "left_semi").select("doc_id")
    return (docs.join(needed, docs["doc_id"].eqNullSafe(needed["doc_id"]), "left_semi").select("text")
            .mapInArrow(_with_content, "content binary, text string"))


def verified_links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of nodes (``one``, ``other``) whose texts align, found by reading the texts again.
    Pairs hold two whole texts, so few are handed to Python at once."""
    texts = _texts(pairs.select(F.explode(F.array("one", "other")).alias("content")).distinct(), nodes, docs)
    named = lambda side: texts.select(F.col("content").alias(side), F.col("text").alias(f"{side}_text"))
    linked = (pairs.join(named("one"), "one").join(named("other"), "other")
              .select("one", "other", "one_text", "other_text").mapInArrow(_linked, "one binary, other binary"))
    with session_setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "256"):
        return linked.checkpoint()


def may_be_alike() -> Column:
    """Whether the sizes and parity bits of nodes ``a`` and ``b`` allow the similarity: never false
    for texts that have it, since each differing bit is a shingle that they don't share."""
    apart = sum((F.bit_count(F.col("a.parities")[n].bitwiseXOR(F.col("b.parities")[n]))
                 for n in range(PARITY_WORDS)), F.lit(0))
    allowed = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("a.shingles") + F.col("b.shingles"))
    sizes = F.least("a.shingles", "b.shingles") >= SIMILARITY * F.greatest("a.shingles", "b.shingles") - 1e-6
    return sizes & (apart <= allowed + 1e-6)


def classes(links: DataFrame) -> DataFrame:
    """Connected components: for each linked ``node`` the smallest node it is joined with."""
    both = links.select(F.explode(F.array(F.struct(F.col("one").alias("node"), F.col("other").alias("near")),
                                          F.struct(F.col("other").alias("node"), F.col("one").alias("near"))))
                        .alias("link")).select("link.*").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min(F.least("node", "near")).alias("label")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("node", "near"), "near").groupBy("node")
                .agg(F.min("label").alias("near_label")))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                F.least("label", "near_label").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        step = step.join(jump, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("further", "label")).alias("label")).checkpoint()
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``class_id`` (smallest ``doc_id`` of its class), ``class_size``
    and ``kept`` (one document of each class).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    compared without case and punctuation.  Texts without any word, NULL ones
    included, are each a class of their own.  Of repeated rows one is kept;
    documents without an id are kept only where no other of the class has one.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = (docs.withColumn("text_key", text_key())
                .mapInArrow(_sketch, "doc_id long, text_key long, content binary, shingles long, "
                           "entries array<long>, parities array<long>")
                .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    nodes = (sketched.where("content is not null").groupBy("content")
             .agg(F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"),
                  F.first("entries").alias("entries"), F.first("parities").alias("parities")).checkpoint())
    places = nodes.select("content", "shingles", F.explode("entries").alias("entry"))
    shared = places.groupBy("entry").agg(F.count("*").alias("size")).where("size > 1")
    places = places.join(shared, "entry").checkpoint()
    # The text that shares its entries with the most others is the likeliest to link them.
    central = places.groupBy("content").agg(F.sum("size").alias("met"))
    leaders = (places.join(central, "content").groupBy("entry")
               .agg(F.max(F.struct("met", "content")).getField("content").alias("leader")))
    first = (places.join(leaders, "entry").where("content != leader")
             .select(F.least("content", "leader").alias("one"), F.greatest("content", "leader").alias("other")).distinct())
    held = nodes.select("content", "shingles", "parities")
    first = (first.join(held.alias("a"), F.col("one") == F.col("a.content"))
             .join(held.alias("b"), (F.col("other") == F.col("b.content")) & may_be_alike())
             .select("one", "other").checkpoint())
    links = verified_links(first, nodes, docs)
    labels = classes(links)

    # What still lies in different classes, though it shares an entry, is compared pair by pair.
    labelled = places.join(labels.withColumnRenamed("node", "content"), "content", "left").select(
        "entry", "content", "shingles", F.coalesce("label", "content").alias("label"))
    split = labelled.groupBy("entry").agg(F.min("label").alias("_a"), F.max("label").alias("_b"), F.count("*").alias("_n"))
    open_places = (labelled.join(split.where("_a != _b and _n > 2").select("entry"), "entry")
                   .join(nodes.select("content", "entries", "parities"), "content").checkpoint())
    one, other = open_places.alias("a"), open_places.alias("b")
    rest = (one.join(other, "entry")
            .where("a.content < b.content and a.label != b.label")
            .where(may_be_alike())
            .where(F.col("entry") == F.array_min(F.array_intersect("a.entries", "b.entries")))  # each pair once
            .select(F.col("a.content").alias("one"), F.col("b.content").alias("other"))
            .join(first, ["one", "other"], "left_anti").checkpoint())
    if not rest.isEmpty():
        more = verified_links(rest, nodes, docs)
        if not more.isEmpty():
            labels = classes(links.union(more))

    labels = labels.withColumnRenamed("node", "content")
    classed = sketched.select("doc_id", "text_key", "row", "content").join(labels, "content", "left").select(
        "doc_id", "text_key", "row", F.coalesce("label", "content").alias("label"))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    groups = (classed.where("label is not null").groupBy("label")
              .agg(F.min(order).alias("_least"), F.count("*").alias("_size")).where("_size > 1"))
    return classed.join(groups, "label", "left").select(
        "doc_id", F.when(F.col("_size") > 1, F.col("_least.doc_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce(F.col("_least.row") == F.col("row"), F.lit(True)).alias("kept"), "text_key")
