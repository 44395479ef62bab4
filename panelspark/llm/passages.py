"""Remove passages that occur more than once, byte by byte.

A byte goes if some string of ``length`` bytes around it also starts anywhere else.  To find
such strings, every window of that length picks an anchor, the piece of it with the
smallest hash: equal windows pick equal anchors at equal places.  Neighbouring windows mostly share
theirs, so a text is a row of runs of windows.

* An anchor that occurs once: its windows occur once.
* Runs that are equal as a whole: all their windows are repeated.
* Different runs around equal anchors may have some windows in common, as at the edges of a
  shared passage.  Their suffixes are sorted, and windows that share ``length`` bytes with a
  neighbour in that order are repeated.
* Where very many different runs share an anchor, as around a common line, one task could not
  sort them.  Their windows are counted by hash instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.suffixes import END, common_prefixes, sorted_suffixes
from panelspark.llm.text import blocks, mixed, utf8
from panelspark.session import checkpoint_root

SLICE = 1 << 20
#: Different runs around one anchor that are still sorted together, and windows sorted at a time.
MOST_RUNS = 1500
SORTED_WINDOWS = 1 << 17
_STEP = np.uint64(0x9FB21C651E98DF25)


def piece_size(length: int) -> int:
    """Bytes of an anchor: the largest power of two within a third of the window."""
    return 1 << max(length // 3, 1).bit_length() - 1


def hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` bytes of ``data``, ``size`` being a power of two."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    step = min(size, 8)
    eight = np.ndarray((len(data),), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    found = mixed((eight[: len(data) - step + 1] & np.uint64((1 << 8 * step) - 1)) + np.uint64(1))
    while step < size:
        found = found[:-step] * _STEP + found[step:]
        found ^= found >> np.uint64(31)
        step *= 2
    return mixed(found)


def runs(data: np.ndarray, starts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The runs of windows of the texts that start at ``starts`` (and end at the next).

    ``text`` and ``start`` say where a run's first window is, ``windows`` how many it has,
    ``anchor`` and ``whole`` are hashes of its anchor and of all its bytes.  Equal runs that follow
    one another, as in a text that repeats a few letters, are one: ``copies`` counts them and
    ``reach`` their windows.
    """
    piece = piece_size(length)
    found = hashes(data, piece)
    wide = length - piece + 1
    if len(found) < wide:
        return {}
    low = np.uint64(0xFFFFFFFF)
    least = (found & ~low) | np.arange(len(found), dtype=np.uint64)
    step = 1
    while 2 * step <= wide:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < wide:
        least = np.minimum(least[: len(least) - (wide - step)], least[wide - step:])
    at = (least & low).astype(np.int64)
    first, last = starts[:-1], starts[1:] - length
    fits = last >= first
    cuts = np.concatenate([np.flatnonzero(at[1:] != at[:-1]) + 1, first[fits], last[fits] + 1])
    cuts = np.unique(np.append(cuts, len(at)))
    begin, end = cuts[:-1], cuts[1:]
    text = np.searchsorted(starts, begin, "right") - 1
    inside = begin <= last[text]
    begin, end, text = begin[inside], end[inside], text[inside]
    if not len(begin):
        return {}
    stop = end - 1 + length - piece
    whole = mixed((end - begin).astype(np.uint64))
    for part in range(-(-(wide + length) // piece)):
        whole = mixed(whole * _STEP + found[np.minimum(begin + part * piece, stop)])
    anchor = found[at[begin]]
    new = np.ones(len(begin), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (text[1:] != text[:-1])
    group = np.flatnonzero(new)
    after = np.append(group[1:], len(begin))
    return {"text": text[group], "start": begin[group] - starts[text[group]], "windows": (end - begin)[group],
            "reach": end[after - 1] - begin[group], "copies": after - group,
            "anchor": anchor[group].view(np.int64), "whole": whole[group].view(np.int64)}


def _find_runs(length: int):
    def find(batches):
        for batch in blocks(batches, "text", SLICE):
            data, starts = utf8(batch.column("text"))
            for at in range(0, max(len(data), 1), SLICE):
                # Windows that start in this slice; its last ones reach into the next.
                some = data[at: at + SLICE + length - 1]
                first, end = np.searchsorted(starts, [at, at + len(some)], "right")
                inner = np.concatenate([[0], starts[first:end] - at, [len(some)]])
                inner = np.maximum.accumulate(inner)
                found = runs(some, inner, length)
                if not found:
                    continue
                text = found.pop("text") + first - 1
                start = found.pop("start") + np.maximum(0, at - starts[text])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), batch.column("text_key").take(pa.array(text)),
                     pa.array(start)] + [pa.array(found[name]) for name in ("windows", "reach", "copies", "anchor", "whole")],
                    ["doc_id", "text_key", "start", "windows", "reach", "copies", "anchor", "whole"])
    return find


def repeated_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, which of its windows of ``length`` bytes also start elsewhere in ``strings``."""
    sizes = np.array([len(string) + 1 for string in strings])
    data = np.frombuffer(b"".join(part for string in strings for part in (string, bytes([END]))), np.uint8)
    begin = np.cumsum(sizes) - sizes
    windows = sizes - length
    order = sorted_suffixes(data, begin, begin + windows, length)
    owner = np.searchsorted(begin, order, "right") - 1
    order = order[order < (begin + windows)[owner]]
    shared = common_prefixes(data, order, length) >= length
    repeated = np.zeros(len(data), bool)
    repeated[order[shared]] = True
    repeated[order[np.flatnonzero(shared) - 1]] = True
    return np.split(repeated, begin[1:]) if len(begin) > 1 else [repeated]


_SPAN = "doc_id {ids}, text_key long, start long, stop long"


def _sort_runs(length: int):
    """Repeated windows of runs that arrive ordered by anchor, as spans of bytes."""
    def spans(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held)
        starts = table.column("start").to_numpy()
        found = repeated_windows(table.column("bytes").to_pylist(), length)
        rows, first, last = [], [], []
        for row in np.flatnonzero(table.column("single").to_numpy(zero_copy_only=False)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], found[row], [False]]).astype(np.int8)))
            rows += [row] * (len(edges) // 2)
            first.append(starts[row] + edges[::2])
            last.append(starts[row] + edges[1::2] - 1 + length)
        if rows:
            picked = table.select(["doc_id", "text_key"]).take(pa.array(rows)).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array(np.concatenate(first)), pa.array(np.concatenate(last))],
                ["doc_id", "text_key", "start", "stop"])

    def sort(batches):
        held, windows, anchor = [], 0, None
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            sizes = np.cumsum(batch.column("windows").to_numpy())
            cuts = np.flatnonzero(np.append(anchor is None or anchors[0] != anchor, anchors[1:] != anchors[:-1]))
            done = 0
            for cut in cuts.tolist():  # runs around one anchor stay together
                so_far = windows + (sizes[cut - 1] if cut else 0) - (sizes[done - 1] if done else 0)
                if so_far >= SORTED_WINDOWS:
                    yield from spans([*held, batch.slice(done, cut - done)])
                    held, windows, done = [], 0, cut
            held.append(batch.slice(done))
            windows += sizes[-1] - (sizes[done - 1] if done else 0)
            anchor = anchors[-1]
        if held:
            yield from spans(held)
    return sort


def _cut_runs(length: int):
    """The bytes of the runs listed in ``runs`` beside each text."""
    def cut(batches):
        for batch in blocks(batches, "text", SLICE):
            data, starts = utf8(batch.column("text"))
            listed = batch.column("runs")
            run = listed.flatten()
            text = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
            fields = {name: run.field(name) for name in ("anchor", "start", "windows", "single")}
            begin = starts[text] + fields["start"].to_numpy()
            size = fields["windows"].to_numpy() + length - 1
            for at in range(0, len(text), 4096):
                some = slice(at, at + 4096)
                pieces = [data[b: b + n].tobytes() for b, n in zip(begin[some].tolist(), size[some].tolist())]
                rows = pa.array(text[some])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                     *(fields[name].slice(at, 4096) for name in fields), pa.array(pieces, pa.binary())],
                    ["doc_id", "text_key", *fields, "bytes"])
    return cut


def _hash_windows(length: int):
    """Two hashes of every window of the runs, which together cover it."""
    def windows(batches):
        piece = piece_size(length)
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column("bytes")[row].as_buffer(), np.uint8)
                parts = hashes(data, piece)
                count = len(data) - length + 1
                keys = [np.zeros(count, np.uint64), np.ones(count, np.uint64)]
                for at in [*range(0, length - piece, piece), length - piece]:
                    keys = [mixed(key * _STEP + parts[at: at + count]) for key in keys]
                rows = pa.array(np.full(count, row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                     pa.array(batch.column("start")[row].as_py() + np.arange(count)),
                     *(pa.array(key.view(np.int64)) for key in keys)], ["doc_id", "text_key", "start", "left", "right"])
    return windows


def _remove(batches):
    for batch in blocks(batches, "text", SLICE):
        data, starts = utf8(batch.column("text"))
        listed = batch.column("spans")
        sizes = np.nan_to_num(listed.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        text = np.repeat(np.arange(batch.num_rows), sizes)
        flat = listed.flatten()
        begin, end = (starts[text] + flat.field(name).to_numpy() for name in ("start", "stop"))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
        gone = np.cumsum(change)[:-1] > 0
        # Neighbouring texts may both be cut at their common border, so each counts its own spans.
        edge = gone.copy()
        edge[1:] &= ~gone[:-1]
        borders = starts[:-1][starts[:-1] < len(data)]
        edge[borders] = gone[borders]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[starts] for x in (gone, edge))
        kept = data[~gone]
        kept_starts = starts - removed
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(np.diff(removed)), pa.array(np.diff(spans)),
             pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows,
                                              [None, pa.py_buffer(kept_starts.tobytes()), pa.py_buffer(kept.tobytes())])
             .cast(pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document (``doc_id``, ``text``) without the bytes of strings that occur more than once.

    One row per document: ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``n_removed``, ``n_spans``
    (removed stretches) and ``kept``, the remaining bytes in order, which may end inside a
    character.  A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else, in
    the same document or another.  All strings are judged on the input, so every copy of a passage
    goes.  NULL counts as empty; texts shorter than ``length`` stay whole; repeated rows are copies
    of each other, and extra columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    every = texts.mapInArrow(_find_runs(length), f"doc_id {ids}, text_key long, start long, windows long, reach long, "
                                                 "copies long, anchor long, whole long")
    # Most anchors occur once.  Finding them again costs less than keeping all runs.
    often = every.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    found = every.join(often, "anchor").checkpoint()
    example = F.struct("doc_id", "text_key", "start", "windows")
    distinct = found.groupBy("anchor", "whole").agg(F.sum("copies").alias("copies"), F.min(example).alias("run"))
    shared = (distinct.groupBy("anchor").agg(F.count("*").alias("runs"), F.min("copies").alias("fewest"))
              .where("runs > 1 and fewest = 1").drop("fewest"))
    repeated = distinct.where("copies > 1").select("anchor", "whole")
    whole = found.join(repeated, ["anchor", "whole"]).select(
        "doc_id", "text_key", "start", (F.col("start") + F.col("reach") + (length - 1)).alias("stop"))

    # Different runs around an anchor: fetch their bytes, one of each.
    mixed_runs = distinct.join(shared, "anchor").select(
        "run.doc_id", "run.text_key", F.struct(
            "anchor", "run.start", "run.windows", (F.col("copies") == 1).alias("single"), "runs").alias("run"))
    span = _SPAN.format(ids=ids)
    same = ["doc_id", "text_key"]
    per_text = mixed_runs.groupBy(*same).agg(F.collect_list("run").alias("runs"))

    def fetched(keep):
        some = per_text.withColumn("runs", F.filter("runs", keep)).where(F.size("runs") > 0)
        return texts.join(some, same).mapInArrow(
            _cut_runs(length), f"doc_id {ids}, text_key long, anchor long, start long, windows long, single boolean, bytes binary")

    sortable = fetched(lambda run: run.runs <= MOST_RUNS).repartition("anchor").sortWithinPartitions("anchor")
    sorted_spans = sortable.mapInArrow(_sort_runs(length), span)
    windows = fetched(lambda run: run.runs > MOST_RUNS).mapInArrow(
        _hash_windows(length), f"doc_id {ids}, text_key long, start long, left long, right long")
    twice = windows.groupBy("left", "right").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = windows.join(twice, ["left", "right"]).select(*same, "start", (F.col("start") + length).alias("stop"))
    spans = whole.union(sorted_spans).union(counted).groupBy(*same).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {ids}, n_bytes long, n_removed long, n_spans long, kept binary")
