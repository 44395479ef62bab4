"""Each operator against a plain statement of the same result, on small rows made up for the test."""

import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelspark.llm import (exact_dedup, fixity, licences, mixing, near_dedup, packing, selection, token_counts,
                            top_k, toxicity, url_filter)

DOCS = "doc_id long, text string, source string, extra int"
ODD = [(1, None, "a", 1), (2, "", None, None), (3, " \n\t ", "a", 1), (None, "hello  world", "b", 1),
       (5, "hello world", "b", 2), (5, "hello world", "b", 2), (6, "!?", None, 3), (7, "x" * 50_000, "b", 1)]
WORDS = ["river", "stone", "light", "winter", "garden", "music", "paper", "cloud", "silver", "bridge", "the", "of"]


def tokenizer(name):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return file, Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def text_of(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def test_licences(spark, odd, empty):
    mit = "Released under the MIT License."
    texts = ["a b " + mit, f"{mit} {mit}", "Apache License, Version 2.0", "cc-by-nc", "by the license of the river",
             "This work is licensed under the GNU General Public License, version 3."]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].phrase_labels for i in range(6)] == [["mit"], ["mit"], ["apache-2"], ["cc-by-nc"], [], []]
    assert (rows[1].n_phrases, rows[1].first_word, rows[1].last_word) == (2, 1, 6)
    assert rows[5].labels == ["gpl-3"] and rows[4].labels == [] and rows[4].score == 0
    assert licences.scan_licences(odd).count() == len(ODD) and licences.scan_licences(empty).count() == 0


def test_later_parts_of_a_notice_name_its_licence(spark):
    texts = {
        "mit": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
            NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
        "bsd": """1. Redistributions of source code must retain the above copyright notice, this list of conditions
            and the following disclaimer.""",
        "apache-2": """Unless required by applicable law or agreed to in writing, software distributed under the License
            is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
        "gpl": """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
            the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
            License for more details.""",
        "isc": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
            INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
        "mpl-2": """If a copy of the MPL was not distributed with this file, You can obtain one at
            https://mozilla.org/MPL/2.0/.""",
    }
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string"))
    assert [(r.labels, r.score) for r in found.orderBy("doc_id").collect()] == [([label], 1.0) for label in texts]
    automaton = licences.LicenceAutomaton({}, licences.NOTICES)
    for label, text in licences.NOTICES:  # no part of one licence reads as another's
        spans = {}
        automaton.scan(0, text.split(), [], spans)
        assert automaton.report([], spans)["labels"] == [label], text


def test_ordinary_phrases_and_other_licences_get_no_wrong_label(spark):
    texts = {
        "The album was released under the name Blue.": [],
        "licensed under the GNU General Public License version 2": ["gpl-2"],
        "Creative Commons Attribution 4.0 International License": ["cc-by"],
        "Creative Commons Attribution-NonCommercial 4.0 International License": ["cc-by-nc"],
        "licensed under the terms of the new contract, version 2.0 of it": [],
        "the software is provided as is": [],
    }
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {list(texts)[row.doc_id]: row.labels for row in found.collect()} == texts


def test_many_special_strings_take_no_longer_each(spark):
    file, library = tokenizer("byte_bpe_50k.json")
    texts = ["<|endoftext|>a" * 80_000, "it's <|endoftext|><|endoftext|>  b <|endoftext"]
    started = time.monotonic()
    rows = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).collect()
    assert time.monotonic() - started < 20
    assert {row.n_tokens for row in rows} == {160_000, len(library.encode(texts[1], add_special_tokens=False).ids)}


def test_matching_statistics_are_the_longest_runs():
    automaton = licences.LicenceAutomaton({}, [("x", "a b a b c a"), ("y", "b a b b c")])
    held = {tuple(w[i:j]) for _, w in automaton.notices for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    rng = random.Random(1)
    for _ in range(200):
        words = rng.choices("abcd", k=12)
        expected = [max((n for n in range(1, i + 2) if tuple(words[i + 1 - n:i + 1]) in held), default=0)
                    for i in range(12)]
        assert [length for _, length in automaton.statistics(words)] == expected


def test_token_counts_equal_the_library(spark, odd, empty):
    file, library = tokenizer("byte_bpe_50k.json")
    rng = random.Random(2)
    parts = ["'", "s", "re", "'ll", "L", " ", "  ", "\n", "\t", "é", "漢", "1", "!", "<|endoftext|>", " ", "\x00", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)] + ["it'r", "a'l", None]
    rows = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, 20).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 20), text
    assert token_counts.count_tokens(odd, file).count() == len(ODD)
    assert token_counts.count_tokens(empty, file).count() == 0


def test_packing_restores_every_document(spark, odd, empty):
    file, library = tokenizer("word_bpe_49k.json")
    rng = random.Random(3)
    texts = [text_of(rng, rng.randrange(60)) for _ in range(150)] + [None, "", "Á <|endoftext|>x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, file, 64).collect()
    places, tokens = defaultdict(list), 0
    for row in rows:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        part = ids[row.start:row.start + 64]
        assert row.length == len(part) and row.start == 64 * row.piece
        assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4"))
        places[row.sequence_id].append((row.offset, row.length))
        tokens += len(part)
    for pieces in places.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= 1.05 * math.ceil(tokens / 64) + 1
    assert packing.pack_documents(odd, file).select("doc_id").distinct().count() == 7
    assert packing.pack_documents(empty, file).count() == 0


def test_reduction_and_best_fit_are_near_the_optimum():
    def fewest(sizes, room):
        best = len(sizes)

        def place(i, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if i == len(sizes):
                best = len(bins)
                return
            for b in {bins[b]: b for b in range(len(bins)) if bins[b] + sizes[i] <= room}.values():
                place(i + 1, [*bins[:b], bins[b] + sizes[i], *bins[b + 1:]])
            place(i + 1, [*bins, sizes[i]])
        place(0, [])
        return best

    rng, worse = random.Random(4), 0
    for _ in range(400):
        sizes = sorted((rng.randint(1, 17) for _ in range(rng.randrange(1, 9))), reverse=True)
        plan = packing.Plan(Counter(sizes), 17)
        optimum = fewest(sizes, 17)
        worse += plan.sequences > optimum
        assert plan.reduced < plan.sequences or plan.sequences == optimum  # what is fixed is never worse
    assert worse <= 4


def test_mixing_reaches_the_weights(spark, odd, empty):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 10, "x").alias("text"),
                                    F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1}).cache()
    by_source = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(by_source["big"] - 3000) < 250 and abs(by_source["small"] - 3000) < 250
    copies = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert abs(copies[3] / 1000 - math.exp(-3) * 27 / 6) < 0.05
    assert mixed.exceptAll(mixing.mix_sources(docs, {"big": 1, "small": 1})).isEmpty()
    assert set(odd.columns) < set(mixing.mix_sources(odd).columns)
    assert mixing.mix_sources(empty).count() == 0


def test_url_rules_and_held_out_accuracy(spark):
    rng = random.Random(5)
    urls = [f"https://{rng.choice(['cheap-pills-now', 'win-big-casino']) if i % 4 == 0 else rng.choice(WORDS)}{i}.example.net/p/{i}?a=1"
            for i in range(1200)]
    table = spark.createDataFrame([(i, u, i % 4 == 0) for i, u in enumerate(urls)], "page_id long, url string, blocked boolean")
    held = url_filter.filter_urls(table.where("page_id >= 800"), table.where("page_id < 800")).collect()
    assert np.mean([(r.verdict == "block") == (r.page_id % 4 == 0) for r in held]) > 0.95
    cases = [(1, "http://A.Example.ORG/es/x"), (2, "http://example.org/en/12?q"), (3, "ftp://x.com/de/"), (4, "no url"),
             (5, None), (6, "http://shop.org"), (7, "http://notexample.org/es/")]
    pages = spark.createDataFrame(cases, "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.filter_urls(pages, table.limit(0)).collect()}
    assert rows == {1: ("a.example.org", "/es/x", "example.org/es/"), 2: ("example.org", "/en/12", "example.org/en/1"),
                    3: ("x.com", "/de/", "com/de/"), 4: ("", "", None), 5: ("", "", None), 6: ("shop.org", "", None),
                    7: ("notexample.org", "/es/", "org/")}


def test_domains_outside_the_fitted_sample_keep_their_own_labels(spark):
    blocked = [random.Random(n).random() < 0.5 for n in range(300)]
    urls = [(f"https://www.site{n + 100}.net/p/{i + 10}", blocked[n]) for n in range(300) for i in range(40)]
    labelled = spark.createDataFrame(urls, "url string, blocked boolean")
    for rows in (1, 200):
        scores = url_filter.UrlModel(labelled, sample_rows=rows).score(labelled).collect()
        assert len(scores) == len(urls) and all((r.block_score >= 0.5) == r.blocked for r in scores)


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_top_k_equals_brute_force(spark, spread):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(12, size=300)] * np.exp(rng.normal(size=(300, 1))) + spread * rng.normal(size=(300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 8), (302, [None] * 8)]
    rows += [(303, vectors[0].tolist()), (304, vectors[0].tolist())]
    found = top_k.top_k(top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>")),
                        F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i not in (300, 301, 302)}
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert sorted(map(tuple, found.collect())) == expected


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(400).select((F.col("id") % 3).cast("string").alias("file"), "id", fixity.warc_record(
        F.concat(F.lit("http://x/"), "id"), F.repeat(F.lit("page "), 300)).alias("record"))
    original = fixity.lay_out(pages, ["id"])
    assert fixity.audit_replicas(original, original).isEmpty()
    damaged = original.where("id != 7").withColumn(  # made-up damage
        "record", F.when(F.col("id") == 50, F.lit("?")).otherwise(F.col("record")))
    places = {r.id: (r.file, r.offset) for r in original.collect()}
    found = {(r.file, r.offset, r.damage) for r in fixity.audit_replicas(original, damaged).collect()}
    assert found == {(*places[7], "missing"), (*places[50], "changed")}
    assert fixity.audit_replicas(original, original.limit(0)).count() == 400


def test_toxicity_on_held_out_texts(spark, odd, empty):
    rng = random.Random(7)
    texts = [text_of(rng, 40) + (f" blorg{rng.randrange(10 ** 6)} and blorgish" if i % 5 == 0 else "") for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")  # "blorg" stands for abuse
    labels = docs.where("doc_id < 500").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.train_severity(docs, labels)
    graded = toxicity.grade_toxicity(docs, model).where("doc_id >= 500").collect()
    assert all(r.toxic == (r.doc_id % 5 == 0) for r in graded)
    assert toxicity.grade_toxicity(odd, model).where("toxic").count() == 0
    assert toxicity.grade_toxicity(empty, model).count() == 0
    assert toxicity.grade_toxicity(odd, toxicity.train_severity(odd, labels.limit(0))).count() == len(ODD)


def test_exact_copies(odd, empty):
    rows = exact_dedup.exact_duplicates(odd).collect()
    groups = Counter((r.keep_id, r.group_size) for r in rows)
    assert groups == {(1, 2): 2, (3, 1): 1, (5, 3): 3, (6, 1): 1, (7, 1): 1}
    assert sum(r.kept for r in rows) == 5
    assert exact_dedup.exact_duplicates(empty).count() == 0
    kept = selection.keep_decided(odd, exact_dedup.exact_duplicates(odd)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 5, 6, 7] and kept[0].__fields__ == odd.columns


def test_near_copies_equal_brute_force(spark, odd, empty):
    rng, texts = random.Random(8), []
    for _ in range(25):
        words = text_of(rng, rng.choice([8, 60, 300])).split()
        for edits in (0, 0, 1, 2, 12):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for i, one in enumerate(shingles):
        for j in range(i):
            if len(one & shingles[j]) >= 0.8 * len(one | shingles[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if x == b else x for x in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(root))
    assert sum(r.kept for r in rows) == len(set(root))
    assert {r.doc_id: r.class_size for r in near_dedup.near_duplicates(odd).collect()} == {
        1: 1, 2: 1, 3: 1, None: 3, 5: 3, 6: 1, 7: 1}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_moved_passages_are_not_alike():
    rng = random.Random(9)
    one, other = text_of(rng, 200), text_of(rng, 200)
    a, b = near_dedup.Shingles(pa.array([f"{one} {other}", f"{other} {one}"])).once()
    assert len(np.intersect1d(a, b)) > 0.9 * len(a) and not near_dedup.alike(a, b)


def test_parity_bits_never_exceed_the_shingles_not_shared():
    rng = random.Random(5)
    for size in (3, 60, 400, 3000):
        one = text_of(rng, size).split()
        other = [rng.choice(WORDS) if rng.random() < 0.03 else word for word in one]
        shingles = near_dedup.Shingles(pa.array([" ".join(one), " ".join(other), ""]))
        a, b, none = shingles.once()
        bits = shingles.parities().view(np.uint64).reshape(3, near_dedup.PARITY_WORDS)
        apart = int(np.bitwise_count(bits[0] ^ bits[1]).sum())
        assert apart <= len(np.setxor1d(a, b)) and (apart > 0) == (one != other)
        assert len(none) == 0 and not bits[2].any()
