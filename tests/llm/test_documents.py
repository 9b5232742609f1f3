"""Document operators against plain recomputation, exact libraries and held-out labels."""

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamgraph.llm import decontamination, licenses, near_duplicates, packing, quality, rules, sharding, tokens
from streamgraph.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def prose(rng, words=60):
    return [rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(200)) for _ in range(words)]


def test_tokens_equal_the_library(spark, texts, library):
    # Made-up texts with white space and special strings that must not be split at words.
    odd = ["a  b", " a", "a ", "a \n b", "x\n\n y", "  z", "it's<|endoftext|> 12 é 漢字", "\x1c a \x85 b", "a\t b"]
    rows = list(texts.items()) + list(enumerate(odd, 10**6))
    found = {r.doc_id: r for r in tokens.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), sample_documents=20).collect()}
    for doc_id, text in rows:
        assert found[doc_id].n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:80]
        assert found[doc_id].n_bytes == len(text.encode())


def test_packed_pieces_restore_every_document(spark, small_dir, texts, library):
    pieces = packing.packed_documents(spark, small_dir).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in texts.items():
        ids, at = [*library.encode(text, add_special_tokens=False).ids, 0], 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024
    assert sum(p.length for p in pieces) > 0.97 * 1024 * len(by_sequence)


def test_differencing_uses_every_item_once():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.randint(1, 50) for _ in range(rng.randint(0, 30))]
        windows = packing.difference(sizes, rng.randint(1, 9))
        assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
    assert [sum([8, 7, 6, 5, 4][i] for i in w) for w in packing.difference([8, 7, 6, 5, 4], 2)] in ([16, 14], [14, 16])


def test_shards_hold_equal_bytes(spark, mid_dir, tmp_path):
    wanted = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = sharding.sharded_documents(spark, mid_dir, map_folder=str(tmp_path / "map")).toPandas()
    assert {r.doc_id: (r["size"], r.text_crc32) for _, r in rows.iterrows()} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in wanted.items()}
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() < 1.02 * sizes.min()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    # Another run goes on from the stored map, and moves little for one more shard.
    grown = sharding.sharded_documents(spark, mid_dir, 25, str(tmp_path / "map")).toPandas()
    moved = rows.merge(grown, on="doc_id").query("shard_x != shard_y")
    assert 0 < moved.size_x.sum() < 0.15 * rows["size"].sum()
    assert [p.name for p in sorted((tmp_path / "map").glob("batch_id=*"))] == ["batch_id=0", "batch_id=1", "batch_id=2"]


def test_copies_spread_over_shards(spark):
    # Made-up rows: very many copies without id and text, one of them with another text.
    docs = spark.range(70_000).selectExpr("cast(null as long) doc_id", "if(id = 5, 'x', null) text", "id size")
    rows = sharding.shard(docs, 4)
    sizes = [r.bytes for r in rows.groupBy("shard").agg({"size": "sum"}).toDF("shard", "bytes").collect()]
    assert sum(sizes) == 8 * 70_000 + 1 and max(sizes) < 1.02 * min(sizes)
    assert sharding.shard(docs.limit(0), 4).count() == 0


def test_rebalancing_moves_little(spark):
    first = sharding.first_map(spark, 4, slots=64)
    sizes = spark.range(64).selectExpr("cast(id as int) virtual_slot", "100 + id bytes")
    second = sharding.rebalance(first, sizes, 4).toPandas()
    third = sharding.rebalance(spark.createDataFrame(second), sizes, 5).toPandas()
    assert set(second.version) == {1} and set(third.version) == {2}
    moved = second.merge(third, on="virtual_slot").query("shard_x != shard_y")
    assert set(third.shard) == set(range(5)) and len(moved) < 24


def test_rule_counts_equal_plain_ones(spark, small_dir, texts):
    def plain(text):
        words = WORDS.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    for r in rules.judged_documents(spark, small_dir).collect():
        assert tuple(r[m] for m in rules.METRICS) == plain(texts[r.doc_id])


def test_rules_and_classifier_agree_with_labels(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").toPandas()
    kept = labels.merge(rules.judged_documents(spark, folder).select("doc_id", "kept").toPandas(), on="doc_id").groupby("quality").kept.mean()
    assert kept[1] > 0.95 and kept[0] < 0.1
    scored = labels.merge(quality.scored_documents(spark, folder).toPandas(), on="doc_id").query("held_out")
    right = scored.predicted == scored.quality
    assert right.mean() > 0.95 and right[scored.quality == 1].mean() > 0.97


def test_near_duplicates_equal_all_comparisons(spark):
    # Made-up families of edited copies, so that chains of links matter.
    rng = random.Random(5)
    docs = []
    for _ in range(12):
        original = prose(rng)
        for _ in range(rng.choice([1, 2, 40])):
            copy = [w if rng.random() > rng.choice([0, 0.03, 0.08]) else "edited" + str(rng.random()) for w in original]
            docs.append((len(docs), " ".join(copy)))
    sets = {i: {tuple(w[k : k + 2]) for k in range(len(w) - 1)} for i, w in ((i, t.split()) for i, t in docs)}
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if root[i] != root[j] and 100 * shared >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_crowded_bucket_of_one_template():
    # Made-up pages that share a template but are under 0.8 similar, with a few closer pairs.
    rng = random.Random(6)
    template = [f"t{i}" for i in range(330)]
    pages = [template + [f"w{rng.randrange(10**6)}" for _ in range(70)] for _ in range(2000)]
    for i in range(0, 100, 10):
        pages[i + 1] = [*pages[i][:-5], *"made up for this test".split()]
    sets = [near_duplicates.shingles(" ".join(words), 2) for words in pages]
    registers = [near_duplicates.sketch(items) for items in sets]
    block = [{"member": i, "component": i, "registers": r.tobytes(), "shingles": s.tobytes()} for i, (r, s) in enumerate(zip(registers, sets, strict=True))]
    found = set()
    started = time.monotonic()
    for band in range(near_duplicates.BANDS):
        found |= {tuple(sorted(link)) for link in near_duplicates._compare_blocks(block[:200], block, band, 80)}
    assert time.monotonic() - started < 120
    assert found == {(i, i + 1) for i in range(0, 100, 10)}


def test_crowded_buckets_in_several_blocks(spark):
    # Made-up sets in one bucket: three members, of which two are alike, each in a block of its own.
    words = [f"w{i}" for i in range(100)]
    texts = ["x y z", " ".join(words), " ".join([*words[:-2], "other", "end"]), " ".join(words[::-1])]
    rows = []
    for member, text in enumerate(texts):
        items = near_duplicates.shingles(text, 2)
        rows.append((member, near_duplicates.sketch(items).tobytes(), items.tobytes()))
    sets = spark.createDataFrame([(m, bytearray(r), bytearray(s)) for m, r, s in rows], "member long, registers binary, shingles binary")
    keys = near_duplicates.band_keys(np.stack([np.frombuffer(r, np.uint16) for _, r, _ in rows]))
    band = int(np.flatnonzero(keys[1] == keys[2])[0])
    crowded = spark.createDataFrame([(int(keys[1][band]), m, 0) for m in range(4)], "bucket long, member long, pivot long")
    components = spark.createDataFrame([], "node long, component long")
    for block_bytes in (1, 100, 4 << 20):
        found = near_duplicates._links_across(crowded, components, sets, 80, block_bytes).collect()
        assert {tuple(sorted(link)) for link in found} == {(1, 2)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(51)} | {(100, 100), (101, 100)}


def test_edited_items_are_found(spark):
    rng = random.Random(3)
    item = prose(rng, 40)
    edited = item[:10] + ["changed"] + item[11:25] + item[26:30] + ["added"] + item[30:]
    far = [w if i % 4 else "changed" for i, w in enumerate(item)]
    docs = [(1, prose(rng) + [w.upper() + "," for w in item] + prose(rng)), (2, prose(rng) + edited), (3, prose(rng) + far), (4, prose(rng, 500))]
    found = decontamination.find_items(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"),
        spark.createDataFrame([(9, " ".join(item)), (8, " ".join(prose(rng)))], "item_id long, text string"),
        block_items=1,
    )
    assert {(r.doc_id, r.item_id, r.distance) for r in found.collect()} == {(1, 9, 0), (2, 9, 3)}


def test_word_distance_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(500):
        item, text = (rng.choices("abcd", k=k) for k in (rng.randint(1, 12), rng.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert decontamination.closest(item, text) == (min(row), row.index(min(row)))


def test_license_notices(spark):
    # Made-up documents with one exact, one edited and one unrelated use of license words.
    docs = [
        (1, "Some code. Released under the MIT License. More. Licensed under the Apache License, version 2.0."),
        (2, "This little work is licensed under the old GNU General Public License version 3"),
        (3, "She got a driving license with permission of the town."),
    ]
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in sorted(found)] == [(1, "Apache-2.0"), (1, "MIT"), (2, "GPL-3.0")]


def test_variants_of_licenses_are_told_apart():
    # Made-up notices, each close to that of another license.
    wanted = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "CC-BY-3.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3": "LGPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2": "GPL-2.0",
        "This library is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Released under the ISC License.": "ISC",
        "Released under the Example License.": None,
        'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.": "ECL-2.0",
        "You may not use this file except in compliance with the License Agreement of Example Corp.": None,
        "License: MIT": "MIT",
        "Dual licensed under MIT or Apache-2.0": "MIT OR Apache-2.0",
        "He left his license at home when MIT called.": None,
        "This work is licensed under the GNU General Public License, version 9": None,
    }
    search = licenses.NoticeSearch(licenses.NOTICES, 0.8)
    for text, license_id in wanted.items():
        assert [found[0] for found in search.matches(text)] == [license_id] * (license_id is not None), text


def test_alignment_equals_the_longest_common_subsequence():
    # Made-up notices of different words, some of them lost, added and changed. (Words that
    # repeat within a gap are no anchors, so with them an alignment can be shorter.)
    rng = random.Random(8)
    for _ in range(300):
        notice = rng.sample([f"w{i}" for i in range(50)], rng.randint(1, 40))
        text = [w for word in notice for w in ([], [word], [word], [word], [word, "added"], ["changed"])[rng.randrange(6)]]
        longest = [0] * (len(text) + 1)
        for word in notice:
            before, longest = longest, [0]
            for j, other in enumerate(text, 1):
                longest.append(before[j - 1] + 1 if word == other else max(before[j], longest[-1]))
        pairs = licenses.align(notice, text)
        assert all(notice[i] == text[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
        assert len(pairs) == longest[-1]


def test_notices_are_found_without_any_set_word():
    # Made-up texts: a notice spelt differently, and one of the caller's with any one word changed.
    assert [m[0] for m in licenses.NoticeSearch(licenses.NOTICES, 0.8).matches("Code. Released under the MIT Licence.")] == ["MIT"]
    notice = "free and unencumbered software released into the public domain"
    search = licenses.NoticeSearch([("own", notice)], 0.8)
    for lost in range(9):
        words = ["changed" if i == lost else word for i, word in enumerate(notice.split())]
        assert [m[0] for m in search.matches(" ".join(["before", *words, "after"]))] == ["own"]


def test_many_hits_in_one_text_take_linear_time():
    search = decontamination.ItemSearch([(1, "one two three four five six seven eight nine ten")], 0.1)
    text = "one two three four five six seven eight nine ten " * 100_000
    started = time.monotonic()
    assert search.matches(text) == {1: (0, 0, 9)}
    assert time.monotonic() - started < 60
