"""The overlap join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from streamgraph.llm import set_join

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, tile string, member long, component long"


def plain_groups(rows, words, percent):
    """Shingle-set size and smallest linked id of every row, by comparing all pairs."""
    sets = []
    for _, text, *_ in rows:
        found = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        length = min(words, len(found))
        sets.append({tuple(found[i : i + length]) for i in range(len(found) - length + 1)} if found else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    ids = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            ids[root(i)] = min(ids.get(root(i), row[0]), row[0])
    return sorted((str(r[0]), len(sets[i]), None if r[0] is None else ids[root(i)]) for i, r in enumerate(rows))


def joined(spark, rows, words, percent):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in set_join.overlap_groups(docs, words, percent).collect())


def edited(rng, words, edits):
    """Made-up near copy: some words replaced, dropped or added."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(max(1, len(words)))
        words[at : at + 1] = rng.choice([[], ["new" + str(rng.random())], [*words[at : at + 1], "more" + str(rng.random())]])
    return words


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, words, percent):
    rng = random.Random(words)
    rows, template = [], [f"t{i}" for i in range(150)]
    for size in (1, 2, 4, 9, 10, 11, 30, 100, 400):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            rows.append((" ".join(edited(rng, base, edits) if edits else base)).upper())
    # Pages that share a template, from just too different to just similar enough.
    rows += [" ".join(template + [f"own{n}x{i}" for i in range(own)]) for n, own in enumerate([4, 5, 6, 7, 8, 9, 10, 12, 15] * 5)]
    rows += [None, "", " \n\t", "a", "A", "a b", "b a"]
    rng.shuffle(rows)
    rows = [(i + 10, text, "x", None, 1) for i, text in enumerate(rows)]
    rows += [rows[3], rows[4], (None, "b a", None, None, None), (11, "another text under an id used twice", "x", 1, 1)]
    assert joined(spark, rows, words, percent) == plain_groups(rows, words, percent)


def test_crowded_tiles_are_compared_in_blocks(spark, monkeypatch):
    """Many groups that meet in the same tiles, compared a few members at a time."""
    monkeypatch.setattr(set_join, "TILE_BLOCK", 4)
    # Every shingle looks equally frequent, so shared ones are not put last.
    monkeypatch.setattr(set_join, "shingle_levels", lambda texts, words: np.zeros(set_join.COUNTERS, np.uint16))
    rng = random.Random(1)
    template = [f"t{i}" for i in range(100)]
    rows = []
    for group in range(12):
        base = template + [f"g{group}x{i}" for i in range(rng.choice([6, 12, 14]))]
        rows += [" ".join(edited(rng, base, rng.choice([0, 1, 2]))) for _ in range(5)]
    rows = [(i, text, "x", 1, 1) for i, text in enumerate(rows)]
    assert joined(spark, rows, 3, 90) == plain_groups(rows, 3, 90)


def test_empty_table(spark):
    assert joined(spark, [], 3, 90) == []


def test_differing_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for size in (1, 7, 100, 3000):
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        b = np.unique(np.concatenate([a[size // 5 :], rng.integers(0, 2**64, size // 2, np.uint64)]))
        apart = len(np.setxor1d(a, b))
        one, other = set_join.bitmap(a), set_join.bitmap(b)
        width = min(len(one), len(other))
        assert np.bitwise_count(set_join._folded(one, width) ^ set_join._folded(other, width)).sum() <= apart
