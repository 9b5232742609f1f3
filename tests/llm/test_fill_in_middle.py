"""Fill-in-the-middle texts against a plain recomputation and as an exact round trip."""

import hashlib
import random
import re

import numpy as np
import pytest

from streamgraph.llm.boundaries import ArrayContainer, BitmapContainer, PositionSet, RunContainer, container
from streamgraph.llm.fill_in_middle import fill_in_middle, original_text, rearranged_documents, unit_ends

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """``n, form, output, prefix_chars, middle_chars`` of one text."""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", text, None, None
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if h[3] % 100 < 80:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_every_document_of_a_folder(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = rearranged_documents(spark, small_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        n, form, output, prefix, middle = plainly(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(texts[r.doc_id]))


def test_odd_rows(spark):
    # Made-up texts: missing, empty, only white space, with markers, and longer than one chunk.
    texts = [None, "", " ", " \n a", "a \t", "é漢 字\x85 b", "half a marker <P", "a <M> b", "word " * 60_000, "x" * 200_000 + " y", "𝄞 " * 30_000]
    rows = [(doc_id, text, "x", 1) for text in texts for doc_id in (None, 1, 2, 3, 7, 8, 9, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    for unit in ("word", "character"):
        changed = fill_in_middle(docs, unit=unit).withColumn("restored", original_text())
        found = sorted((str(r.doc_id), r.restored) for r in changed.collect())
        assert found == sorted((str(r[0]), r[1] or "") for r in rows)
    found = sorted((str(r.doc_id), r.n, r.form, r.text, r.prefix_chars, r.middle_chars) for r in fill_in_middle(docs).collect())
    assert [f[:4] for f in found] == sorted((str(r[0]), *plainly(r[0], r[1] or "")[:3]) for r in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "a", " a b  ", "é漢字" * 9, "ab cd\n" * 40_000, "a" * 70_000])
def test_character_units(text):
    ends = unit_ends(np.frombuffer(text.encode(), np.uint8), "character")
    assert len(ends) == len(text)
    for rank in range(0, len(text), max(1, len(text) // 50)):
        assert ends.select(rank) + 1 == len(text[: rank + 1].encode())


def test_containers_find_every_rank():
    rng = random.Random(3)
    few, many = sorted(rng.sample(range(1 << 16), 900)), sorted(rng.sample(range(1 << 16), 30_000))
    runs = [*range(5, 9000), *range(9500, 9501), *range(20_000, 1 << 16)]
    whole = PositionSet()
    for start, (positions, kind) in enumerate([(few, ArrayContainer), (many, BitmapContainer), ([], None), (runs, RunContainer)]):
        whole.add_chunk(start << 16, np.array(positions, np.int64))
        if kind:
            held = container(np.array(positions))
            assert isinstance(held, kind)
            assert [held.select(i) for i in range(len(positions))] == positions
    everything = few + [p + (1 << 16) for p in many] + [p + (3 << 16) for p in runs]
    assert len(whole) == len(everything)
    assert [whole.select(i) for i in range(0, len(everything), 97)] == everything[::97]
