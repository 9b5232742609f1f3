"""Find documents that contain benchmark items, even with some words changed.

An item may differ from a passage in a tenth of its words. Cut into one piece more than
that budget of errors, at least one piece must stand in the passage unchanged. Documents
are searched for all pieces in one pass, and each hit is verified by the edit distance in
words between the item and the text around it, computed bit-parallel (Myers, 1999).

Benchmark items are a query set that goes to every worker, in blocks of bounded size, so
documents are never shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.tables import read_columns, whole_text

WORD = re.compile(r"\w+")
MATCHES = "item_id long, distance int, first_word long, last_word long"


def words_of(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    return WORD.findall(text.lower())


def pieces(length: int, budget: int) -> list[tuple[int, int]]:
    """Cut ``length`` words into ``budget`` + 1 runs of near-equal length."""
    cuts = [length * i // (budget + 1) for i in range(budget + 2)]
    return list(zip(cuts, cuts[1:], strict=False))


def closest(item: list[str], text: list[str]) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a run of ``text``, and where the first such run ends."""
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    whole, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, distance = whole, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        equal = places.get(word, 0)
        vertical = equal | falls
        horizontal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ~(horizontal | rises) & whole, rises & horizontal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & whole, down << 1 & whole
        rises, falls = down | ~(vertical | up) & whole, up & vertical
        best = min(best, (distance, end))
    return best


class ItemSearch:
    """Search texts for a block of items ``(item_id, text)``."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self._items = [(item_id, words, int(len(words) * error_share)) for item_id, text in items if (words := words_of(text))]
        places = defaultdict(list)
        for number, (_, words, budget) in enumerate(self._items):
            for start, stop in pieces(len(words), budget):
                places[f" {' '.join(words[start:stop])} "].append((number, start))
        self._pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self._pieces.add_word(piece, (len(piece), where))
        if places:
            self._pieces.make_automaton()

    def matches(self, text: str) -> dict[int, tuple[int, int, int]]:
        """By item id: edits, and the first and last word of the text where the item lies."""
        found: dict[int, tuple[int, int, int]] = {}
        if not self._items:
            return found
        words = words_of(text)
        line, tried = f" {' '.join(words)} ", set()
        spaces = None
        for end, (length, where) in self._pieces.iter(line):
            if spaces is None:
                spaces = [i for i, character in enumerate(line) if character == " "]
            at = bisect_left(spaces, end - length + 2) - 1
            for number, start in where:
                item_id, item, budget = self._items[number]
                first = max(0, at - start - budget)
                if (number, first) in tried:
                    continue
                tried.add((number, first))
                edits, stop = closest(item, words[first : at - start + len(item) + budget])
                if edits <= budget:
                    match = (edits, max(0, first + stop - len(item)), first + stop - 1)
                    found[item_id] = min(match, found.get(item_id, match))
        return found


def find_items(docs: DataFrame, items: DataFrame, error_share: float = 0.1, block_items: int = 20_000) -> DataFrame:
    """Every item that a document contains: ``doc_id, item_id, distance, first_word, last_word``.

    ``docs(doc_id, text)`` is read once for each block of about ``block_items`` rows of
    ``items(item_id, text)``. Case, punctuation and white space do not count. Items and
    documents that are null or have no words match nothing; of several places in one
    document the closest match is reported, at the earliest place among equals. Repeated
    documents are reported one by one, items that share an id as one. Document ids may be of
    any type.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna(subset=["text"])
    blocks = max(1, -(-items.count() // block_items))
    return reduce(DataFrame.unionByName, (_find_block(texts, items, b, blocks, error_share) for b in range(blocks)))


def _find_block(texts: DataFrame, items: DataFrame, block: int, blocks: int, error_share: float) -> DataFrame:
    chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
    shared = texts.sparkSession.sparkContext.broadcast(sorted({tuple(r) for r in chosen}, key=str))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(shared.value, error_share)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                rows += ((row, item_id, *match) for item_id, match in search.matches(text.as_py()).items())
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            columns[0] = batch["doc_id"].take(columns[0])
            yield pa.record_batch(columns, ["doc_id", "item_id", "distance", "first_word", "last_word"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {MATCHES}")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents of ``folder`` contain."""
    return find_items(read_columns(spark, folder, "documents", "doc_id", "text"), read_columns(spark, folder, "benchmark", "item_id", "text"))
