"""Find license notices in documents by patience alignment with known notices.

Each notice has a few telling words, of which any text that covers it must hold one. Around
these words in a text, it is aligned with the notice:
words that occur once in both are anchors, the longest run of anchors in the same order is
kept, and the gaps between them are aligned the same way. The share of a notice's words
that align is its coverage, so notices are found with words added, lost or changed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from streamgraph.llm.notices import NOTICES
from streamgraph.llm.tables import map_batches, read_columns, whole_text

WORD = re.compile(r"\w+")
SLACK = 4
#: A notice of fewer words, such as "License: MIT", is found only as it stands.
FEW_WORDS = 4
#: Words that name a license. A notice that has one is found only where the text has it too.
NAMES = frozenset(
    "0bsd agpl apache boost bsd bsl cc creative eclipse educational epl gnu gpl isc lgpl mit mozilla mpl new simplified unlicense zlib".split()
)
#: Words that make another license of the one named; they may neither be lost nor added.
VARIANTS = frozenset("affero lesser library nc nd no noderivatives noderivs non noncommercial sa share sharealike".split())
#: Version numbers, also as in "v3", but no years.
VERSION = re.compile(r"[a-z]*\d{1,2}")


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions at which two word lists align, in order."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    pairs = [(i, i) for i in range(head)]
    middle_a, middle_b = a[head : len(a) - tail], b[head : len(b) - tail]
    start = (-1, -1)
    for anchor in [*_anchors(middle_a, middle_b), (len(middle_a), len(middle_b))]:
        if start != (-1, -1) or anchor != (len(middle_a), len(middle_b)):
            gap = align(middle_a[start[0] + 1 : anchor[0]], middle_b[start[1] + 1 : anchor[1]])
            pairs += [(head + start[0] + 1 + i, head + start[1] + 1 + j) for i, j in gap]
        if anchor[0] < len(middle_a):
            pairs.append((head + anchor[0], head + anchor[1]))
        start = anchor
    return pairs + [(len(a) - i, len(b) - i) for i in range(tail, 0, -1)]


def _anchors(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """The longest sequence, rising in both lists, of words that each list holds once."""
    once_a, once_b = ({w for w, n in Counter(words).items() if n == 1} for words in (a, b))
    place = {w: j for j, w in enumerate(b) if w in once_b}
    shared = [(i, place[w]) for i, w in enumerate(a) if w in once_a and w in place]
    ends, last, before = [], [], {}
    for pair in shared:
        pile = bisect_left(ends, pair[1])
        before[pair] = last[pile - 1] if pile else None
        ends[pile : pile + 1], last[pile : pile + 1] = [pair[1]], [pair]
    chain = [last[-1]] if last else []
    while chain and (earlier := before[chain[-1]]):
        chain.append(earlier)
    return chain[::-1]


def decisive(notice: list[str]) -> frozenset[int]:
    """Positions of the words that tell a notice from those of other licenses and versions.

    The zero of a version such as 4.0 is often left out and does not count.
    """
    number = [bool(VERSION.fullmatch(word)) for word in notice]
    return frozenset(
        i for i, word in enumerate(notice) if word in NAMES or word in VARIANTS or (number[i] and not (word == "0" and i and number[i - 1]))
    )


def same_license(notice: list[str], marks: frozenset[int], words: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether aligned ``words`` name the license of ``notice``, not another variant or version of it."""
    places = dict(pairs)
    if not marks <= places.keys():
        return False
    taken = set(places.values())
    for i, j in pairs if marks else []:
        if i + 1 == len(notice) or j + 1 == len(words) or j + 1 in taken:
            continue
        if words[j + 1] in VARIANTS and i + 1 in places:
            return False
        if VERSION.fullmatch(words[j + 1]) and (i in marks or notice[i] in ("license", "version")):
            return False
    return True


class NoticeSearch:
    """Search texts for notices ``(license, text)`` of which a share of ``coverage`` aligns."""

    def __init__(self, notices: list[tuple[str, str]], coverage: float):
        self._notices = []
        known = [(license_id, words) for license_id, text in notices if (words := WORD.findall(text.lower()))]
        self._places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (license_id, notice) in enumerate(known):
            least = max(1, ceil(coverage * len(notice) - 1e-9))
            marks = decisive(notice)
            if " OR " in license_id:
                # Without that word, the text names two licenses one after the other.
                marks |= {notice.index("or")}
            self._notices.append((license_id, notice, marks, least, Counter(notice)))
            for offset in telling(notice, marks, least):
                self._places[notice[offset]].append((number, offset))

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """License, coverage, first and last word of every notice in ``text``, without overlaps."""
        words = WORD.findall(text.lower())
        found = set()
        for at in [i for i, word in enumerate(words) if word in self._places]:
            for number, offset in self._places[words[at]]:
                found.update(self._aligned(number, words, at - offset))
        return _without_overlaps(found)

    def _aligned(self, number: int, words: list[str], start: int) -> Iterator[tuple]:
        """Matches of one notice that begins about at word ``start``."""
        license_id, notice, marks, least, counts = self._notices[number]
        # Without slack last, so that an exact notice takes no words from its neighbours.
        for slack in (SLACK + len(notice) // 5, 0):
            first = max(0, start - slack)
            near = words[first : max(0, start + len(notice) + slack)]
            held = set(near)
            if any(notice[i] not in held for i in marks) or sum(n for word, n in counts.items() if word in held) < least:
                return
            pairs = align(notice, near)
            if len(pairs) >= least and same_license(notice, marks, near, pairs):
                begin, end = first + pairs[0][1], first + pairs[-1][1]
                if len(notice) < FEW_WORDS and end - begin >= len(notice):
                    continue
                yield -len(pairs), -len(pairs) / len(notice), end - begin, begin, end, license_id


def telling(notice: list[str], marks: frozenset[int], least: int) -> list[int]:
    """Positions of which every text that aligns with ``least`` words of ``notice`` holds one.

    One word that must align is enough. Without such a word, they are one more than may be
    lost. Long words are taken first, because they are rarer in other texts.
    """
    rarest = sorted(marks or range(len(notice)), key=lambda i: (bool(VERSION.fullmatch(notice[i])), -len(notice[i]), i))
    return rarest[: 1 if marks else len(notice) - least + 1]


def _without_overlaps(found: set[tuple]) -> list[tuple[str, float, int, int]]:
    chosen: list[tuple[str, float, int, int]] = []
    # Most aligned words first: a long notice says more than the short wordings in it.
    for _, share, _, first, last, license_id in sorted(found):
        if all(last < c[2] or first > c[3] for c in chosen):
            chosen.append((license_id, -share, first, last))
    return sorted(chosen, key=lambda c: c[2])


def find_licenses(docs: DataFrame, coverage: float = 0.8, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Every license notice in ``docs(doc_id, text)``: ``doc_id, license, coverage, first_word, last_word``.

    A notice counts if at least ``coverage`` of its words align, among them all that name the
    license, its variant and its version; where notices overlap, the one with most aligned
    words is reported. Of a full license text, the opening or the title is reported. Word numbers start at 0. Null and empty texts have no
    notice, repeated rows are reported one by one, and other columns are ignored.
    """
    search = NoticeSearch(notices, coverage)

    def run(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        rows = [
            (doc_id, *match)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
            for match in search.matches(text.as_py())
        ]
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return [pa.record_batch(columns, ["doc_id", "license", "coverage", "first_word", "last_word"])]

    texts = docs.select("doc_id", whole_text().alias("text"))
    return map_batches(texts, run, "doc_id long, license string, coverage double, first_word long, last_word long")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in all documents of ``folder``."""
    return find_licenses(read_columns(spark, folder, "documents", "doc_id", "text"))
