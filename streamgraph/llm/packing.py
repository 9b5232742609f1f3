"""Pack documents into training sequences of equal length with little padding.

Each document is encoded once and cut: whole sequences first, then the rest in pieces of
at most ``tail_tokens``. Whole sequences need no packing. The other pieces are gathered,
a few hundred at a time, and split into near-equal windows by multiway number
partitioning (Karmarkar and Karp's differencing): two partial partitions are merged by
putting the fullest window of one onto the emptiest of the other, until one is left. If
its fullest window exceeds a sequence, the pieces are split again into one window more.

Everything happens in the task that reads a document, so nothing is shuffled and memory
is bound by one batch of texts.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from streamgraph.llm.tables import read_columns, whole_text
from streamgraph.llm.tokens import Vocabulary, read_vocabulary

NODE_BITS = 32
NODE_MASK = (1 << NODE_BITS) - 1
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
PIECES_SQL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` groups of near-equal total size; returns item numbers by group.

    A partial partition lists its occupied windows by falling size, counted from the
    smallest of all windows. A window is one number, its size above the number of the node
    that holds its items, so windows sort as plain numbers. The two partitions with the
    greatest difference between their windows are merged first, the earlier among equals.
    """
    nodes: list[int | tuple[int, int]] = list(range(len(sizes)))
    heap = [(-size, item, [size << NODE_BITS | item]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = count(len(sizes))
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # Fullest onto emptiest: only windows that both occupy are added up.
        free_a, free_b = windows - len(a), windows - len(b)
        merged = a[:free_b] + b[:free_a]
        for x, y in zip(a[free_b:], reversed(b[free_a:]), strict=True):
            merged.append((x >> NODE_BITS) + (y >> NODE_BITS) << NODE_BITS | len(nodes))
            nodes.append((x & NODE_MASK, y & NODE_MASK))
        merged.sort(reverse=True)
        least = merged[-1] >> NODE_BITS if len(merged) == windows else 0
        if least:
            merged = [x - (least << NODE_BITS) for x in merged]
        heapq.heappush(heap, (-(merged[0] >> NODE_BITS), next(order), merged))
    return [_items(nodes, x & NODE_MASK) for x in heap[0][2]] if heap else []


def _items(nodes: list[int | tuple[int, int]], node: int) -> list[int]:
    found, waiting = [], [node]
    while waiting:
        held = nodes[waiting.pop()]
        if isinstance(held, tuple):
            waiting.extend(held)
        else:
            found.append(held)
    return sorted(found)


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``, as few as differencing can reach."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        split = difference(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in split):
            return [window for window in split if window]
        windows += 1


def pack(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    sequence_tokens: int = 1024,
    tail_tokens: int = 256,
    group_pieces: int = 512,
    end_id: int = 0,
) -> DataFrame:
    """Where every token of every document lies: one row for each piece of a document.

    A document's tokens are its ids followed by ``end_id``; a null or empty text has only
    that one. ``start`` counts the document's tokens before the piece, ``offset`` the
    tokens before it in its sequence, and ``ids_crc32`` covers the piece's ids as unsigned
    little-endian 32-bit numbers. Rows that repeat a document are packed one by one.
    Sequence ids are unique but not gapless.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(content.value)
        # A task numbers its own sequences, so a repeated attempt gives the same ids.
        numbers = count(TaskContext.get().partitionId() << 32)
        loose: list[tuple] = []

        def placed(pieces: list[tuple]) -> Iterator[tuple]:
            for window in fill_windows([p[2] for p in pieces], sequence_tokens):
                sequence, offset = next(numbers), 0
                for piece in (pieces[i] for i in window):
                    yield (*piece, sequence, offset)
                    offset += piece[2]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(PIECES)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                data = vocabulary.encode_bytes(text.as_py()) + end
                total = len(data) // 4
                whole = total - total % sequence_tokens
                cuts = [*range(0, whole, sequence_tokens), *range(whole, total, tail_tokens), total]
                for start, stop in zip(cuts, cuts[1:], strict=False):
                    piece = (doc_id, start, stop - start, zlib.crc32(data[4 * start : 4 * stop]), total)
                    if stop <= whole:
                        rows.append((*piece, next(numbers), 0))
                    else:
                        loose.append(piece)
                while len(loose) >= group_pieces:
                    rows += placed(loose[:group_pieces])
                    del loose[:group_pieces]
            yield table(rows)
        if loose:
            yield table(list(placed(loose)))

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, PIECES_SQL)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` packed into sequences of 1,024 tokens."""
    return pack(read_columns(spark, folder, "documents", "doc_id", "text"))
