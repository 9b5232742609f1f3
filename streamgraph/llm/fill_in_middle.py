"""Turn documents into fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, which are written in another
order behind markers, so that a model learns to fill a gap from both sides. Cuts fall
between whole units: words with the white space before them, or characters. The last byte
of every unit goes into a compressed position set, which gives both cuts by rank without
holding a list of units.

All choices come from a hash of the seed and the document id, so a text gets the same
cuts on any run and any cluster.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.boundaries import CHUNK, PositionSet
from streamgraph.llm.tables import map_batches, read_columns, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BATCH_BYTES = 32 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def unit_ends(text: np.ndarray, unit: str = "word") -> PositionSet:
    """The last byte of every unit of a UTF-8 text.

    A word reaches back over the white space before it; white space at the end of the text
    is a unit of its own.
    """
    ends = PositionSet()
    for start in range(0, len(text), CHUNK):
        piece = text[start : start + CHUNK + 1]
        if unit == "word":
            space = SPACES[piece]
            last = ~space[:-1] & space[1:]
        else:
            last = (piece[1:] & 0xC0) != 0x80
        if start + CHUNK >= len(text):
            last = np.append(last, True)
        ends.add_chunk(start, np.flatnonzero(last))
    return ends


def choices(seed: int, doc_id: object) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))


def _transformed(text: bytes, doc_id: object, seed: int, percent: int, suffix_first_percent: int, unit: str) -> tuple:
    """``n, form, text, prefix_chars, middle_chars`` of one document."""
    ends = unit_ends(np.frombuffer(text, np.uint8), unit)
    n = len(ends)
    one, other, change, order = choices(seed, doc_id)
    marked = any(marker.encode() in text for marker in (PREFIX, SUFFIX, MIDDLE))
    if not n or marked or change % 100 >= percent:
        return n, "plain", text, None, None
    first, second = (ends.select(units - 1) + 1 if units else 0 for units in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if order % 100 < suffix_first_percent:
        form, output = "spm", (SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle)
    else:
        form, output = "psm", (PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle)
    return n, form, b"".join(output), _characters(prefix), _characters(middle)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, unit: str = "word") -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n, form, text, prefix_chars, middle_chars``.

    ``n`` counts the units of the text, ``word`` or ``character``. Of the documents,
    ``percent`` in a hundred are rearranged, and of those ``suffix_first_percent`` put the
    suffix first (``spm``), the others the prefix (``psm``). Empty and missing texts, and
    texts that contain a marker, stay as they are (``plain``); so :func:`original_text` can
    always undo the change. A missing id takes part with an empty name; repeated rows are
    changed alike; other columns are not read.
    """
    if unit not in ("word", "character"):
        raise ValueError("unit must be 'word' or 'character'")
    types = ["long", "string", "string", "long", "long"]
    names = ["n", "form", "text", "prefix_chars", "middle_chars"]

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        done, size, start = [], 0, 0
        for at, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"].cast(pa.binary()), strict=True), 1):
            done.append(_transformed(text.as_py(), doc_id.as_py(), seed, percent, suffix_first_percent, unit))
            size += len(done[-1][2])
            if size >= BATCH_BYTES or at == len(batch):
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*done, strict=True), kinds, strict=True)]
                yield pa.record_batch([batch["doc_id"].slice(start, at - start), *columns], ["doc_id", *names])
                done, size, start = [], 0, at

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *(f"{name} {kind}" for name, kind in zip(names, types, strict=True))])
    return map_batches(docs.select("doc_id", whole_text().alias("text")), run, schema)


def original_text(text: str = "text", form: str = "form") -> Column:
    """The text before the change, from the changed one and its form."""
    pieces = F.split(F.col(text), "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    joined = lambda *order: F.concat(*(F.element_at(pieces, i) for i in order))
    return F.when(F.col(form) == "psm", joined(2, 4, 3)).when(F.col(form) == "spm", joined(3, 4, 2)).otherwise(F.col(text))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and checksums of all documents of ``folder``, with a checksum of the text restored from each output."""
    changed = fill_in_middle(read_columns(spark, folder, "documents", "doc_id", "text"))
    return changed.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"),
    )
