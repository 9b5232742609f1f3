"""Compress vectors to a few bytes: one code per part of the vector (product quantisation).

Components become integers first, so every distance is exact. The distances of a batch to
all codebook entries are not computed vector by vector: each dimension gets a dictionary of
the distinct integers that occur in it and a table of their squared differences to all
entries. A vector's distances are then the sum of the table rows its dictionary codes name.

Each round is one pass over the vectors. Tasks return sums per codebook entry, never
vectors, and the codebooks (``entries`` times the vector length) are all the session holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.tables import map_batches, read_columns, stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BLOCK = 2048


def whole_components(vectors: pa.Array, scale: int = SCALE) -> np.ndarray:
    """Vectors as rows of integers: each component times ``scale``, rounded down."""
    lengths = set(vectors.value_lengths().to_pylist())
    if len(lengths) > 1:
        raise ValueError(f"vectors must have one length, found {sorted(lengths)}")
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    # Squared distances must fit 64-bit integers.
    if len(numbers) and 4 * float(np.abs(numbers).max()) ** 2 * max(lengths) >= 2**62:
        raise ValueError("vector components are too large to compare exactly")
    return numbers.astype(np.int64).reshape(len(vectors), -1)


def distances(part: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``part`` to each entry of ``codebook``."""
    total = np.zeros((len(part), len(codebook)), np.int64)
    for dimension in range(part.shape[1]):
        distinct, codes = np.unique(part[:, dimension], return_inverse=True)
        table = (distinct[:, None] - codebook[None, :, dimension]) ** 2
        total += table[codes]
    return total


def _nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code and squared distance of each part of each vector; ties go to the lower code."""
    parts = np.split(vectors, len(codebooks), axis=1)
    codes = np.empty((len(vectors), len(parts)), np.int64)
    error = np.empty_like(codes)
    for i, (part, codebook) in enumerate(zip(parts, codebooks, strict=True)):
        found = distances(part, codebook)
        codes[:, i] = found.argmin(1)
        error[:, i] = found[np.arange(len(part)), codes[:, i]]
    return codes, error


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, BLOCK) for start in range(0, len(batch), BLOCK))


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move each codebook entry to the mean of the parts nearest to it, rounded down."""
    parts, entries, width = codebooks.shape
    sums = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for block in _blocks(batch):
                whole = whole_components(block["embedding"])
                codes, _ = _nearest(whole, codebooks)
                for i, part in enumerate(np.split(whole, parts, axis=1)):
                    np.add.at(totals[i], codes[:, i], np.column_stack([np.ones(len(part), np.int64), part]))
        part, entry = np.nonzero(totals[:, :, 0])
        columns = [part, entry, *totals[part, entry].T]
        yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], ["part", "entry", "n", *sums])

    found = vectors.select("embedding").mapInArrow(run, ", ".join(f"{c} long" for c in ["part", "entry", "n", *sums]))
    improved = codebooks.copy()
    for row in found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *sums])).collect():
        improved[row.part, row.entry] = np.array(row[3:], np.int64) // row.n
    return improved


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is present and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", finite))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``[part, entry, position]`` of usable ``vectors(vec_id, embedding)``.

    They start as the parts of the ``entries`` vectors with the smallest ids (rows without an
    id last) and are improved ``rounds`` times over all vectors; entries that no part is
    nearest to stay as they are. With fewer vectors the codebooks are smaller.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    first = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    start = whole_components(first["embedding"].combine_chunks()) if len(first) else np.empty((0, parts), np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of length {start.shape[1]} cannot be cut into {parts} equal parts")
    codebooks = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds if len(start) else 0):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def compress(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """One row per row of usable ``vectors``: its other columns, ``code`` (hex, two digits per part) and ``error``.

    ``error`` is the squared distance between the vector and what its code stands for.
    """
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error")]

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batch):
            codes, error = _nearest(whole_components(block["embedding"]), codebooks)
            text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.record_batch([*(block[c] for c in others), pa.array(text, pa.string()), pa.array(error.sum(1))], [*others, "code", "error"])

    kept = vectors.select(*others, "embedding")
    kinds = ", ".join(f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in others)
    return map_batches(kept, run, f"{kinds}, code string, error long")


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all codebook components in order, as decimal text."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable embedding of ``folder``, with the total error of its label."""
    vectors = usable(read_columns(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    codebooks = learn_codebooks(vectors)
    codes = stored(compress(vectors, codebooks), "vector-codes")
    # Written first, so that Spark knows its size before it joins.
    totals = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(fingerprint(codebooks)).alias("codebooks_sha256"))
