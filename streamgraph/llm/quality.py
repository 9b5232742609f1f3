"""Score documents for quality with word vectors and a small neural network.

Word vectors come from random indexing: every word has a fixed, sparse random vector, and
its word vector is the sum of those of its neighbours over all its occurrences. A document
is the mean and the spread of its words' vectors, which a two-layer network turns into a
probability. A temperature, fitted on documents the network has not learnt from,
calibrates it.

The model is fitted on a bounded sample of labelled documents and then scores every
document in one pass over whole texts, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.tables import map_batches, read_columns, stored, whole_text
from streamgraph.llm.tokens import Remembered

WORD = re.compile(r"\w+|[^\w\s]+")
DIMENSIONS = 32
NONZERO = 4
REACH = 2
#: Random vectors shared by the words outside the vocabulary.
SPARE = 4096
CHUNK = 1 << 16


def index_vectors(words: int, seed: int = 7) -> np.ndarray:
    """A sparse random vector of +1 and -1 for every word of the vocabulary and every spare."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((words + SPARE, DIMENSIONS), np.float32)
    places = rng.random(vectors.shape).argsort(1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), places.shape), 1)
    return vectors


class WordRows:
    """The row of each word of a text in the table of vectors."""

    def __init__(self, vocabulary: list[str]):
        known = {word: row for row, word in enumerate(vocabulary)}
        spare = lambda word: len(known) + zlib.crc32(word.encode("utf-8", "replace")) % SPARE
        self._rows = Remembered(lambda word: known[word] if word in known else spare(word))

    def __call__(self, text: str) -> np.ndarray:
        words = WORD.findall(text)
        return np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))


def pooled(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors at ``rows``; zeros for a text without words."""
    total, squares = np.zeros((2, DIMENSIONS))
    for start in range(0, len(rows), CHUNK):
        part = vectors[rows[start : start + CHUNK]]
        total += part.sum(0)
        squares += np.einsum("ij,ij->j", part, part)
    mean = total / max(1, len(rows))
    return np.concatenate([mean, np.sqrt(np.maximum(squares / max(1, len(rows)) - mean**2, 0))]).astype(np.float32)


@dataclass
class Network:
    """Standardisation, two layers and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden_weights, hidden_bias, weights, bias = self.layers
        hidden = np.tanh((features - self.centre) / self.scale @ hidden_weights + hidden_bias)
        return (hidden @ weights + bias)[:, 0]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7) -> Network:
    """Fit a network by Adam on four fifths of the rows and its temperature on the rest.

    Without rows the network scores everything 0.5.
    """
    rng = np.random.default_rng(seed)
    width = features.shape[1]
    layers = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros((hidden, 1)), np.zeros(1)]
    if not len(features):
        return Network(np.zeros(width), np.ones(width), layers)
    network = Network(features.mean(0), features.std(0) + 1e-6, layers)
    order = rng.permutation(len(features))
    learn, calibrate = order[len(order) // 5 :], order[: len(order) // 5]
    inputs = (features - network.centre) / network.scale
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    step = 0
    for _ in range(epochs):
        rng.shuffle(learn)
        for start in range(0, len(learn), 128):
            rows = learn[start : start + 128]
            x, step = inputs[rows], step + 1
            h = np.tanh(x @ layers[0] + layers[1])
            error = (_sigmoid(h @ layers[2] + layers[3]) - labels[rows, None]) / len(rows)
            back = error @ layers[2].T * (1 - h**2)
            gradients = [x.T @ back + 1e-4 * layers[0], back.sum(0), h.T @ error + 1e-4 * layers[2], error.sum(0)]
            for p, (m, v), g in zip(layers, moments, gradients, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(calibrate):
        logits, truth = network.logits(features[calibrate]), labels[calibrate]
        loss = lambda t: -np.mean(np.log(_sigmoid(np.where(truth > 0, logits, -logits) / t)))
        network.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return network


def _vocabulary(sample: DataFrame, size: int) -> list[str]:
    def count(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        words = Counter(word for text in batch["text"] for word in WORD.findall(text.as_py()))
        return [pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])]

    totals = map_batches(sample.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in totals.filter("length(word) <= 64").orderBy(F.desc("n"), "word").limit(size).collect()]


def _word_vectors(sample: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """Sum the random vectors of each word's neighbours over the sample, scaled to unit length."""
    index = index_vectors(len(vocabulary))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, rows_of = index_vectors(len(vocabulary)), WordRows(vocabulary)
        sums = np.zeros_like(random)
        for batch in batches:
            for text in batch["text"]:
                rows = rows_of(text.as_py())
                near = np.zeros((len(rows), DIMENSIONS), np.float32)
                for step in range(1, REACH + 1):
                    near[step:] += random[rows[:-step]]
                    near[:-step] += random[rows[step:]]
                np.add.at(sums, rows, near)
        yield pa.record_batch([pa.array([sums[: len(vocabulary)].tobytes()])], ["sums"])

    # One table of fixed size from each of the sample's few partitions.
    parts = sample.select("text").mapInArrow(contexts, "sums binary").collect()
    total = sum((np.frombuffer(r.sums, np.float32).reshape(-1, DIMENSIONS) for r in parts), np.zeros((len(vocabulary), DIMENSIONS), np.float32))
    vectors = np.concatenate([total, index[len(vocabulary) :]])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


@dataclass
class QualityModel:
    vocabulary: list[str]
    vectors: np.ndarray
    network: Network


def fit(docs: DataFrame, labels: DataFrame, sample_documents: int = 20_000, words: int = 20_000) -> QualityModel:
    """Fit word vectors and network on at most ``sample_documents`` labelled documents.

    ``labels(doc_id, quality)`` marks good documents 1 and bad ones 0; rows with a null are
    left out. Where there are more labels, those with the smallest hashed ids are taken.
    """
    chosen = labels.dropna(subset=["doc_id", "quality"]).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    texts = docs.select("doc_id", whole_text().alias("text"))
    # At most ``sample_documents`` ids and labels are broadcast.
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").repartition(8, "doc_id"), "quality-sample")
    vocabulary = _vocabulary(sample, words)
    vectors = _word_vectors(sample, vocabulary)

    def features(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        rows_of = WordRows(vocabulary)
        found = [pooled(rows_of(text.as_py()), vectors).tobytes() for text in batch["text"]]
        return [pa.record_batch([batch["doc_id"], batch["quality"], pa.array(found, pa.binary())], ["doc_id", "quality", "features"])]

    rows = sorted(map_batches(sample, features, "doc_id long, quality int, features binary").collect())
    inputs = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(-1, 2 * DIMENSIONS).astype(np.float64)
    return QualityModel(vocabulary, vectors, train_network(inputs, np.array([r.quality for r in rows], np.float64)))


def quality_score(model: QualityModel, spark: SparkSession, text: str = "text") -> Column:
    """The probability that the whole text of a row is good; a null text is an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        rows_of = WordRows(model.vocabulary)
        for batch in batches:
            found = [pooled(rows_of(value.as_py()), model.vectors) for value in batch]
            yield pa.array(model.network.probabilities(np.array(found).reshape(-1, 2 * DIMENSIONS)), pa.float64())

    return score(whole_text(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document of ``folder``, learnt from labels that are not held out."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    labels = read_columns(spark, folder, "labels", "doc_id", "quality")
    model = fit(docs, labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
