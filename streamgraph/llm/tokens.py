"""Count the tokens of whole texts with a byte-level BPE vocabulary.

Most words of a corpus are a few thousand frequent ones, so counting looks words up
before it encodes anything: a table of the lengths of frequent words is broadcast to
every worker, and each worker remembers the rarer words it has encoded. Words never
leave the task that read them, so nothing is shuffled.

A word here is what stands between two single spaces, together with the space before
it. Byte-level BPE vocabularies start a new piece at each such space, so a text has as
many tokens as its words have together. Texts with runs of white space or with a special
token's string are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.tables import read_columns, whole_text

# The published split pattern of the byte-level BPE family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r" (?:\s|$)")
TOKEN_LIMIT = 512
VOCABULARY = "byte_bpe_50k.json"


class Vocabulary:
    """The encoder of a ``tokenizers`` JSON file that holds a byte-level BPE model."""

    def __init__(self, content: str):
        spec = json.loads(content)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies are supported")
        if spec.get("normalizer") or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("vocabularies that change the text before encoding are not supported")
        # These files write a printable byte as its own character and the 68 others as the
        # characters from code point 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; a special token's string becomes that token."""
        return self._encoding.encode(text, allowed_special="all", disallowed_special=())

    def encode_bytes(self, text: str) -> bytes:
        """Token ids of a whole text as unsigned little-endian 32-bit numbers."""
        return self._encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=()).astype("<u4", copy=False).tobytes()

    def words(self, text: str) -> list[str] | None:
        """The words of ``text`` that can be encoded one by one, or None if it has to be encoded whole."""
        if LOOSE_SPACE.search(text) or self._special.search(text):
            return None
        return text.split(" ")


class Remembered(dict):
    """Results by word, computed when first asked for; emptied when ``limit`` words are held."""

    def __init__(self, compute: Callable[[str], object], limit: int = 300_000):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, word: str):
        if len(self) >= self._limit:
            self.clear()
        value = self[word] = self._compute(word)
        return value


class WordLengths(dict):
    """Token counts of frequent words; other words are asked of the worker's own memory."""

    def __init__(self, frequent: dict[str, int], rare: Remembered):
        super().__init__(frequent)
        self._rare = rare

    def __missing__(self, word: str) -> int:
        return self._rare[word]


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Tasks get the content, so only the driver needs the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def frequent_lengths(texts: DataFrame, vocabulary: Vocabulary, words: int, sample_documents: int) -> dict[str, int]:
    """Token counts of the commonest words in a sample of ``texts(doc_id, text)``.

    The sample decides only which words are looked up fastest, never a count. It takes the
    documents whose hashed ids are smallest, wherever in the table they stand. Only ids are
    sorted to find them, so no task gathers texts.
    """
    hashed = F.xxhash64("doc_id")
    last = texts.select(hashed.alias("hashed")).orderBy("hashed").limit(sample_documents).agg(F.max("hashed")).first()[0]
    sample = texts.filter(hashed <= F.lit(last))
    counted = sample.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").count()
    common = counted.filter("length(word) <= 64").orderBy(F.desc("count"), "word").limit(words).collect()
    return {r.word: len(vocabulary.encode(" " + r.word)) for r in common}


def count_tokens(
    docs: DataFrame, vocabulary_file: str | None = None, frequent_words: int = 50_000, sample_documents: int = 2_000
) -> DataFrame:
    """Tokens of every document: ``doc_id, n_bytes, n_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as an empty one with no tokens, repeated rows are counted one by one, and no text is cut.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    content = read_vocabulary(vocabulary_file)
    table = frequent_lengths(texts, Vocabulary(content), frequent_words, sample_documents)
    shared = docs.sparkSession.sparkContext.broadcast((content, table))

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        content, frequent = shared.value
        vocabulary = Vocabulary(content)
        lengths = WordLengths(frequent, Remembered(lambda word: len(vocabulary.encode(" " + word))))

        def count(text: str) -> int:
            words = vocabulary.words(text)
            if words is None:
                return len(vocabulary.encode(text))
            return len(vocabulary.encode(words[0])) + sum(map(lengths.__getitem__, words[1:]))

        for batch in batches:
            yield pa.array([count(text.as_py()) for text in batch], pa.int64())

    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document of ``folder``, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_columns(spark, folder, "documents", "doc_id", "text"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
