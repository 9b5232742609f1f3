"""Prepare a corpus for language-model training, stage by stage.

Every stage takes the documents that the one before it kept, and its result is written
before the next stage reads it. Missing texts count as empty, an empty table stays empty, and
other columns are carried along. ``run(spark, folder)`` applies them all to the documents
of ``folder``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.decontamination import find_items
from streamgraph.llm.near_duplicates import near_duplicates
from streamgraph.llm.packing import pack
from streamgraph.llm.quality import fit, held_out, quality_score
from streamgraph.llm.rules import judge
from streamgraph.llm.tables import read_columns, stored, temporary_tables, whole_text


def _text_key() -> F.Column:
    """A key that equal texts share; a missing text counts as an empty one."""
    return F.unhex(F.md5(whole_text()))


def _without_texts(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame], purpose: str) -> DataFrame:
    """``docs`` without the rows whose texts ``rejected`` names.

    Ids may be missing or repeated, and the verdict depends on the text alone, so texts are
    judged under their own keys. Those rejected are written first: Spark then knows their
    size and broadcasts them if they are few, so the texts need no shuffle.
    """
    with temporary_tables(docs.sparkSession):
        found = rejected(docs.select(_text_key().alias("doc_id"), "text")).select(F.col("doc_id").alias("key")).distinct()
        found = stored(found, purpose, keep=True)
    return docs.join(found, _text_key() == F.col("key"), "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier bad than good."""
    labels = read_columns(spark, folder, "labels", "doc_id", "quality")
    model = fit(docs, labels.filter(~held_out()))
    return docs.filter(quality_score(model, spark) >= 0.5)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the weighted quality rules reject."""
    return _without_texts(docs, lambda texts: judge(texts).filter("not kept"), "texts-against-rules")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, one without an id only if none has one.

    Rows are numbered for this, since ids may be missing or repeated.
    """
    row = "_row"
    while row in docs.columns:
        row = f"_{row}"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    with temporary_tables(spark):
        found = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text")).select("doc_id", "component_id")
        groups = stored(found, "near-duplicate-groups")
        named = groups.join(numbered.select(F.col(row).alias("doc_id"), F.col("doc_id").alias("id")), "doc_id")
        first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first"))
        others = groups.join(first.select("first.doc_id"), "doc_id", "left_anti").select(F.col("doc_id").alias(row))
        others = stored(others, "copied-documents", keep=True)
    return numbered.join(others, row, "left_anti").drop(row)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = read_columns(spark, folder, "benchmark", "item_id", "text")
    return _without_texts(docs, lambda texts: find_items(texts, items), "contaminated-texts")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
