"""Deal documents into shards of near-equal size through a fixed set of virtual slots.

A document's slot is a hash of the row and never changes. Only the map from slots to
shards is decided, from the bytes in each slot, so balancing works on a table of a few
thousand rows whatever the corpus holds. The map is stored with a version: version 0 deals
slots out in turn, and each rebalancing writes the next version, which moves as few bytes
as it needs to. A later run on the same map folder goes on from the newest version, so most
documents stay in the shard they were in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgraph.llm.tables import read_columns, stored, whole_text
from streamgraph.session import fresh_folder
from streamgraph.streaming.state import BatchTables

SLOTS = 4096
COPIES_AT_ONCE = 65536


def sized_rows(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every document.

    The size is the text's UTF-8 bytes plus 8 for the id; a null text has no bytes. The
    hash covers id and text, so rows that share an id but not a text part ways, and a number
    for each copy of a repeated row, so that copies spread over the slots.
    """
    text = F.encode(whole_text(), "UTF-8")
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # Copies of a row are counted before they are shuffled, and numbered when they are laid out again.
    counted = sized.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("n"))
    runs = counted.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
    last = F.least(F.col("n"), F.col("first") + COPIES_AT_ONCE) - 1
    copies = runs.withColumn("copy", F.explode(F.sequence("first", last)))
    slot = F.pmod(F.xxhash64("doc_id", "text_crc32", "copy"), F.lit(slots)).cast("int")
    return copies.select("doc_id", "size", "text_crc32", slot.alias("virtual_slot"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0 of a slot map: slots dealt out in turn."""
    return spark.range(slots).select(
        F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard")
    )


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map``, in which shards hold near-equal bytes.

    Each shard keeps its largest slots up to the mean load and gives up the rest; these go,
    largest first, to the shard that is then least full. Ties go to the lower number. Slots
    on shards beyond ``shards`` are given up too, so the same call shrinks or grows a map.
    """
    typed = slot_map.select(*[F.col(c).cast("int").alias(c) for c in ("version", "virtual_slot", "shard")])
    sizes = typed.join(slot_bytes, "virtual_slot", "left").fillna(0, ["bytes"])
    mean = sizes.agg((F.sum("bytes") / shards).alias("mean"))
    fill = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    marked = sizes.crossJoin(F.broadcast(mean)).withColumn(
        "stays", (F.sum("bytes").over(fill) <= F.col("mean")) & (F.col("shard") < shards)
    )
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.aggregate(
            F.filter("slots", lambda s: s["stays"] & (s["shard"] == shard)), F.lit(0).cast("long"), lambda total, s: total + s["bytes"]
        ),
    )
    moves = F.filter("slots", lambda s: ~s["stays"])

    def place(state, slot):
        target = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, shard: load + F.when(shard == target, slot["bytes"]).otherwise(0)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), target.alias("shard")))).alias("placed"),
        )

    start = F.struct(F.col("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))
    # One row with an entry for each slot: its length is the fixed number of slots.
    whole = marked.groupBy().agg(
        F.max("version").alias("version"),
        F.reverse(F.array_sort(F.collect_list(F.struct("bytes", "virtual_slot", "shard", "stays")))).alias("slots"),
    )
    placed = whole.withColumn("loads", loads).select(
        (F.col("version") + 1).alias("version"),
        F.concat(
            F.transform(F.filter("slots", lambda s: s["stays"]), lambda s: F.struct(s["virtual_slot"].alias("virtual_slot"), s["shard"].alias("shard"))),
            F.aggregate(moves, start, place)["placed"],
        ).alias("placed"),
    )
    return placed.select("version", F.inline("placed"))


def next_map(spark: SparkSession, folder: str, slot_bytes: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Rebalance the newest slot map below ``folder``, or a first one, and store it there as the next version."""
    versions = BatchTables(spark, folder)
    known = versions.batches()
    if not known:
        known = [0]
        versions.write(0, first_map(spark, shards, slots))
    newest = versions.read(known[-1])
    if newest.count() != slots:
        raise ValueError(f"the map in {folder} was made for another number of slots than {slots}")
    return versions.write(known[-1] + 1, rebalance(newest, slot_bytes, shards))


def shard(docs: DataFrame, shards: int, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Give every row of ``docs`` a shard from 0 to ``shards`` - 1, near-equal in bytes.

    Returns ``doc_id, size, text_crc32, shard, slot, virtual_slot``; ``slot`` numbers the
    rows of a shard from 0 without gaps. ``docs`` needs ``doc_id`` and ``text``, and other
    columns are ignored. Null ids, null texts and repeated rows are dealt like all others, and
    an empty table gives an empty one.

    The slot map is kept in ``map_folder``. If it holds one already, for any number of shards,
    that map is rebalanced and stored as its next version. Without a folder each call starts anew.
    """
    rows = stored(sized_rows(docs, slots), "shard-rows")
    per_slot = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    slot_rows = stored(per_slot, "slot-sizes")
    spark = docs.sparkSession
    versioned = next_map(spark, map_folder or fresh_folder(spark, "slot-map"), slot_rows.select("virtual_slot", "bytes"), shards, slots)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = versioned.join(slot_rows, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # The map has one row for each slot, a fixed number, so it can always be broadcast.
    return (
        rows.withColumn("position", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("position")).alias("slot"), "virtual_slot")
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24, map_folder: str | None = None) -> DataFrame:
    """Every document of ``folder`` in one of 24 shards that hold near-equal bytes."""
    dealt = shard(read_columns(spark, folder, "documents", "doc_id", "text"), shards, map_folder=map_folder)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
