"""Join documents whose sets of word shingles overlap by a given share, without missing any.

Two sets that are similar enough share at least one of their rarest shingles: if all sets
are sorted by one common order, the first few of each must meet. Documents therefore meet in
tiles, one for each of those shingles and each band of set sizes; sets of very different
sizes never meet. The order puts shingles that many documents share last, so templates and
common phrases fill no tiles. Their frequencies are counted over all documents in a table of
fixed size, which may take a shingle for more frequent than it is; that changes which tiles
fill up, never which links are found.

Within a tile, sets are compared by hashed bitmaps first. Each shingle flips one bit, so the
bits in which two bitmaps differ are at most the shingles that the sets do not share, and
bound their overlap from above. Only pairs that pass are compared shingle by shingle.

Large groups of copies are never paired up: equal sets count once, members of a tile are
first compared with one of them, and after that only across groups not yet connected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.components import connected_components
from streamgraph.llm.near_duplicates import shingles
from streamgraph.llm.tables import map_batches, read_columns, stored, whole_text

COUNTERS = 1 << 20
COUNTER_SLICES = 256
LEAST_BITS = 256
TILE_BLOCK = 1000

#: Smallest set size of each band; a band's sizes differ by about a quarter.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 5 // 4 + 1)
BANDS = np.array(BANDS)


def _counter(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(64 - 20)).astype(np.int64)


def _summed(partial: DataFrame, *keys: str) -> DataFrame:
    """Add up the counter slices of each key, position by position."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table["counts"])
        return pa.table({**{k: table[k].slice(0, 1) for k in keys}, "counts": pa.array([total.tobytes()], pa.binary())})

    return partial.groupBy(*keys).applyInArrow(add, ", ".join(f"{k} int" for k in keys) + ", counts binary")


def shingle_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles behind each of the counters are, on a logarithmic scale."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size = np.zeros(COUNTERS, np.int64), [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(_counter(shingles(text.as_py(), words)))
                size += len(waiting[-1])
                if size > COUNTERS:
                    counts += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
                    waiting, size = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
        slices = [s.tobytes() for s in np.split(counts, COUNTER_SLICES)]
        yield pa.record_batch([pa.array(range(COUNTER_SLICES), pa.int32()), pa.array(slices, pa.binary())], ["slice", "counts"])

    partial = texts.select("text").mapInArrow(run, "slice int, counts binary")
    # Two steps, so that no task reads one slice from every task of a large cluster.
    partial = _summed(partial.withColumn("share", F.spark_partition_id() % 1000), "slice", "share")
    counts = np.zeros((COUNTER_SLICES, COUNTERS // COUNTER_SLICES), np.int64)
    for row in _summed(partial, "slice").collect():
        counts[row.slice] = np.frombuffer(row.counts, np.int64)
    return (16 * np.log2(counts.ravel() + 1.0)).astype(np.uint16)


def bitmap(items: np.ndarray) -> np.ndarray:
    """Bitmap in which every item flips one bit; its width, a power of two, grows with the set."""
    width = max(LEAST_BITS, 1 << int(2 * len(items) - 1).bit_length())
    flips = np.bincount((items & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same set has at a smaller width."""
    while len(bits) > words:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def tiles(items: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The tiles in which a set meets every set that may be similar enough.

    In its own band it stands with as many of its rarest shingles as could all be missing
    from a similar set, and one more. A similar set of a band above is larger and has to
    contain more of this one, so fewer shingles do there.
    """
    size = len(items)
    rarest = items[np.argsort(levels[_counter(items)], kind="stable")]
    low, high = (int(band) for band in np.searchsorted(BANDS, [size, size * 100 // percent], "right"))
    found = []
    for band in range(low, high + 1):
        needed = percent * size / 100 if band == low else percent * (size + int(BANDS[band - 1])) / (100 + percent)
        # Rounding must never ask for more than is needed.
        standing = rarest[: size - math.ceil(needed - 1e-6) + 1]
        found.append(standing ^ np.uint64(band * 0x9E3779B97F4A7C15 % 2**64))
    return np.concatenate(found).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union, by intersecting them."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def may_be_similar(bits: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the other sets can share ``percent`` of the union, by sizes and differing bits."""
    apart = np.maximum(np.bitwise_count(bits ^ others).sum(1, dtype=np.int64), np.abs(sizes - size))
    return apart * (100 + percent) <= (sizes + size) * (100 - percent)


def _described(texts: DataFrame, words: int, levels: np.ndarray, percent: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        sizes, keys, bits, places = [], [], [], []
        for text in batch["text"]:
            items = shingles(text.as_py(), words)
            some = len(items) > 0
            sizes.append(len(items))
            keys.append(xxhash.xxh3_128_digest(items.tobytes()) if some else None)
            bits.append(bitmap(items).tobytes() if some else None)
            places.append(tiles(items, levels, percent) if some else None)
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bits, pa.binary()), pa.array(places, pa.list_(pa.int64()))]
        return [pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "bits", "tiles"])]

    return map_batches(texts, run, "doc_id long, n_shingles long, set_key binary, bits binary, tiles array<long>")


def _sets(texts: DataFrame, classes: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``member, items`` of the named classes: the shingle set of each, made again from its text.

    The selection is written before it is joined: Spark then knows its size, and broadcasts
    it if it is small, instead of shuffling the texts.
    """
    wanted = stored(classes.select("member", "doc_id", "set_key").join(members.distinct(), "member", "left_semi"), "wanted-sets")

    def run(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        items = [shingles(text.as_py(), words).tobytes() for text in batch["text"]]
        # Where an id stands for several texts, only one of them is the class's own.
        own = [xxhash.xxh3_128_digest(i) == key.as_py() for i, key in zip(items, batch["set_key"], strict=True)]
        return [pa.record_batch([batch["member"], pa.array(items, pa.binary())], ["member", "items"]).filter(pa.array(own, pa.bool_()))]

    chosen = texts.join(wanted, "doc_id").select("member", "set_key", "text").dropDuplicates(["member", "text"])
    return stored(map_batches(chosen, run, "member long, items binary"), "shingle-lists")


def _possible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that sizes and bitmaps do not rule out."""

    @F.arrow_udf("boolean")
    def possible(bits_a: pa.Array, size_a: pa.Array, bits_b: pa.Array, size_b: pa.Array) -> pa.Array:
        found = []
        for one, n, other, m in zip(bits_a, size_a, bits_b, size_b, strict=True):
            one, other = (np.frombuffer(bits.as_py(), np.uint64) for bits in (one, other))
            width = min(len(one), len(other))
            close = may_be_similar(_folded(one, width), n.as_py(), _folded(other, width)[None], np.array([m.as_py()]), percent)
            found.append(bool(close[0]))
        return pa.array(found, pa.bool_())

    def described(pairs: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(bitmaps.select(F.col("member").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return pairs

    # Sizes first: they are short, and leave fewer pairs that need bitmaps.
    sizes = [F.col("n_shingles_a"), F.col("n_shingles_b")]
    near = described(pairs, "n_shingles").filter(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
    return described(near, "bits").filter(possible("bits_a", "n_shingles_a", "bits_b", "n_shingles_b")).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that share enough shingles."""

    @F.arrow_udf("boolean")
    def linked(items_a: pa.Array, items_b: pa.Array) -> pa.Array:
        both = zip(items_a, items_b, strict=True)
        return pa.array([similar(*(np.frombuffer(items.as_py(), np.uint64) for items in pair), percent) for pair in both], pa.bool_())

    side = lambda name: sets.select(F.col("member").alias(name), F.col("items").alias(f"items_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(linked("items_a", "items_b")).select("a", "b")


def _with_component(rows: DataFrame, column: str, components: DataFrame, name: str) -> DataFrame:
    """Add the component of ``column``; a member without links is its own component."""
    named = components.select(F.col("node").alias(column), F.col("component").alias(name))
    return rows.join(named, column, "left").withColumn(name, F.coalesce(name, column))


def _shared_tiles(standing: DataFrame) -> DataFrame:
    """``tile, member, first, times`` of tiles with several members.

    Copies meet each other in many tiles. Of tiles with the same members only one is kept,
    and ``times`` says for how many it stands.
    """
    members = standing.groupBy("tile").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("member")).alias("all"))
    kinds = members.filter("n > 1").groupBy("first", "n", "all").agg(F.min("tile").alias("tile"), F.count(F.lit(1)).alias("times"))
    return standing.join(kinds.select("tile", "first", "times"), "tile")


def _close_pairs(block: list[dict], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each member, the later ones of other components that its bitmap does not rule out."""
    width = min(len(m["bits"]) for m in block) // 8
    bits = np.stack([_folded(np.frombuffer(m["bits"], np.uint64), width) for m in block])
    sizes = np.array([m["n_shingles"] for m in block])
    components = np.array([m["component"] for m in block])
    # Members of one block of a large tile meet in that block's own comparison only.
    sides = np.array([m.get("side", 0) for m in block])
    mixed = sides.min() != sides.max()
    for i in range(len(block) - 1):
        close = may_be_similar(bits[i], sizes[i], bits[i + 1 :], sizes[i + 1 :], percent) & (components[i + 1 :] != components[i])
        if mixed:
            close &= sides[i + 1 :] != sides[i]
        if close.any():
            yield i, i + 1 + np.flatnonzero(close)


def _links_in(block: list[dict], percent: int) -> list[tuple[int, int]]:
    """Links between components within one comparison; none between those already connected."""
    parent: dict[int, int] = {}

    def root(component: int) -> int:
        while (above := parent.get(component, component)) != component:
            component = above
        return component

    found = []
    for i, others in _close_pairs(block, percent):
        items = np.frombuffer(block[i]["items"], np.uint64)
        for j in others:
            a, b = root(block[i]["component"]), root(block[j]["component"])
            if a != b and similar(items, np.frombuffer(block[j]["items"], np.uint64), percent):
                found.append((block[i]["member"], block[j]["member"]))
                parent[max(a, b)] = min(a, b)
    return found


def _grouped(rows: DataFrame, column: str) -> DataFrame:
    """The members that each comparison (``tile, low, high``) holds, in one list."""
    return rows.groupBy("tile", "low", "high").agg(F.collect_list(F.struct("member", "component", "n_shingles", "bits", column)).alias("members"))


def _links_across(met: DataFrame, components: DataFrame, bitmaps: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links between members of one tile, other than its first, that are in different components.

    A tile's largest component is compared with the rest, and the rest with itself, in blocks
    of about a thousand members. Every pair of blocks is a group of its own, so a crowded tile
    spreads over many tasks.
    """
    rows = _with_component(met.filter("member <> first").select("tile", "member"), "member", components, "component")
    sizes = rows.groupBy("tile", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("tile")
    tile = sizes.agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("components"))
    blocks = lambda n: F.ceil(n / TILE_BLOCK)
    split = tile.filter("components > 1").select(
        "tile", F.col("main.component").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("outer"), blocks(F.col("main.n")).alias("inner")
    )
    outside = F.col("component") != F.col("main")
    side = F.when(outside, F.pmod(F.xxhash64("member"), "outer")).otherwise(F.col("outer") + F.pmod(F.xxhash64("member"), "inner"))
    last = F.when(outside, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1
    placed = rows.join(split, "tile").select("tile", "member", "component", side.alias("side"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    placed = placed.select("tile", "member", "component", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    placed = placed.join(bitmaps, "member")

    def close(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        found = []
        for *place, members in zip(*batch.columns, strict=True):
            block = members.as_py()
            kept = sorted({k for i, others in _close_pairs(block, percent) for k in (i, *others.tolist())})
            found += [(*(p.as_py() for p in place), *(block[k][c] for c in names[3:])) for k in kept]
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        return [pa.record_batch([pa.array(c, pa.binary() if name == "bits" else pa.int64()) for name, c in zip(names, columns, strict=True)], names)]

    names = ["tile", "low", "high", "member", "component", "n_shingles", "bits"]
    left = stored(map_batches(_grouped(placed, "side"), close, ", ".join(f"{n} long" for n in names[:-1]) + ", bits binary"), "close-members")

    # Copies are left over in many tiles; of comparisons with the same members one is enough.
    kinds = left.groupBy("tile", "low", "high").agg(F.bit_xor(F.xxhash64("member")).alias("all"), F.count(F.lit(1)).alias("n"))
    kinds = kinds.groupBy("all", "n").agg(F.min(F.struct("tile", "low", "high")).alias("place")).select("place.*")
    left = left.join(kinds, ["tile", "low", "high"])

    def links(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        found = [link for members in batch["members"] for link in _links_in(members.as_py(), percent)]
        return [pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])]

    return map_batches(_grouped(left.join(sets_of(left.select("member")), "member"), "items").select("members"), links, "a long, b long")


def overlap_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    Two documents are linked if their sets of ``shingle_words``-word shingles share at least
    ``percent`` of their union; no such pair is missed. ``component_id`` is the smallest id
    that links lead to. Documents without words link to nothing and a null id has a null
    component. Every row counts by its own text, also where ids repeat. Other columns are not
    read.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    described = _described(texts, shingle_words, shingle_levels(texts, shingle_words), percent)
    described = stored(described.withColumn("row", F.monotonically_increasing_id()), "described-sets")
    # Equal sets are one class, numbered by the row of its smallest document; only classes are compared.
    smallest = described.filter("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    classes = stored(smallest.select("set_key", "first.doc_id", F.col("first.row").alias("member")), "set-classes")
    # Not narrowed to classes: whatever is joined with it names classes only, and is small.
    bitmaps = described.select(F.col("row").alias("member"), "n_shingles", "bits")
    standing = described.withColumnRenamed("row", "member").join(classes.select("member"), "member", "left_semi")
    standing = standing.select("member", F.explode("tiles").alias("tile"))
    met = stored(_shared_tiles(standing), "shared-tiles")

    def linked(pairs: DataFrame) -> DataFrame:
        possible = stored(_possible(stored(pairs, "met-pairs"), bitmaps, percent), "possible-pairs")
        return _confirmed(possible, sets_of(possible.select(F.explode(F.array("a", "b")).alias("member"))), percent)

    def connected(components: DataFrame, links: DataFrame) -> DataFrame:
        return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))

    sets_of = lambda members: _sets(texts, classes, members, shingle_words)
    # First each member against the first member that it meets most often, which connects
    # groups of copies; then against the others it is not yet connected to.
    firsts = stored(met.filter("member <> first").groupBy(F.col("first").alias("a"), F.col("member").alias("b")).agg(F.sum("times").alias("times")), "first-members")
    components = connected_components(linked(firsts.groupBy("b").agg(F.max_by("a", F.struct("times", -F.col("a"))).alias("a")).select("a", "b")))
    apart = _with_component(_with_component(firsts, "a", components, "of_a"), "b", components, "of_b").filter("of_a <> of_b")
    components = connected(components, linked(apart.select("a", "b")))
    components = connected(components, _links_across(met, components, bitmaps, sets_of, percent))

    named = classes.select("set_key", "member", "doc_id").join(components.withColumnRenamed("node", "member"), "member", "left")
    named = named.select("set_key", "doc_id", F.coalesce("component", "member").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = named.select("set_key", "component").join(smallest, "component").drop("component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.join(groups, "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents of ``folder`` that share nine tenths of their three-word shingles."""
    return overlap_groups(read_columns(spark, folder, "documents", "doc_id", "text"), shingle_words=3, percent=90)
