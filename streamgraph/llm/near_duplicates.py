"""Group documents that are nearly the same, by HyperMinHash sketches and exact confirmation.

A document's set of word shingles is sketched into registers: each keeps the smallest hash
that fell into its bucket, as a leading-zero count and ten mantissa bits. Documents whose
registers agree on a whole band meet in a bucket. Sets as similar as ``similarity`` miss
each other in all 48 bands about once in two million times at the default of 0.8.

Documents in a bucket are not paired with each other. They are compared with the bucket's
smallest document first; most buckets hold one group of copies, which that settles. Only
where a bucket still spans several groups are the remaining members compared, block
against block, and only across groups. Each comparison first estimates the similarity
from the registers and then confirms it on the full shingle sets. Pages of one template often
meet in buckets without being similar enough; bitmaps of their shingles bound the overlap and
rule out nearly all such pairs at little cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.components import connected_components
from streamgraph.llm.tables import map_batches, read_columns, stored, whole_text

BANDS, ROWS = 48, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Widest bitmap that a block's sets get. Sets too large for it are few in a block.
BITMAP_BITS = 1 << 16


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words, A-Z lower-cased.

    Words are separated by ASCII white space. A shorter text is one shingle, a text without
    words has none.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(words, len(found))
    runs = len(found) - length + 1
    joined = np.full(runs, length, np.uint64)
    for i in range(length):
        joined = _mix(joined + GOLDEN) ^ hashes[i : i + runs]
    return np.unique(_mix(joined))


def sketch(items: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set of 64-bit hashes.

    Every round hashes all items afresh into buckets; a register takes the smallest value
    of the first round that reached it. Large sets fill all registers in the first round,
    small ones need several, and two sets agree on a register as often as they are similar.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    first, rounds = 0, -(-4 * REGISTERS // len(items))
    while True:
        numbers = np.arange(first, first + rounds, dtype=np.uint64)[:, None]
        values = _mix(items[None, :] + numbers * GOLDEN)
        buckets = ((values >> np.uint64(48)) * np.uint64(REGISTERS)) >> np.uint64(16)
        np.minimum.at(least, buckets.ravel().astype(np.int64), ((numbers << np.uint64(48)) | (values & np.uint64((1 << 48) - 1))).ravel())
        if least.max() < np.iinfo(np.uint64).max:
            break
        first, rounds = first + rounds, rounds * 2
    # A float holds the position of the highest set bit and the bits after it: shifted, they
    # are the leading-zero count and the mantissa of the register.
    bits = ((least & np.uint64((1 << 48) - 1)) + np.uint64(1)).astype(np.float64).view(np.uint64)
    return ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def estimate(agreeing: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similarity from the number of agreeing registers, less those that agree by accident.

    The expected accidents follow Yu and Weber (2017) and depend on how far the sizes differ.
    """
    ratio = np.maximum(size_a, size_b) / np.minimum(size_a, size_b)
    accidents = 0.169919487 * 2.0**-MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    return (agreeing / REGISTERS - accidents) / (1 - accidents)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union, counted exactly."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _least_estimate(percent: int) -> float:
    """Estimates below this lie five standard errors under the wanted similarity."""
    wanted = percent / 100
    return wanted - 5 * (wanted * (1 - wanted) / REGISTERS) ** 0.5


def _sketched(docs: DataFrame, words: int, with_sets: bool) -> DataFrame:
    schema = "doc_id long, n_shingles long, set_key binary, registers binary" + ", shingles binary" * with_sets

    def run(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        size, key, registers, sets = [], [], [], []
        for text in batch["text"]:
            items = shingles(text.as_py(), words)
            size.append(len(items))
            key.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
            registers.append(sketch(items).tobytes() if len(items) else None)
            if with_sets:
                sets.append(items.tobytes())
        columns = [batch["doc_id"], pa.array(size, pa.int64()), pa.array(key, pa.binary()), pa.array(registers, pa.binary())]
        names = ["doc_id", "n_shingles", "set_key", "registers"]
        if with_sets:
            columns, names = [*columns, pa.array(sets, pa.binary())], [*names, "shingles"]
        return [pa.record_batch(columns, names)]

    return map_batches(docs, run, schema)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each sketch; the lowest byte is the band's number."""
    bands = registers.reshape(len(registers), BANDS, ROWS).astype(np.uint64)
    keys = np.zeros(bands.shape[:2], np.uint64)
    for row in range(ROWS):
        keys = _mix(keys + GOLDEN + bands[:, :, row])
    return ((keys & ~np.uint64(255)) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _buckets(classes: DataFrame) -> DataFrame:
    """``bucket, member``: the buckets in which each distinct shingle set stands."""

    def run(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        if not len(batch):
            return []
        registers = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        members = np.repeat(batch["member"].to_numpy(zero_copy_only=False), BANDS)
        return [pa.record_batch([pa.array(band_keys(registers).ravel()), pa.array(members)], ["bucket", "member"])]

    return map_batches(classes.select("member", "registers"), run, "bucket long, member long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that are similar enough."""

    @F.arrow_udf("boolean")
    def linked(registers_a: pa.Array, items_a: pa.Array, registers_b: pa.Array, items_b: pa.Array) -> pa.Array:
        return pa.array(
            [
                _linked(*(np.frombuffer(x.as_py(), kind) for x, kind in zip(row, (np.uint16, np.uint64) * 2, strict=True)), percent)
                for row in zip(registers_a, items_a, registers_b, items_b, strict=True)
            ],
            pa.bool_(),
        )

    side = lambda name: sets.select(F.col("member").alias(name), F.col("registers").alias(f"r_{name}"), F.col("shingles").alias(f"s_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.filter(linked("r_a", "s_a", "r_b", "s_b")).select("a", "b")


def _linked(registers_a: np.ndarray, a: np.ndarray, registers_b: np.ndarray, b: np.ndarray, percent: int) -> bool:
    agreeing = np.count_nonzero(registers_a == registers_b)
    return estimate(agreeing, len(a), len(b)) >= _least_estimate(percent) and similar(a, b, percent)


def _with_component(rows: DataFrame, column: str, components: DataFrame, name: str) -> DataFrame:
    """Add the component of ``column``; a node without links is its own component."""
    named = components.select(F.col("node").alias(column), F.col("component").alias(name))
    return rows.join(named, column, "left").withColumn(name, F.coalesce(name, column))


def _bitmaps(sets: list[np.ndarray], width: int) -> np.ndarray:
    """One bitmap for each set, in which every shingle flips one bit."""
    flips = (np.bincount((items & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1 for items in sets)
    return np.stack([np.packbits(f.astype(np.uint8)).view(np.uint64) for f in flips])


def _may_share(bits: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which other sets can share ``percent`` of the union: bits that differ are shingles not shared."""
    apart = np.maximum(np.bitwise_count(bits ^ others).sum(1, dtype=np.int64), np.abs(sizes - size))
    return apart * (100 + percent) <= (sizes + size) * (100 - percent)


def _compare_blocks(mine: list, others: list, band: int, percent: int) -> list[tuple[int, int]]:
    """Links between members of two blocks of one bucket that belong to different components.

    A pair is compared only in the first band on which it agrees, and only while this call
    has not yet linked their components.
    """
    parent: dict[int, int] = {}

    def root(component: int) -> int:
        while (above := parent.get(component, component)) != component:
            component = above
        return component

    registers = np.frombuffer(b"".join(o["registers"] for o in others), np.uint16).reshape(-1, REGISTERS)
    sets = [np.frombuffer(o["shingles"], np.uint64) for o in others]
    sizes = np.array([len(items) for items in sets])
    components = np.array([o["component"] for o in others])
    width = min(BITMAP_BITS, max(256, 1 << (2 * int(sizes.max())).bit_length()))
    bitmaps = _bitmaps(sets, width)
    found = []
    for one in mine:
        items = np.frombuffer(one["shingles"], np.uint64)
        near = np.flatnonzero((components != one["component"]) & _may_share(_bitmaps([items], width), len(items), bitmaps, sizes, percent))
        if not len(near):
            continue
        equal = registers[near] == np.frombuffer(one["registers"], np.uint16)
        first = equal.reshape(-1, BANDS, ROWS).all(2).argmax(1)
        close = estimate(equal.sum(1), len(items), sizes[near]) >= _least_estimate(percent)
        for i in near[close & (first == band)]:
            a, b = root(one["component"]), root(int(components[i]))
            if a != b and similar(items, sets[i], percent):
                found.append((one["member"], others[i]["member"]))
                parent[max(a, b)] = min(a, b)
    return found


def _links_across(crowded: DataFrame, components: DataFrame, sets: DataFrame, percent: int, block_bytes: int = 4 << 20) -> DataFrame:
    """Links among the members of buckets that span several components.

    A bucket's largest component is compared with the rest, and the rest with itself, in
    blocks of about ``block_bytes``. Each block that is compared has a key of its own, to which
    the others are sent, so a crowded bucket spreads over many tasks.
    """
    rest = _with_component(crowded.filter("member <> pivot").select("bucket", "member"), "member", components, "component")
    weight = sets.select("member", F.octet_length("shingles").cast("long").alias("bytes"))
    groups = rest.join(weight, "member").groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    split = (
        groups.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("components"),
            F.max(F.struct("n", "component")).alias("main"),
            F.sum("bytes").alias("bytes"),
            F.sum("n").alias("n"),
        )
        .filter("components > 1")
        .select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("bytes") / block_bytes + F.col("n") / 2000).alias("blocks"))
    )
    open_members = stored(rest.join(split, "bucket").withColumn("outside", F.col("component") != F.col("main")), "open-buckets")
    member = F.struct("member", "component", "registers", "shingles")
    blocks = stored(
        open_members.join(sets, "member")
        .groupBy("bucket", "outside", "blocks", F.pmod(F.xxhash64("member"), "blocks").alias("block"))
        .agg(F.collect_list(member).alias("members")),
        "bucket-blocks",
    )
    mine = blocks.filter("outside").select("bucket", F.col("block").alias("number"), F.col("members").alias("mine"))
    others = blocks.withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("outside"), F.col("block")).otherwise(F.col("blocks") - 1))))
    pairs = mine.join(others, ["bucket", "number"]).select("bucket", "mine", "members")

    def run(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        found = []
        for bucket, one, other in zip(*batch.columns, strict=True):
            found += _compare_blocks(one.as_py(), other.as_py(), bucket.as_py() & 255, percent)
        return [pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])]

    return map_batches(pairs, run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles share at least
    ``percent`` of their union. ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the document of that id. Documents without words link to nothing, rows
    that share an id count as one document, and a null id keeps a null component and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    sketches = stored(_sketched(texts, shingle_words, with_sets=False), "sketches")
    # Equal sets are one class, named by its smallest document; only classes are compared.
    classes = stored(
        sketches.filter("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("member"), F.first("registers").alias("registers")),
        "shingle-sets",
    )
    buckets = _buckets(classes)
    pivots = buckets.groupBy("bucket").agg(F.min("member").alias("pivot"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    crowded = stored(buckets.join(pivots.drop("n"), "bucket"), "crowded-buckets")
    # Small selections are written before they are joined: Spark then knows their size, and
    # broadcasts those below its threshold instead of shuffling texts or shingle sets.
    wanted = stored(crowded.select(F.col("member").alias("doc_id")).distinct(), "crowded-documents")
    sets = stored(
        _sketched(texts.join(wanted, "doc_id", "left_semi"), shingle_words, with_sets=True)
        .filter("n_shingles > 0")
        .select(F.col("doc_id").alias("member"), "registers", "shingles"),
        "shingle-lists",
    )
    # First the pivot that a member meets most often, then the others it is not yet connected to.
    met = stored(
        crowded.filter("member <> pivot").groupBy(F.col("member").alias("b"), F.col("pivot").alias("a")).agg(F.count(F.lit(1)).alias("times")), "met-pivots"
    )
    closest = met.groupBy("b").agg(F.max_by("a", F.struct("times", -F.col("a"))).alias("a")).select("a", "b")
    components = connected_components(_confirmed(closest, sets, percent))
    apart = _with_component(_with_component(met, "a", components, "of_a"), "b", components, "of_b").filter("of_a <> of_b").select("a", "b")
    apart = stored(apart, "unlinked-pivots")
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.unionByName(_confirmed(apart, sets, percent)))
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.unionByName(_links_across(crowded, components, sets, percent)))

    named = _with_component(sketches.join(classes.select("set_key", "member"), "set_key", "left"), "member", components, "found")
    component = F.coalesce("found", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of ``folder``, on two-word shingles."""
    return near_duplicates(read_columns(spark, folder, "documents", "doc_id", "text"), shingle_words=2)
