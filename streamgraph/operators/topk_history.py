"""Top-k items at regular snapshots of a stream, by decayed weight or by cumulative count.

Snapshots fall every ``every`` rows and at the last row. Writing ``d = 1 - c``:

* Per ``(stream, block, item)`` the block's own contribution is summed with a partial
  aggregation, then carried forward per item in a frame anchored to a segment of the
  stream so that ``d ** -position`` never overflows (segments span ``SPAN`` e-folds of
  decay; anything older than one whole segment is below double precision).
* Between its appearances an item's weight shrinks by the same factor as every other
  item's, so ``score = ln(weight) + position * ln(1/d)`` is fixed and only grows at the
  item's next appearance. Hence the top k at a snapshot are the top k distinct items by
  best score among all appearances so far: a prefix "merge of top-k lists", which is
  associative. It runs in two levels (within groups of blocks, then across groups), so
  no task ever holds more than one group of block summaries or ``k`` rows per group.

``c = 0`` gives exact cumulative counts with the same machinery.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN = 500.0  # e-folds of decay per anchoring segment; exp(SPAN) stays far below the double range
GROUP_BLOCKS = 1024  # blocks per first-level group of the prefix merge


def _blocks(seq: str, rows: str, every: int):
    blk = (F.floor((F.col(seq) - 1) / F.lit(every)) + 1).cast("long")
    end = F.least(blk * F.lit(every), F.col(rows)).cast("long")
    return blk, end


def snapshot_list(rows: DataFrame, keys: Sequence[str], every: int, seq: str = "seq", stream_rows: str = "stream_rows") -> DataFrame:
    """Every snapshot of every key: ``keys, _blk, as_of_seq``."""
    blk, end = _blocks(seq, stream_rows, every)
    return rows.select(*keys, blk.alias("_blk"), end.alias("as_of_seq")).distinct()


def _appearance_weights(
    rows: DataFrame, keys: Sequence[str], item: str, c: float, every: int, seq: str, stream_rows: str, group_blocks: int
) -> DataFrame:
    """Weight of each item at the snapshot ending every block in which it appears.

    An item's weights are summed up within parts of ``group_blocks`` blocks, and a second
    sum over one row per part carries them on, so a frequent item's history is spread out.
    """
    lam = -math.log1p(-c) if c > 0 else 0.0
    decay = 1.0 - c
    blk, end = _blocks(seq, stream_rows, every)
    partial = (
        rows.filter(F.col(item).isNotNull())
        .select(*keys, item, blk.alias("_blk"), end.alias("_end"), F.col(seq))
        .groupBy(*keys, item, "_blk", "_end")
        .agg(F.sum(F.pow(F.lit(decay), F.col("_end") - F.col(seq))).alias("_p"))
        # The sums below all start from these totals, which are far fewer than the rows.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    seg = F.floor(F.lit(lam) * F.col("_end") / F.lit(SPAN)).cast("long") if lam > 0 else F.lit(0).cast("long")
    anchored = partial.withColumns({"_seg": seg, "_part": F.floor(F.col("_blk") / F.lit(group_blocks)).cast("long")}).withColumn(
        "_a", F.col("_p") * F.exp(F.lit(lam) * F.col("_end") - F.lit(SPAN) * F.col("_seg"))
    )
    part = [*keys, item, "_seg", "_part"]
    earlier = Window.partitionBy(*keys, item, "_seg").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = anchored.groupBy(*part).agg(F.sum("_a").alias("_t")).select(*part, F.coalesce(F.sum("_t").over(earlier), F.lit(0.0)).alias("_before"))
    within = F.sum("_a").over(Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0))
    running = anchored.withColumn("_e", within).join(parts, part).withColumn("_e", F.col("_e") + F.col("_before"))
    if lam > 0:
        prev = anchored.groupBy(*keys, item, "_seg").agg(F.sum("_a").alias("_prev")).withColumn(
            "_seg", F.col("_seg") + 1
        )
        running = running.join(prev, [*keys, item, "_seg"], "left")
        carried = F.col("_e") + F.lit(math.exp(-SPAN)) * F.coalesce(F.col("_prev"), F.lit(0.0))
    else:
        carried = F.col("_e")
    weight = F.exp(F.lit(SPAN) * F.col("_seg") - F.lit(lam) * F.col("_end")) * carried
    return running.select(
        *keys,
        item,
        "_blk",
        F.col("_end"),
        weight.alias("_w"),
        (F.log(weight) + F.lit(lam) * F.col("_end")).alias("_s"),
    )


def _merge_schema(rows: DataFrame, keys: Sequence[str], item: str, extra: Sequence[tuple[str, T.DataType]]):
    fields = [rows.schema[k] for k in keys] + [T.StructField(item, T.StringType())]
    fields += [T.StructField(n, t) for n, t in extra]
    return T.StructType(fields)


def _prefix_top(pdf: pd.DataFrame, keys, item: str, k: int) -> pd.DataFrame:
    """Fold the block lists of one group in block order; emit the running list after each block."""
    best: dict = {}
    out = []
    key_vals = {kk: pdf[kk].iloc[0] for kk in keys} if len(pdf) else {}
    for blk, grp in pdf.sort_values("_blk", kind="stable").groupby("_blk", sort=True):
        for it, s, w, end in zip(grp[item], grp["_s"], grp["_w"], grp["_end"]):
            if it is None or s is None or math.isnan(s):
                continue
            cur = best.get(it)
            if cur is None or s > cur[0]:
                best[it] = (s, w, end)
        best = dict(sorted(best.items(), key=lambda kv: (-kv[1][0], kv[0]))[:k])
        for it, (s, w, end) in best.items():
            out.append({**key_vals, item: it, "_blk": blk, "_s": s, "_w": w, "_end": end})
    return pd.DataFrame(out, columns=list(keys) + [item, "_blk", "_s", "_w", "_end"])


def _carry_top(pdf: pd.DataFrame, keys, item: str, k: int) -> pd.DataFrame:
    """For each group ``_sb``, the top-k merge of all earlier groups' lists."""
    best: dict = {}
    out = []
    key_vals = {kk: pdf[kk].iloc[0] for kk in keys} if len(pdf) else {}
    for sb, grp in pdf.sort_values("_sb", kind="stable").groupby("_sb", sort=True):
        for it, (s, w, end) in best.items():
            out.append({**key_vals, "_sb": sb, item: it, "_s": s, "_w": w, "_end": end})
        for it, s, w, end in zip(grp[item], grp["_s"], grp["_w"], grp["_end"]):
            cur = best.get(it)
            if cur is None or s > cur[0]:
                best[it] = (s, w, end)
        best = dict(sorted(best.items(), key=lambda kv: (-kv[1][0], kv[0]))[:k])
    return pd.DataFrame(out, columns=list(keys) + ["_sb", item, "_s", "_w", "_end"])


def top_k_history(
    rows: DataFrame,
    keys: Sequence[str],
    item: str,
    c: float = 1e-6,
    k: int = 5,
    every: int = 1000,
    threshold: float | None = 0.5,
    seq: str = "seq",
    stream_rows: str = "stream_rows",
    weight: str = "weight",
    group_blocks: int = GROUP_BLOCKS,
) -> DataFrame:
    """Top ``k`` items by decayed weight at every snapshot: ``keys, as_of_seq, rank, item, weight``.

    ``rows`` must carry ``seq`` and ``stream_rows`` (see ``with_sequence``); rows with a
    null item take positions but weigh nothing. With ``c = 0`` the weight is the exact
    cumulative count. Only weights ``>= threshold`` qualify (``None``: all).
    """
    if not 0.0 <= c < 1.0:
        raise ValueError("decay rate c must satisfy 0 <= c < 1")
    keys = list(keys)
    appear = _appearance_weights(rows, keys, item, c, every, seq, stream_rows, group_blocks)
    # Block summaries: the top k among the items that appear in each block.
    summary = appear.withColumn(
        "_r",
        F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(F.col("_s").desc(), F.col(item).asc())),
    ).filter(F.col("_r") <= k).drop("_r")
    snaps = snapshot_list(rows, keys, every, seq, stream_rows).persist(StorageLevel.MEMORY_AND_DISK)
    group = F.floor((F.col("_blk") - 1) / F.lit(group_blocks)).cast("long")
    markers = snaps.select(
        *keys,
        F.lit(None).cast("string").alias(item),
        "_blk",
        F.col("as_of_seq").alias("_end"),
        F.lit(None).cast("double").alias("_w"),
        F.lit(None).cast("double").alias("_s"),
    )
    level_in = summary.select(*keys, item, "_blk", "_end", "_w", "_s").unionByName(markers).withColumn("_sb", group)

    within_schema = _merge_schema(
        rows, keys, item, [("_blk", T.LongType()), ("_s", T.DoubleType()), ("_w", T.DoubleType()), ("_end", T.LongType())]
    )
    within = level_in.groupBy(*keys, "_sb").applyInPandas(
        lambda pdf: _prefix_top(pdf, keys, item, k), within_schema
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # Each group's own list is its running list at its last block.
    group_lists = (
        within.withColumn("_sb", group)
        .withColumn("_last", F.max("_blk").over(Window.partitionBy(*keys, "_sb")))
        .filter(F.col("_blk") == F.col("_last"))
        .select(*keys, "_sb", item, "_s", "_w", "_end")
    )
    carry_schema = _merge_schema(
        rows, keys, item, [("_sb", T.LongType()), ("_s", T.DoubleType()), ("_w", T.DoubleType()), ("_end", T.LongType())]
    )
    carry = group_lists.groupBy(*keys).applyInPandas(lambda pdf: _carry_top(pdf, keys, item, k), carry_schema)
    carried = snaps.withColumn("_sb", group).join(carry, [*keys, "_sb"]).select(
        *keys, item, "_blk", "_s", "_w", "_end"
    )
    candidates = within.select(*keys, item, "_blk", "_s", "_w", "_end").unionByName(carried)
    candidates = candidates.join(snaps, [*keys, "_blk"]).withColumn(
        weight, F.col("_w") * F.pow(F.lit(1.0 - c), F.col("as_of_seq") - F.col("_end"))
    )
    best = candidates.withColumn(
        "_d", F.row_number().over(Window.partitionBy(*keys, "_blk", item).orderBy(F.col("_s").desc()))
    ).filter(F.col("_d") == 1)
    if threshold is not None:
        best = best.filter(F.col(weight) >= threshold)
    ranked = best.withColumn(
        "rank",
        F.row_number()
        .over(Window.partitionBy(*keys, "_blk").orderBy(F.col(weight).desc(), F.col(item).asc()))
        .cast("int"),
    ).filter(F.col("rank") <= k)
    return ranked.select(*keys, "as_of_seq", "rank", item, weight)


def exact_top_k_history(
    rows: DataFrame, keys: Sequence[str], item: str, k: int = 5, every: int = 1000, out: str = "count", **kw
) -> DataFrame:
    """Top ``k`` items by cumulative count at every snapshot: ``keys, as_of_seq, rank, item, count``."""
    hist = top_k_history(rows, keys, item, c=0.0, k=k, every=every, threshold=None, weight="_cnt", **kw)
    return hist.select(*keys, "as_of_seq", "rank", item, F.round("_cnt").cast("long").alias(out))


def rank_trajectories(history: DataFrame, snapshots: DataFrame, keys: Sequence[str], item: str) -> DataFrame:
    """Each item that ever ranked, at every snapshot of its key: its rank, or null outside the list."""
    keys = list(keys)
    tracked = history.select(*keys, item).distinct()
    grid = tracked.join(snapshots.select(*keys, "as_of_seq"), keys) if keys else tracked.crossJoin(
        snapshots.select("as_of_seq")
    )
    return grid.join(history.select(*keys, item, "as_of_seq", "rank"), [*keys, item, "as_of_seq"], "left").select(
        *keys, item, "as_of_seq", "rank"
    )


def ever_top_items(history: DataFrame, keys: Sequence[str], item: str) -> DataFrame:
    """Items that ranked at least once: first snapshot, number of snapshots, best rank."""
    return history.groupBy(*keys, item).agg(
        F.min("as_of_seq").alias("first_as_of_seq"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min("rank").cast("int").alias("best_rank"),
    )


def top_k_agreement(
    decayed: DataFrame, exact: DataFrame, snapshots: DataFrame, keys: Sequence[str], item: str
) -> DataFrame:
    """Per snapshot: items in both lists, ranks holding the same item, and both list sizes."""
    keys = list(keys)
    on = [*keys, "as_of_seq"]
    # Both lists and the snapshots in one grouping, which computes each history once.
    ranks = [
        decayed.select(*on, item, F.col("rank").alias("_rd")),
        exact.select(*on, item, F.col("rank").alias("_re")),
        snapshots.select(*on),
    ]
    lists = ranks[0].unionByName(ranks[1], allowMissingColumns=True).unionByName(ranks[2], allowMissingColumns=True)
    items = lists.groupBy(*on, item).agg(F.max("_rd").alias("_rd"), F.max("_re").alias("_re"))
    in_both = F.col("_rd").isNotNull() & F.col("_re").isNotNull()
    return items.groupBy(*on).agg(
        F.count_if(in_both).alias("shared"),
        F.count_if(F.col("_rd") == F.col("_re")).alias("same_rank"),
        F.count("_rd").alias("decayed_size"),
        F.count("_re").alias("exact_size"),
    )
