"""Exponentially decaying counts: which items are frequent lately.

An item's weight is ``sum((1 - c) ** age)`` over its rows, where ``age`` counts the rows
of the same stream after a row. Every row ages every item of its stream, so weights are
computed per stream but summed per item with a partial (map-side) aggregation: a hot
item never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _check_rate(c: float) -> None:
    if not 0.0 <= c < 1.0:
        raise ValueError("decay rate c must satisfy 0 <= c < 1")


def decayed_counts(
    rows: DataFrame,
    keys: Sequence[str],
    item: str,
    c: float = 1e-6,
    threshold: float | None = 0.5,
    age: str = "age",
    out: str = "weight",
) -> DataFrame:
    """Per ``(keys, item)``: ``sum((1-c)^age)``; rows with a null item count for nothing.

    Weights below ``threshold`` are dropped (equality kept); ``None`` keeps all.
    """
    _check_rate(c)
    weights = (
        rows.filter(F.col(item).isNotNull())
        .groupBy(*keys, item)
        .agg(F.sum(F.pow(F.lit(1.0 - c), F.col(age))).alias(out))
    )
    return weights if threshold is None else weights.filter(F.col(out) >= threshold)


def rank_within(
    df: DataFrame, keys: Sequence[str], item: str, weight: str, k: int | None = None, rank: str = "rank"
) -> DataFrame:
    """Rank items per key: 1 is the heaviest, ties by item in code-point order; keep ranks <= k.

    With a limit Spark plans a per-partition group limit before the shuffle, so only the
    local top ``k`` of each key moves.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(weight).desc(), F.col(item).asc())
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.filter(F.col(rank) <= k)


def top_items(
    weights: DataFrame, keys: Sequence[str], item: str, weight: str = "weight", k: int = 5
) -> DataFrame:
    """The ``k`` heaviest items of each key: ``keys, rank, item, weight``."""
    return rank_within(weights, keys, item, weight, k).select(*keys, "rank", item, weight)


def merge_decayed_counts(
    state: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    item: str,
    c: float = 1e-6,
    threshold: float = 0.5,
    age: str = "age",
    batch_rows: str = "stream_rows",
    weight: str = "weight",
) -> DataFrame:
    """Fold a sequenced batch into stored weights: age old weights by ``(1-c)^B`` (``B`` =
    the key's batch rows), add the batch's own weights, drop those below ``threshold``.

    Keys absent from the batch keep their weights unchanged: streams never age each other.
    """
    _check_rate(c)
    keys = list(keys)
    sizes = batch.groupBy(*keys).agg(F.max(batch_rows).alias("_b"))
    fresh = decayed_counts(batch, keys, item, c, None, age, "_new")
    aged = state.join(sizes, keys, "left").select(
        *keys, item, (F.col(weight) * F.pow(F.lit(1.0 - c), F.coalesce(F.col("_b"), F.lit(0)))).alias("_old")
    )
    merged = aged.join(fresh, [*keys, item], "full").select(
        *keys, item, (F.coalesce("_old", F.lit(0.0)) + F.coalesce("_new", F.lit(0.0))).alias(weight)
    )
    return merged.filter(F.col(weight) >= threshold)


def item_counts(rows: DataFrame, keys: Sequence[str], item: str, out: str = "count") -> DataFrame:
    """Exact, undecayed count of each non-null item per key."""
    return rows.filter(F.col(item).isNotNull()).groupBy(*keys, item).agg(F.count(F.lit(1)).alias(out))


def batch_weights(
    rows: DataFrame, keys: Sequence[str], item: str, batch: str, c: float, threshold: float, seq: str = "seq"
) -> DataFrame:
    """The weights that are stored if a stream is fed batch by batch, without a pass for each batch.

    ``rows`` are numbered per key in ``seq``, and ``batch`` rises with it. After each batch the
    stored weights below ``threshold`` are dropped. Returns ``keys, item, batch, batch_end,
    weight`` for each batch in which the item occurs: its weight after that batch, 0 if it was
    dropped, and the number of the batch's last row. Until the item's next batch its weight
    only ages, see :func:`aged_weight`.

    Rows are summed per item and batch first, then an item's batches are folded in order; a
    group holds one entry per batch, however many rows an item has.
    """
    _check_rate(c)
    keys = list(keys)
    ends = rows.groupBy(*keys, batch).agg(F.max(seq).alias("batch_end"))
    before = F.lag("batch_end").over(Window.partitionBy(*keys).orderBy(batch))
    ends = ends.withColumn("previous_end", F.coalesce(before, F.lit(0)))
    counted = rows.filter(F.col(item).isNotNull()).join(ends, [*keys, batch])
    fresh = F.sum(F.pow(F.lit(1.0 - c), F.col("batch_end") - F.col(seq))).alias("fresh")
    sums = counted.groupBy(*keys, item, batch, "batch_end", "previous_end").agg(fresh)

    def step(done, one):
        last = F.element_at(done, -1)
        # Weights only fall between two batches of an item, so the end of the gap tells
        # whether any batch in it dropped the item.
        carried = aged_weight(last["weight"], one["previous_end"] - last["batch_end"], c, threshold)
        weight = carried * F.pow(F.lit(1.0 - c), one["batch_end"] - one["previous_end"]) + one["fresh"]
        return F.concat(done, F.array(entry(one, weight)))

    def entry(one, weight):
        kept = F.when(weight >= threshold, weight).otherwise(0.0)
        return F.struct(one[batch].alias(batch), one["batch_end"].alias("batch_end"), kept.alias("weight"))

    gathered = F.sort_array(F.collect_list(F.struct(batch, "batch_end", "previous_end", "fresh")))
    series = sums.groupBy(*keys, item).agg(gathered.alias("_batches"))
    first = F.element_at("_batches", 1)
    folded = F.aggregate(F.slice("_batches", F.lit(2), F.size("_batches")), F.array(entry(first, first["fresh"])), step)
    return series.select(*keys, item, F.inline(folded))


def aged_weight(weight: Column, rows: Column, c: float, threshold: float) -> Column:
    """A stored weight after ``rows`` more rows without its item, 0 once it is below ``threshold``."""
    aged = weight * F.pow(F.lit(1.0 - c), rows)
    return F.when(aged >= threshold, aged).otherwise(0.0)
