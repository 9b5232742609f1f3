"""Row positions in event-time order, without funnelling a stream through one task.

``Window.orderBy`` over a whole stream runs on a single partition. Instead the rows are
range-partitioned on ``(keys, order)`` so that even one hot stream spreads over many
tasks, each task numbers its sorted slice, and a small table of slice counts gives
every slice its offset. Later passes that need running or trailing totals split the
numbered rows into fixed-size chunks of positions, so no window partition ever holds
more than one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgraph.session import partitions_for, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in the low 33 bits
DEFAULT_CHUNK = 1 << 16


def with_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    seq: str = "seq",
    rows: str = "stream_rows",
    num_partitions: int | None = None,
    pinned: list | None = None,
) -> DataFrame:
    """Add ``seq`` (1-based position per key in ``order``) and ``rows`` (rows of the key).

    ``order`` should end in a tiebreak that makes rows unique, except for exact copies,
    which then take adjacent positions in either order. Null keys are not supported.
    Rows are sorted and counted at once, and both results persisted; pass a list as
    ``pinned`` to receive these frames and unpersist them once the result has been written.
    """
    keys, order = list(keys), list(order)
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    sort_cols = keys + order
    tagged = (
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .drop("_mid")
        # Range bounds come from sampling, so the slice counts and the rows must come from
        # one materialisation; persisting pins the shuffle both branches read.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if pinned is not None:
        pinned.append(tagged)
    # One row per (slice, key): at most partitions + keys rows, so this side stays small.
    slices = tagged.groupBy("_slice", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    by_key = Window.partitionBy(*keys)
    slices = slices.select(
        "_slice",
        *keys,
        "_first",
        (
            F.coalesce(
                F.sum("_n").over(by_key.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )
        ).alias("_before"),
        F.sum("_n").over(by_key).alias(rows),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # Once the slices are counted Spark knows their size, and broadcasts them if they are few
    # instead of shuffling all rows a second time.
    slices.count()
    if pinned is not None:
        pinned.append(slices)
    return tagged.join(slices, ["_slice", *keys]).select(
        *[c for c in tagged.columns if c not in ("_slice", "_pos")],
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias(seq),
        F.col(rows),
    )


def with_age(df: DataFrame, seq: str = "seq", rows: str = "stream_rows", age: str = "age") -> DataFrame:
    """age = rows after this one in its stream; the newest row has age 0."""
    return df.withColumn(age, F.col(rows) - F.col(seq))


def _chunk_of(seq: str, chunk: int) -> Column:
    return F.floor((F.col(seq) - 1) / F.lit(chunk)).cast("long")


def with_lookback_chunks(df: DataFrame, seq: str, lookback: int, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Tag rows with ``_chunk`` of positions and copy the last ``lookback`` rows of each
    chunk into the next one as ``_ghost`` rows, so a window over ``(keys, _chunk)`` sees
    the ``lookback`` rows before every real row. Chunks grow with ``lookback`` where it is
    longer than they are."""
    chunk = max(chunk, lookback + 1)
    base = _chunk_of(seq, chunk)
    in_tail = ((F.col(seq) - 1) % chunk) >= (chunk - lookback)
    chunks = F.when(in_tail & F.lit(lookback > 0), F.array(base, base + 1)).otherwise(F.array(base))
    return df.select("*", F.posexplode(chunks).alias("_ghost", "_chunk")).withColumn(
        "_ghost", F.col("_ghost") == 1
    )


def trailing_count(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    flag: str,
    n: int,
    out: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Count true ``flag`` among the ``n`` rows ending at each row (fewer at the start)."""
    tagged = with_lookback_chunks(df, seq, n - 1, chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(seq).rowsBetween(-(n - 1), 0)
    return (
        tagged.withColumn(out, F.count_if(F.col(flag)).over(w))
        .filter(~F.col("_ghost"))
        .drop("_ghost", "_chunk")
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    flag: str,
    out: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Count true ``flag`` among rows with position <= this one, per key."""
    keys = list(keys)
    tagged = df.withColumn("_chunk", _chunk_of(seq, chunk))
    local = F.count_if(F.col(flag)).over(
        Window.partitionBy(*keys, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = tagged.groupBy(*keys, "_chunk").agg(F.count_if(F.col(flag)).alias("_t"))
    totals = totals.select(
        *keys,
        "_chunk",
        F.coalesce(
            F.sum("_t").over(
                Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_carry"),
    )
    return (
        tagged.withColumn("_local", local)
        .join(totals, [*keys, "_chunk"])
        .withColumn(out, F.col("_local") + F.col("_carry"))
        .drop("_chunk", "_local", "_carry")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    cols: Sequence[str],
    prefix: str = "prev_",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Attach the values of ``cols`` from the row at position ``seq - 1`` (null at 1)."""
    tagged = with_lookback_chunks(df, seq, 1, chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(seq)
    for c in cols:
        tagged = tagged.withColumn(prefix + c, F.lag(c, 1).over(w))
    return tagged.filter(~F.col("_ghost")).drop("_ghost", "_chunk")


def late_flags(
    df: DataFrame,
    arrival: str,
    ts: str,
    delay: str = "1 hour",
    chunk: int = 1 << 16,
    out: str = "late",
    high: str = "max_before",
    initial_mark: Column | None = None,
) -> DataFrame:
    """Flag rows whose time is more than ``delay`` behind the largest time of all rows
    that arrived before them (smaller ``arrival``), the rule an event-time watermark
    applies row by row. Rows with null time are never late and do not raise the mark.

    Arrival numbers are cut into ranges of ``chunk`` values: a window gives the mark
    inside each range, and a small table of range maxima carries it across ranges.
    ``initial_mark`` is the largest time seen before these rows (a stream's stored mark).
    """
    timed = df.filter(F.col(ts).isNotNull()).withColumn(
        "_range", F.floor(F.col(arrival) / F.lit(chunk)).cast("long")
    )
    timed = timed.repartition(partitions_for(df), "_range")
    inside = F.max(ts).over(
        Window.partitionBy("_range").orderBy(arrival).rangeBetween(Window.unboundedPreceding, -1)
    )
    maxima = timed.groupBy("_range").agg(F.max(ts).alias("_top"))
    # One row per arrival range: a small table, so a global window over it is cheap.
    maxima = maxima.select(
        "_range",
        F.max("_top").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    marked = (
        timed.withColumn("_inside", inside)
        .join(maxima, "_range")
        .withColumn(
            high,
            F.greatest("_inside", "_carry", initial_mark)
            if initial_mark is not None
            else F.greatest("_inside", "_carry"),
        )
        .withColumn(out, F.coalesce(F.col(ts) < F.col(high) - F.expr(f"INTERVAL {delay}"), F.lit(False)))
        .drop("_range", "_inside", "_carry")
    )
    untimed = df.filter(F.col(ts).isNull()).withColumn(high, F.lit(None).cast("timestamp")).withColumn(
        out, F.lit(False)
    )
    return marked.unionByName(untimed)


def snapshot_ends(seq: Column, rows: Column, every: int) -> Column:
    """End position of the snapshot block holding ``seq``: multiples of ``every``, and the last row."""
    block_end = (F.floor((seq - 1) / F.lit(every)) + 1) * every
    return F.least(block_end.cast("long"), rows)
