"""DGIM sketches: about how many of the last ``k`` rows carried a one.

The bucket layout after ``m`` ones depends only on ``m`` (Datar, Gionis, Indyk and
Motwani, 2002, with a full merge cascade): for each level ``j`` with
``2 ** (j + 1) <= m + 1`` and ``q = (m + 1) >> j`` there are ``1 + (q & 1)`` buckets
of size ``2 ** j``, bucket ``s`` ending at the one numbered ``(q - 1 - s) << j``. So
the sketch at any snapshot is a handful of ordinals, computed with integer shifts and
equi-joined to the numbered ones to find each bucket's age. No row-by-row loop, no
state that grows with the stream, and every snapshot is independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgraph.operators.sequence import running_count


def with_ones_so_far(rows: DataFrame, keys: Sequence[str], bit: str = "bit", seq: str = "seq", out: str = "ones_so_far") -> DataFrame:
    """Running count of ones per key up to and including each row."""
    return running_count(rows, keys, seq, bit, out)


def bucket_layout(snapshots: DataFrame, m: str = "m") -> DataFrame:
    """Explode each snapshot into its buckets: adds ``bucket_size`` and ``ordinal``.

    ``levels`` is the bit length of ``m + 1`` less one, computed exactly from its binary
    text rather than with a floating-point logarithm.
    """
    levels = F.length(F.bin(F.col(m) + 1)) - 1
    by_level = snapshots.withColumn(
        "_j", F.explode(F.when(levels >= 1, F.sequence(F.lit(0), levels - 1)).otherwise(F.array().cast("array<int>")))
    )
    by_level = by_level.withColumn("_q", F.expr(f"shiftright(`{m}` + 1, _j)"))
    per_bucket = by_level.withColumn("_s", F.explode(F.sequence(F.lit(0), (F.col("_q") % 2).cast("int"))))
    return per_bucket.select(
        *snapshots.columns,
        F.expr("shiftleft(CAST(1 AS BIGINT), _j)").alias("bucket_size"),
        F.expr("shiftleft(_q - 1 - _s, _j)").alias("ordinal"),
    )


def bucket_ends(m: int) -> list[tuple[int, int]]:
    """Size and last one of each bucket after ``m`` ones, newest first: one row of :func:`bucket_layout`."""
    levels = range((m + 1).bit_length() - 1)
    return [(1 << j, (((m + 1) >> j) - 1 - s) << j) for j in levels for s in range(1 + (((m + 1) >> j) & 1))]


def last_rows(counted: DataFrame, n: int, seq: str = "seq", rows: str = "stream_rows") -> DataFrame:
    """The last ``n`` rows of each key, all that a sketch taken at the last row can use."""
    return counted.filter(F.col(seq) > F.col(rows) - n)


def sketch_buckets(
    counted: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    n: int = 1000,
    seq: str = "seq",
    bit: str = "bit",
    ones: str = "ones_so_far",
) -> DataFrame:
    """Buckets of the window of ``n`` rows at each snapshot: ``keys, as_of_seq, bucket_size, age``.

    ``counted`` carries ``seq``, ``bit`` and the running count ``ones``; ``snapshots``
    carries ``keys, as_of_seq, m`` (ones with ``seq <= as_of_seq``).
    """
    keys = list(keys)
    numbered_ones = counted.filter(F.col(bit)).select(*keys, F.col(ones).alias("ordinal"), F.col(seq).alias("_end"))
    layout = bucket_layout(snapshots)
    aged = layout.join(numbered_ones, [*keys, "ordinal"]).withColumn("age", F.col("as_of_seq") - F.col("_end"))
    return aged.filter(F.col("age") < n).select(*keys, "as_of_seq", "bucket_size", "age")


def estimate(buckets: DataFrame, snapshots: DataFrame, keys: Sequence[str], k: int = 900, correction: str = "half") -> DataFrame:
    """Ones among the last ``k`` rows at each snapshot: ``keys, as_of_seq, estimate``.

    Sums the sizes of buckets ending in the last ``k`` rows and subtracts half (rounded
    down) of the oldest of them. ``correction='conditional'`` subtracts it only when that
    bucket may reach past the window (``age + size > k``). No bucket gives 0.
    """
    keys = list(keys)
    in_range = buckets.filter(F.col("age") < k)
    oldest_size = F.max_by("bucket_size", "age")
    oldest_age = F.max("age")
    per = in_range.groupBy(*keys, "as_of_seq").agg(
        F.sum("bucket_size").alias("_sum"), oldest_size.alias("_old"), oldest_age.alias("_old_age")
    )
    half = F.floor(F.col("_old") / 2)
    if correction == "conditional":
        half = F.when(F.col("_old_age") + F.col("_old") > k, half).otherwise(F.lit(0))
    elif correction != "half":
        raise ValueError("correction must be 'half' or 'conditional'")
    per = per.select(*keys, "as_of_seq", (F.col("_sum") - half).cast("long").alias("estimate"))
    base = snapshots.select(*keys, "as_of_seq").distinct()
    return base.join(per, [*keys, "as_of_seq"], "left").select(
        *keys, "as_of_seq", F.coalesce(F.col("estimate"), F.lit(0)).cast("long").alias("estimate")
    )


def _is_snapshot(seq: Column, rows: Column, every: int | None) -> Column:
    return (seq == rows) | (seq % every == 0) if every else seq == rows


def snapshots_of(counted: DataFrame, keys: Sequence[str], every: int | None, seq: str = "seq", rows: str = "stream_rows", ones: str = "ones_so_far") -> DataFrame:
    """Snapshot rows: every ``every``-th row and the last row (only the last when ``every`` is None)."""
    return counted.filter(_is_snapshot(F.col(seq), F.col(rows), every)).select(*keys, F.col(seq).alias("as_of_seq"), F.col(ones).alias("m"), F.col(rows))


def exact_in_window(
    counted: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    k: int,
    every: int | None,
    seq: str = "seq",
    rows: str = "stream_rows",
    ones: str = "ones_so_far",
) -> DataFrame:
    """Exact ones among rows ``(as_of_seq - k, as_of_seq]``: ``keys, as_of_seq, exact``.

    ``every`` is the distance at which ``snapshots`` were taken: only the rows that lie
    ``k`` before a snapshot are joined.
    """
    keys = list(keys)
    before = counted.filter(_is_snapshot(F.col(seq) + k, F.col(rows), every)).select(*keys, (F.col(seq) + k).alias("as_of_seq"), F.col(ones).alias("_before"))
    return snapshots.join(before, [*keys, "as_of_seq"], "left").select(
        *keys, "as_of_seq", (F.col("m") - F.coalesce(F.col("_before"), F.lit(0))).cast("long").alias("exact")
    )


def count_error(estimates: DataFrame, exact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate against exact count per snapshot, with absolute and relative error."""
    joined = estimates.join(exact, [*keys, "as_of_seq"])
    abs_err = F.abs(F.col("estimate") - F.col("exact"))
    return joined.select(
        *keys,
        "as_of_seq",
        "estimate",
        "exact",
        abs_err.cast("long").alias("abs_error"),
        F.when(F.col("exact") != 0, abs_err / F.col("exact")).cast("double").alias("rel_error"),
    )


def dgim_history(rows: DataFrame, keys: Sequence[str], n: int = 1000, k: int = 900, every: int | None = 1000) -> DataFrame:
    """DGIM estimate of ones among the last ``k`` rows at every snapshot of each key.

    ``rows`` carries ``seq``, ``stream_rows`` and a boolean ``bit`` (see ``with_sequence``);
    snapshots fall every ``every`` rows and at the last row.
    """
    counted = with_ones_so_far(rows, keys)
    snaps = snapshots_of(counted, keys, every)
    return estimate(sketch_buckets(counted, snaps, keys, n), snaps, keys, k)
