"""Jobs over raw bit and item feed lines: parsing, exact counts, DGIM, trending items.

Lines are ``VALUE,TIMESTAMP`` text. Lines without a valid time are reported as rejects
and left out; the rest are ordered per channel (or as one merged stream) by
``(timestamp, line_no)``, copies taking adjacent positions. Only the bit text '1' is a
one, and every kept row advances the window. ``*_SQL`` constants restate each result in
plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.operators import dgim
from streamgraph.operators.sequence import late_flags, trailing_count, with_sequence
from streamgraph.operators.topk_history import (
    exact_top_k_history,
    snapshot_list,
    top_k_agreement,
    top_k_history,
)
from streamgraph.sources.lines import line_rejects, parse_bit_lines, parse_item_lines
from streamgraph.sources.tables import read_table

CHANNEL = ("channel",)
WHOLE_FEED = ()
ORDER = ("timestamp", "line_no")
WINDOW = 1000
QUERY = 900
EVERY = 1000
DECAY = 1e-6
THRESHOLD = 0.5
TOP_K = 5


def bit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All bit lines parsed: ``line_no, channel, item, timestamp, bit``."""
    return parse_bit_lines(read_table(spark, folder, "bit_lines"))


def item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All item lines parsed: ``line_no, item, timestamp``."""
    return parse_item_lines(read_table(spark, folder, "item_lines"))


def sequenced_bits(bits: DataFrame, keys=CHANNEL) -> DataFrame:
    """Timed bit rows with ``seq``, ``stream_rows`` and the running ``ones_so_far``."""
    timed = bits.filter(F.col("timestamp").isNotNull()).select(*keys, "line_no", "timestamp", "bit")
    return dgim.with_ones_so_far(with_sequence(timed, keys, ORDER), keys)


# Parsed feed lines in SQL: item before the first comma, strict UTC time after it.
PARSED_BITS_SQL = """
WITH raw AS (
  SELECT line_no, channel, value, split_part(value, ',', 1) AS item,
         CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS tt
  FROM bit_lines),
t AS (
  SELECT line_no, channel, item,
         CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
              THEN try_cast(tt AS TIMESTAMP) END AS timestamp,
         coalesce(item = '1', false) AS bit
  FROM raw)
"""

READ_BIT_LINES_SQL = PARSED_BITS_SQL + "SELECT line_no, channel, item, timestamp, bit FROM t"


def read_bit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw bit lines; unparsable times become null, never an error."""
    return bit_rows(spark, folder)


READ_ITEM_LINES_SQL = """
WITH raw AS (
  SELECT line_no, split_part(value, ',', 1) AS item,
         CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS tt
  FROM item_lines)
SELECT line_no, item,
       CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
            THEN try_cast(tt AS TIMESTAMP) END AS timestamp
FROM raw
"""


def read_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw item lines; items keep case, spaces and Unicode form."""
    return item_rows(spark, folder)


STREAM_LINE_REJECTS_SQL = """
SELECT feed, line_no, value FROM (
  SELECT 'bit_lines' AS feed, line_no, value FROM bit_lines
  UNION ALL SELECT 'item_lines' AS feed, line_no, value FROM item_lines)
WHERE NOT coalesce(strpos(value, ',') > 0
  AND regexp_full_match(substr(value, strpos(value, ',') + 1),
      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
  AND try_cast(substr(value, strpos(value, ',') + 1) AS TIMESTAMP) IS NOT NULL, false)
"""


def stream_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines of both feeds that carry no valid event time."""
    bits = line_rejects(read_table(spark, folder, "bit_lines"), "bit_lines")
    items = line_rejects(read_table(spark, folder, "item_lines"), "item_lines")
    return bits.unionByName(items)


BIT_FEED_QUALITY_SQL = PARSED_BITS_SQL + """
SELECT channel, count(*) AS lines, count(*) - count(timestamp) AS no_time,
  count(*) FILTER (WHERE timestamp IS NOT NULL AND item <> '0' AND item <> '1') AS non_binary,
  count(*) - count(DISTINCT line_no) AS copies,
  count(*) FILTER (WHERE timestamp IS NOT NULL AND item = '1') AS ones
FROM t GROUP BY channel
"""


def bit_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: lines, lines without valid time, non-binary bits, copies, ones."""
    bits = bit_rows(spark, folder)
    timed = F.col("timestamp").isNotNull()
    return bits.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~timed).alias("no_time"),
        F.count_if(timed & ~F.coalesce(F.col("item").isin("0", "1"), F.lit(False))).alias("non_binary"),
        (F.count(F.lit(1)) - F.countDistinct("line_no")).alias("copies"),
        F.count_if(timed & F.col("bit")).alias("ones"),
    )


SEQUENCED_BITS_SQL = PARSED_BITS_SQL + """
, s AS (
  SELECT channel, line_no, bit, row_number() OVER (PARTITION BY channel ORDER BY timestamp, line_no) AS seq,
         count(*) OVER (PARTITION BY channel) AS n
  FROM t WHERE timestamp IS NOT NULL)
"""

EXACT_ONES_SQL = SEQUENCED_BITS_SQL + """
SELECT channel, count(*) AS rows, count(*) FILTER (WHERE bit) AS ones_total,
  count(*) FILTER (WHERE bit AND seq > n - 1000) AS ones_last_1000,
  count(*) FILTER (WHERE bit AND seq > n - 900) AS ones_last_900
FROM s GROUP BY channel
"""


def _exact_totals(rows: DataFrame, keys) -> DataFrame:
    def late(w):
        return F.col("seq") > F.col("stream_rows") - w

    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bit").alias("ones_total"),
        F.count_if(F.col("bit") & late(WINDOW)).alias("ones_last_1000"),
        F.count_if(F.col("bit") & late(QUERY)).alias("ones_last_900"),
    )


def _timed_sequenced(bits: DataFrame, keys) -> DataFrame:
    timed = bits.filter(F.col("timestamp").isNotNull()).select(*keys, "line_no", "timestamp", "bit")
    return with_sequence(timed, keys, ORDER)


def exact_ones(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: rows, all ones, ones among the last 1000 and the last 900 rows."""
    return _exact_totals(_timed_sequenced(bit_rows(spark, folder), CHANNEL), CHANNEL)


WHOLE_FEED_EXACT_ONES_SQL = PARSED_BITS_SQL + """
, s AS (SELECT bit, row_number() OVER (ORDER BY timestamp, line_no) AS seq, count(*) OVER () AS n
        FROM t WHERE timestamp IS NOT NULL)
SELECT count(*) AS rows, count(*) FILTER (WHERE bit) AS ones_total,
  count(*) FILTER (WHERE bit AND seq > n - 1000) AS ones_last_1000,
  count(*) FILTER (WHERE bit AND seq > n - 900) AS ones_last_900
FROM s
"""


def whole_feed_exact_ones(spark: SparkSession, folder: str) -> DataFrame:
    """The same totals with all channels merged into one stream."""
    return _exact_totals(_timed_sequenced(bit_rows(spark, folder), WHOLE_FEED), WHOLE_FEED)


ROLLING_ONES_SQL = SEQUENCED_BITS_SQL + """
SELECT channel, seq, line_no, bit,
  count(*) FILTER (WHERE bit) OVER (PARTITION BY channel ORDER BY seq ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS ones
FROM s
"""


def rolling_ones(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ones in the trailing 1000 rows at every row of every channel."""
    rows = _timed_sequenced(bit_rows(spark, folder), CHANNEL)
    return trailing_count(rows, CHANNEL, "seq", "bit", WINDOW, "ones").select("channel", "seq", "line_no", "bit", "ones")


WHOLE_FEED_ROLLING_ONES_SQL = PARSED_BITS_SQL + """
, s AS (SELECT line_no, bit, row_number() OVER (ORDER BY timestamp, line_no) AS seq FROM t WHERE timestamp IS NOT NULL)
SELECT seq, line_no, bit,
  count(*) FILTER (WHERE bit) OVER (ORDER BY seq ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) AS ones
FROM s
"""


def whole_feed_rolling_ones(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ones in the trailing 1000 rows at every row of the merged stream."""
    rows = _timed_sequenced(bit_rows(spark, folder), WHOLE_FEED)
    return trailing_count(rows, WHOLE_FEED, "seq", "bit", WINDOW, "ones").select("seq", "line_no", "bit", "ones")


DGIM_LAYOUT_SQL = """
, c AS (SELECT *, sum(CASE WHEN bit THEN 1 ELSE 0 END) OVER (PARTITION BY {part} ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cum FROM s),
snap AS (SELECT {keys} seq AS as_of_seq, cum AS m FROM c WHERE {at}),
lv AS (SELECT snap.*, r.j FROM snap, range(0, 62) r(j) WHERE (CAST(2 AS BIGINT) << r.j) <= m + 1),
bk AS (SELECT lv.*, ((m + 1) >> j) AS q, r2.s2 FROM lv, range(0, 2) r2(s2) WHERE r2.s2 = 0 OR ((m + 1) >> j) % 2 = 1),
e AS (SELECT {keys} as_of_seq, CAST(1 AS BIGINT) << j AS bucket_size, (q - 1 - s2) << j AS ordinal FROM bk),
b AS (SELECT {ekeys} e.as_of_seq, e.bucket_size, e.as_of_seq - c.seq AS age
      FROM e JOIN c ON {join} c.bit AND c.cum = e.ordinal WHERE e.as_of_seq - c.seq < 1000)
"""

DGIM_BUCKETS_SQL = SEQUENCED_BITS_SQL + DGIM_LAYOUT_SQL.format(
    part="channel", keys="channel,", at="seq = n", ekeys="e.channel,", join="c.channel = e.channel AND"
) + "SELECT channel, age, bucket_size FROM b"


def dgim_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The DGIM sketch (window 1000 rows) of each channel at its last row: ``channel, age, bucket_size``."""
    rows = sequenced_bits(bit_rows(spark, folder))
    rows = dgim.last_rows(rows, WINDOW)
    snaps = dgim.snapshots_of(rows, CHANNEL, None)
    return dgim.sketch_buckets(rows, snaps, CHANNEL, WINDOW).select("channel", "age", "bucket_size")


_ESTIMATE_SQL = """
, per AS (SELECT {keys} as_of_seq, sum(bucket_size) - floor(arg_max(bucket_size, age) / 2) AS est
          FROM b WHERE age < 900 GROUP BY {keys} as_of_seq)
"""

DGIM_ESTIMATE_SQL = SEQUENCED_BITS_SQL + DGIM_LAYOUT_SQL.format(
    part="channel", keys="channel,", at="seq = n", ekeys="e.channel,", join="c.channel = e.channel AND"
) + _ESTIMATE_SQL.format(keys="channel,") + """
SELECT snap.channel, snap.as_of_seq AS rows, CAST(coalesce(per.est, 0) AS BIGINT) AS estimate
FROM snap LEFT JOIN per USING (channel, as_of_seq)
"""


def dgim_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: rows and the DGIM estimate of ones among its last 900 rows."""
    rows = sequenced_bits(bit_rows(spark, folder))
    return _estimate_at_end(rows, CHANNEL)


def _estimate_at_end(rows: DataFrame, keys) -> DataFrame:
    rows = dgim.last_rows(rows, WINDOW)
    snaps = dgim.snapshots_of(rows, keys, None)
    est = dgim.estimate(dgim.sketch_buckets(rows, snaps, keys, WINDOW), snaps, keys, QUERY)
    return est.select(*keys, F.col("as_of_seq").alias("rows"), "estimate")


DGIM_HISTORY_SQL = SEQUENCED_BITS_SQL + DGIM_LAYOUT_SQL.format(
    part="channel", keys="channel,", at="seq % 1000 = 0 OR seq = n", ekeys="e.channel,", join="c.channel = e.channel AND"
) + _ESTIMATE_SQL.format(keys="channel,") + """
SELECT snap.channel, snap.as_of_seq, CAST(coalesce(per.est, 0) AS BIGINT) AS estimate
FROM snap LEFT JOIN per USING (channel, as_of_seq)
"""


def _history(rows: DataFrame, keys) -> DataFrame:
    snaps = dgim.snapshots_of(rows, keys, EVERY)
    return dgim.estimate(dgim.sketch_buckets(rows, snaps, keys, WINDOW), snaps, keys, QUERY), snaps


def dgim_history(spark: SparkSession, folder: str) -> DataFrame:
    """DGIM estimate of ones among the last 900 rows at every 1000th and the last row of each channel."""
    est, _ = _history(sequenced_bits(bit_rows(spark, folder)), CHANNEL)
    return est.select("channel", "as_of_seq", "estimate")


WHOLE_FEED_BITS_SQL = PARSED_BITS_SQL + """
, s AS (SELECT line_no, bit, row_number() OVER (ORDER BY timestamp, line_no) AS seq, count(*) OVER () AS n
        FROM t WHERE timestamp IS NOT NULL)
"""

WHOLE_FEED_DGIM_HISTORY_SQL = WHOLE_FEED_BITS_SQL + DGIM_LAYOUT_SQL.format(
    part="1", keys="", at="seq % 1000 = 0 OR seq = n", ekeys="", join=""
) + _ESTIMATE_SQL.format(keys="") + """
SELECT snap.as_of_seq, CAST(coalesce(per.est, 0) AS BIGINT) AS estimate
FROM snap LEFT JOIN per USING (as_of_seq)
"""


def whole_feed_dgim_history(spark: SparkSession, folder: str) -> DataFrame:
    """DGIM estimate at every 1000th and the last row of the merged bit stream."""
    est, _ = _history(sequenced_bits(bit_rows(spark, folder), WHOLE_FEED), WHOLE_FEED)
    return est.select("as_of_seq", "estimate")


def _count_error(rows: DataFrame, keys) -> DataFrame:
    est, snaps = _history(rows, keys)
    exact = dgim.exact_in_window(rows, snaps, keys, QUERY, EVERY)
    return dgim.count_error(est, exact, keys)


COUNT_ERROR_SQL = DGIM_HISTORY_SQL.replace(
    "SELECT snap.channel, snap.as_of_seq, CAST(coalesce(per.est, 0) AS BIGINT) AS estimate\nFROM snap LEFT JOIN per USING (channel, as_of_seq)",
    """, h AS (SELECT snap.channel, snap.as_of_seq, CAST(coalesce(per.est, 0) AS BIGINT) AS estimate
           FROM snap LEFT JOIN per USING (channel, as_of_seq)),
x AS (SELECT h.channel, h.as_of_seq, h.estimate,
        (SELECT count(*) FROM s WHERE s.channel = h.channel AND s.bit AND s.seq > h.as_of_seq - 900
           AND s.seq <= h.as_of_seq) AS exact FROM h)
SELECT channel, as_of_seq, estimate, exact, abs(estimate - exact) AS abs_error,
       CASE WHEN exact <> 0 THEN abs(estimate - exact) / exact END AS rel_error FROM x""",
)


def dgim_count_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel snapshot: DGIM estimate, exact count of the last 900 rows, abs and rel error."""
    return _count_error(sequenced_bits(bit_rows(spark, folder)), CHANNEL)


WHOLE_FEED_COUNT_ERROR_SQL = WHOLE_FEED_DGIM_HISTORY_SQL.replace(
    "SELECT snap.as_of_seq, CAST(coalesce(per.est, 0) AS BIGINT) AS estimate\nFROM snap LEFT JOIN per USING (as_of_seq)",
    """, h AS (SELECT snap.as_of_seq, CAST(coalesce(per.est, 0) AS BIGINT) AS estimate
           FROM snap LEFT JOIN per USING (as_of_seq)),
x AS (SELECT h.as_of_seq, h.estimate,
        (SELECT count(*) FROM s WHERE s.bit AND s.seq > h.as_of_seq - 900 AND s.seq <= h.as_of_seq) AS exact FROM h)
SELECT as_of_seq, estimate, exact, abs(estimate - exact) AS abs_error,
       CASE WHEN exact <> 0 THEN abs(estimate - exact) / exact END AS rel_error FROM x""",
)


def whole_feed_count_error(spark: SparkSession, folder: str) -> DataFrame:
    """The same comparison for the merged bit stream."""
    return _count_error(sequenced_bits(bit_rows(spark, folder), WHOLE_FEED), WHOLE_FEED)


def dgim_estimate_late_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel DGIM estimate when lines behind the one-hour watermark (by arrival) are dropped."""
    bits = bit_rows(spark, folder).filter(F.col("timestamp").isNotNull())
    kept = late_flags(bits, "line_no", "timestamp", "1 hour").filter(~F.col("late"))
    return _estimate_at_end(sequenced_bits(kept), CHANNEL)


ITEM_SEQUENCED_SQL = """
WITH raw AS (
  SELECT line_no, split_part(value, ',', 1) AS item,
         CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS tt
  FROM item_lines),
t AS (SELECT line_no, item,
       CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
            THEN try_cast(tt AS TIMESTAMP) END AS timestamp FROM raw),
s AS (SELECT item, row_number() OVER (ORDER BY timestamp, line_no) AS seq, count(*) OVER () AS n
      FROM t WHERE timestamp IS NOT NULL),
snaps AS (SELECT DISTINCT least(CAST(ceil(seq / 1000.0) AS BIGINT) * 1000, n) AS as_of_seq FROM s),
w AS (SELECT p.as_of_seq, s.item, sum(pow(1 - 1e-6, p.as_of_seq - s.seq)) AS weight, count(*) AS cnt
      FROM snaps p JOIN s ON s.seq <= p.as_of_seq WHERE s.item IS NOT NULL GROUP BY p.as_of_seq, s.item),
d AS (SELECT * FROM (SELECT as_of_seq, item, weight,
        row_number() OVER (PARTITION BY as_of_seq ORDER BY weight DESC, item) AS rank
        FROM w WHERE weight >= 0.5) WHERE rank <= 5),
e AS (SELECT * FROM (SELECT as_of_seq, item, cnt,
        row_number() OVER (PARTITION BY as_of_seq ORDER BY cnt DESC, item) AS rank FROM w) WHERE rank <= 5)
"""

ITEM_FEED_DECAYED_TOP5_HISTORY_SQL = ITEM_SEQUENCED_SQL + (
    "SELECT as_of_seq, CAST(rank AS INTEGER) AS rank, item, weight FROM d"
)
ITEM_FEED_EXACT_TOP5_HISTORY_SQL = ITEM_SEQUENCED_SQL + (
    "SELECT as_of_seq, CAST(rank AS INTEGER) AS rank, item, cnt AS count FROM e"
)
ITEM_FEED_TOP5_AGREEMENT_SQL = ITEM_SEQUENCED_SQL + """
SELECT p.as_of_seq,
  (SELECT count(*) FROM d JOIN e USING (as_of_seq, item) WHERE d.as_of_seq = p.as_of_seq) AS shared,
  (SELECT count(*) FROM d JOIN e USING (as_of_seq, item) WHERE d.as_of_seq = p.as_of_seq AND d.rank = e.rank) AS same_rank
FROM snaps p
"""


def sequenced_items(items: DataFrame) -> DataFrame:
    timed = items.filter(F.col("timestamp").isNotNull()).select("line_no", "timestamp", "item")
    return with_sequence(timed, WHOLE_FEED, ORDER)


def item_feed_decayed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Top five items of the item feed by decayed weight at every 1000th and the last row."""
    return top_k_history(sequenced_items(item_rows(spark, folder)), WHOLE_FEED, "item", DECAY, TOP_K, EVERY, THRESHOLD)


def item_feed_exact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Top five items by cumulative count at the same snapshots."""
    return exact_top_k_history(sequenced_items(item_rows(spark, folder)), WHOLE_FEED, "item", TOP_K, EVERY)


def item_feed_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: overlap and rank agreement of the decayed and exact top fives."""
    rows = sequenced_items(item_rows(spark, folder))
    decayed = top_k_history(rows, WHOLE_FEED, "item", DECAY, TOP_K, EVERY, THRESHOLD)
    exact = exact_top_k_history(rows, WHOLE_FEED, "item", TOP_K, EVERY)
    agreement = top_k_agreement(decayed, exact, snapshot_list(rows, WHOLE_FEED, EVERY), WHOLE_FEED, "item")
    return agreement.select("as_of_seq", "shared", "same_rank")


DGIM_CONDITIONAL_ESTIMATE_SQL = SEQUENCED_BITS_SQL + DGIM_LAYOUT_SQL.format(
    part="channel", keys="channel,", at="seq = n", ekeys="e.channel,", join="c.channel = e.channel AND"
) + """
, per AS (SELECT channel, as_of_seq, sum(bucket_size) - CASE WHEN max(age) + arg_max(bucket_size, age) > 900
            THEN floor(arg_max(bucket_size, age) / 2) ELSE 0 END AS est
          FROM b WHERE age < 900 GROUP BY channel, as_of_seq)
SELECT snap.channel, snap.as_of_seq AS rows, CAST(coalesce(per.est, 0) AS BIGINT) AS estimate
FROM snap LEFT JOIN per USING (channel, as_of_seq)
"""


def dgim_estimate_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel DGIM estimate that subtracts half the oldest bucket only when it may
    reach past the last 900 rows (its age plus its size exceeds the window)."""
    rows = sequenced_bits(bit_rows(spark, folder))
    rows = dgim.last_rows(rows, WINDOW)
    snaps = dgim.snapshots_of(rows, CHANNEL, None)
    est = dgim.estimate(dgim.sketch_buckets(rows, snaps, CHANNEL, WINDOW), snaps, CHANNEL, QUERY, correction="conditional")
    return est.select("channel", F.col("as_of_seq").alias("rows"), "estimate")
