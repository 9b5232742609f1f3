"""Jobs over the keyed event log: sequencing, decayed weights, top-k reports, lateness.

Every job reads ``event_log`` from a folder of Parquet tables. Rows without an event
time are left out of the sequence; rows with a null event take a position but weigh
nothing. Feeds (``stream_id``) are independent streams and never age each other.
Each ``*_SQL`` constant states the same result in plain SQL over the raw table, as a
restatement the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.operators.decay import (
    decayed_counts,
    item_counts,
    merge_decayed_counts,
    rank_within,
    top_items,
)
from streamgraph.operators.sequence import late_flags, with_age, with_previous, with_sequence
from streamgraph.operators.topk_history import (
    ever_top_items,
    exact_top_k_history,
    rank_trajectories,
    snapshot_list,
    top_k_agreement,
    top_k_history,
)
from streamgraph.session import fresh_folder, partitions_for
from streamgraph.streaming.state import BatchTables
from streamgraph.sources.tables import read_table

KEYS = ("stream_id",)
ORDER = ("timestamp", "event_seq")
DECAY = 1e-6
THRESHOLD = 0.5
TOP_K = 5
EVERY = 1000
WATERMARK_DELAY = "1 hour"


def sequenced_events(events: DataFrame) -> DataFrame:
    """Timed event-log rows with ``seq``, ``stream_rows`` and ``age`` per feed."""
    timed = events.filter(F.col("timestamp").isNotNull()).select("stream_id", "event_seq", "timestamp", "event")
    return with_age(with_sequence(timed, KEYS, ORDER, num_partitions=partitions_for(timed)))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log")


SEQUENCED_SQL = """
WITH s AS (
  SELECT stream_id, event_seq, timestamp, event,
         row_number() OVER (PARTITION BY stream_id ORDER BY timestamp, event_seq) AS seq,
         count(*) OVER (PARTITION BY stream_id) AS n
  FROM event_log WHERE timestamp IS NOT NULL)
"""

EVENT_SEQUENCE_SQL = SEQUENCED_SQL + "SELECT stream_id, seq, event_seq, timestamp, n - seq AS age FROM s"


def event_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Position and age of every timed row of each feed, the clock of the window jobs."""
    return sequenced_events(_events(spark, folder)).select("stream_id", "seq", "event_seq", "timestamp", "age")


DECAYED_COUNTS_SQL = SEQUENCED_SQL + """
SELECT stream_id, event, sum(pow(1 - 1e-6, n - seq)) AS weight
FROM s WHERE event IS NOT NULL GROUP BY stream_id, event HAVING sum(pow(1 - 1e-6, n - seq)) >= 0.5
"""


def decayed_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Decayed weight of every event of every feed at the feed's last row, pruned at 0.5."""
    return decayed_counts(sequenced_events(_events(spark, folder)), KEYS, "event", DECAY, THRESHOLD)


TOP_ITEMS_SQL = SEQUENCED_SQL + """
, w AS (SELECT stream_id, event, sum(pow(1 - 1e-6, n - seq)) AS weight
        FROM s WHERE event IS NOT NULL GROUP BY stream_id, event)
SELECT stream_id, CAST(rank AS INTEGER) AS rank, event, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY weight DESC, event) AS rank
  FROM w WHERE weight >= 0.5) WHERE rank <= 5
"""


def hottest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Which five events are hottest now in each feed, by decayed weight."""
    weights = decayed_counts(sequenced_events(_events(spark, folder)), KEYS, "event", DECAY, THRESHOLD)
    return top_items(weights, KEYS, "event", "weight", TOP_K)


ITEM_COUNTS_SQL = """
SELECT stream_id, event, count(*) AS count FROM event_log
WHERE timestamp IS NOT NULL AND event IS NOT NULL GROUP BY stream_id, event
"""


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count of every event of every feed (timed rows, copies counted)."""
    timed = _events(spark, folder).filter(F.col("timestamp").isNotNull())
    return item_counts(timed, KEYS, "event")


MERGE_CUT = "2026-03-05 00:00:00"

DECAYED_COUNTS_MERGE_SQL = """
WITH old AS (
  SELECT stream_id, event, row_number() OVER (PARTITION BY stream_id ORDER BY timestamp, event_seq) AS seq,
         count(*) OVER (PARTITION BY stream_id) AS n
  FROM event_log WHERE timestamp IS NOT NULL AND timestamp < TIMESTAMPTZ '2026-03-05 00:00:00+00'),
state AS (
  SELECT stream_id, event, sum(pow(1 - 1e-6, n - seq)) AS weight FROM old WHERE event IS NOT NULL
  GROUP BY stream_id, event HAVING sum(pow(1 - 1e-6, n - seq)) >= 0.5),
new AS (
  SELECT stream_id, event, row_number() OVER (PARTITION BY stream_id ORDER BY timestamp, event_seq) AS seq,
         count(*) OVER (PARTITION BY stream_id) AS n
  FROM event_log WHERE timestamp IS NOT NULL AND timestamp >= TIMESTAMPTZ '2026-03-05 00:00:00+00'),
sizes AS (SELECT stream_id, max(n) AS b FROM new GROUP BY stream_id),
fresh AS (SELECT stream_id, event, sum(pow(1 - 1e-6, n - seq)) AS w FROM new WHERE event IS NOT NULL
          GROUP BY stream_id, event),
aged AS (SELECT s.stream_id, s.event, s.weight * pow(1 - 1e-6, coalesce(z.b, 0)) AS w
         FROM state s LEFT JOIN sizes z USING (stream_id))
SELECT stream_id, event, coalesce(a.w, 0) + coalesce(f.w, 0) AS weight
FROM aged a FULL JOIN fresh f USING (stream_id, event)
WHERE coalesce(a.w, 0) + coalesce(f.w, 0) >= 0.5
"""


class DecayedStateTable(BatchTables):
    """Decayed weights stored as one Parquet table per batch id.

    ``merge(batch_id, rows)`` reads the newest state before ``batch_id``, folds the batch
    in and overwrites only the table of ``batch_id``: replaying a batch id gives the same
    state, so a retried or restarted job never counts a batch twice.
    """

    def __init__(self, spark: SparkSession, root: str, keys=KEYS, item: str = "event"):
        super().__init__(spark, root)
        self.keys, self.item = tuple(keys), item

    def merge(self, batch_id: int, sequenced_batch: DataFrame, c: float = DECAY, threshold: float = THRESHOLD) -> DataFrame:
        state = self.read_before(batch_id)
        if state is None:
            merged = decayed_counts(sequenced_batch, self.keys, self.item, c, threshold)
        else:
            merged = merge_decayed_counts(state, sequenced_batch, self.keys, self.item, c, threshold)
        return self.write(batch_id, merged)


def decayed_counts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store the weights of rows before the cut as batch 0, then upsert the rest as batch 1.

    The state is written as a table before the merge; the merge replaces keys, adds new
    ones and deletes those that faded below the threshold; it is replayed once to show
    that a repeated batch id leaves the state unchanged.
    """
    events = _events(spark, folder).filter(F.col("timestamp").isNotNull())
    cut = F.to_timestamp(F.lit(MERGE_CUT + "Z"))
    store = DecayedStateTable(spark, fresh_folder(spark, "decayed-state"))
    store.write(0, decayed_counts(sequenced_events(events.filter(F.col("timestamp") < cut)), KEYS, "event", DECAY, THRESHOLD))
    batch = sequenced_events(events.filter(F.col("timestamp") >= cut))
    store.merge(1, batch)
    return store.merge(1, batch).select("stream_id", "event", "weight")


HISTORY_SQL = SEQUENCED_SQL + """
, snaps AS (SELECT DISTINCT stream_id, least(CAST(ceil(seq / 1000.0) AS BIGINT) * 1000, n) AS as_of_seq FROM s)
"""

DECAYED_TOP_K_HISTORY_SQL = HISTORY_SQL + """
, w AS (SELECT p.stream_id, p.as_of_seq, s.event, sum(pow(1 - 1e-6, p.as_of_seq - s.seq)) AS weight
        FROM snaps p JOIN s ON s.stream_id = p.stream_id AND s.seq <= p.as_of_seq
        WHERE s.event IS NOT NULL GROUP BY p.stream_id, p.as_of_seq, s.event)
SELECT stream_id, as_of_seq, CAST(rank AS INTEGER) AS rank, event, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY stream_id, as_of_seq ORDER BY weight DESC, event) AS rank
  FROM w WHERE weight >= 0.5) WHERE rank <= 5
"""

EXACT_TOP_K_HISTORY_SQL = HISTORY_SQL + """
, w AS (SELECT p.stream_id, p.as_of_seq, s.event, count(*) AS count
        FROM snaps p JOIN s ON s.stream_id = p.stream_id AND s.seq <= p.as_of_seq
        WHERE s.event IS NOT NULL GROUP BY p.stream_id, p.as_of_seq, s.event)
SELECT stream_id, as_of_seq, CAST(rank AS INTEGER) AS rank, event, count FROM (
  SELECT *, row_number() OVER (PARTITION BY stream_id, as_of_seq ORDER BY count DESC, event) AS rank
  FROM w) WHERE rank <= 5
"""


def _decayed_history(rows: DataFrame) -> DataFrame:
    return top_k_history(rows, KEYS, "event", DECAY, TOP_K, EVERY, THRESHOLD)


def decayed_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Top five events by decayed weight at every 1000th row and the last row of each feed."""
    return _decayed_history(sequenced_events(_events(spark, folder)))


def exact_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Top five events by cumulative count at the same snapshots."""
    return exact_top_k_history(sequenced_events(_events(spark, folder)), KEYS, "event", TOP_K, EVERY)


RANK_TRAJECTORIES_SQL = HISTORY_SQL + """
, w AS (SELECT p.stream_id, p.as_of_seq, s.event, sum(pow(1 - 1e-6, p.as_of_seq - s.seq)) AS weight
        FROM snaps p JOIN s ON s.stream_id = p.stream_id AND s.seq <= p.as_of_seq
        WHERE s.event IS NOT NULL GROUP BY p.stream_id, p.as_of_seq, s.event),
h AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY stream_id, as_of_seq ORDER BY weight DESC, event) AS rank
  FROM w WHERE weight >= 0.5) WHERE rank <= 5),
t AS (SELECT DISTINCT stream_id, event FROM h)
SELECT t.stream_id, t.event, p.as_of_seq, CAST(h.rank AS INTEGER) AS rank
FROM t JOIN snaps p USING (stream_id)
LEFT JOIN h ON h.stream_id = t.stream_id AND h.event = t.event AND h.as_of_seq = p.as_of_seq
"""


def event_rank_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's decayed top-five rank across all snapshots of its feed (null outside)."""
    rows = sequenced_events(_events(spark, folder))
    history = _decayed_history(rows)
    return rank_trajectories(history, snapshot_list(rows, KEYS, EVERY), KEYS, "event")


EVER_TOP_ITEMS_SQL = HISTORY_SQL + """
, w AS (SELECT p.stream_id, p.as_of_seq, s.event, sum(pow(1 - 1e-6, p.as_of_seq - s.seq)) AS weight
        FROM snaps p JOIN s ON s.stream_id = p.stream_id AND s.seq <= p.as_of_seq
        WHERE s.event IS NOT NULL GROUP BY p.stream_id, p.as_of_seq, s.event)
SELECT stream_id, event, min(as_of_seq) AS first_as_of_seq, count(*) AS snapshots,
       CAST(min(rank) AS INTEGER) AS best_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY stream_id, as_of_seq ORDER BY weight DESC, event) AS rank
  FROM w WHERE weight >= 0.5) WHERE rank <= 5 GROUP BY stream_id, event
"""


def events_ever_on_top(spark: SparkSession, folder: str) -> DataFrame:
    """Events that reached a feed's decayed top five: first snapshot, how often, best rank."""
    return ever_top_items(_decayed_history(sequenced_events(_events(spark, folder))), KEYS, "event")


TOP_K_AGREEMENT_SQL = HISTORY_SQL + """
, wd AS (SELECT p.stream_id, p.as_of_seq, s.event, sum(pow(1 - 1e-6, p.as_of_seq - s.seq)) AS weight, count(*) AS cnt
        FROM snaps p JOIN s ON s.stream_id = p.stream_id AND s.seq <= p.as_of_seq
        WHERE s.event IS NOT NULL GROUP BY p.stream_id, p.as_of_seq, s.event),
d AS (SELECT * FROM (SELECT stream_id, as_of_seq, event,
        row_number() OVER (PARTITION BY stream_id, as_of_seq ORDER BY weight DESC, event) AS rank
        FROM wd WHERE weight >= 0.5) WHERE rank <= 5),
e AS (SELECT * FROM (SELECT stream_id, as_of_seq, event,
        row_number() OVER (PARTITION BY stream_id, as_of_seq ORDER BY cnt DESC, event) AS rank
        FROM wd) WHERE rank <= 5)
SELECT p.stream_id, p.as_of_seq,
  (SELECT count(*) FROM d JOIN e USING (stream_id, as_of_seq, event)
    WHERE d.stream_id = p.stream_id AND d.as_of_seq = p.as_of_seq) AS shared,
  (SELECT count(*) FROM d JOIN e USING (stream_id, as_of_seq, event)
    WHERE d.stream_id = p.stream_id AND d.as_of_seq = p.as_of_seq AND d.rank = e.rank) AS same_rank,
  (SELECT count(*) FROM d WHERE d.stream_id = p.stream_id AND d.as_of_seq = p.as_of_seq) AS decayed_size,
  (SELECT count(*) FROM e WHERE e.stream_id = p.stream_id AND e.as_of_seq = p.as_of_seq) AS exact_size
FROM snaps p
"""


def event_top_k_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed snapshot: overlap and rank agreement of the decayed and exact top fives."""
    rows = sequenced_events(_events(spark, folder))
    decayed = _decayed_history(rows)
    exact = exact_top_k_history(rows, KEYS, "event", TOP_K, EVERY)
    return top_k_agreement(decayed, exact, snapshot_list(rows, KEYS, EVERY), KEYS, "event")


INTERARRIVAL_GAPS_SQL = SEQUENCED_SQL + """
SELECT stream_id, seq, event_seq,
  (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY stream_id ORDER BY seq))) / 1e6 AS gap_seconds
FROM s
"""


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between successive events of each feed in event-time order (null first)."""
    rows = sequenced_events(_events(spark, folder))
    paired = with_previous(rows, KEYS, "seq", ["timestamp"])
    gap = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1_000_000.0)
    return paired.select("stream_id", "seq", "event_seq", gap.alias("gap_seconds"))


LATE_ROWS_SQL = """
WITH m AS (
  SELECT e.event_seq, e.stream_id, e.timestamp,
         (SELECT max(x.timestamp) FROM event_log x WHERE x.event_seq < e.event_seq) AS mark
  FROM (SELECT DISTINCT event_seq, stream_id, timestamp FROM event_log WHERE timestamp IS NOT NULL) e)
SELECT event_seq, stream_id, timestamp, (epoch_us(mark) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM m WHERE timestamp < mark - INTERVAL 1 HOUR
"""


def _flagged(events: DataFrame) -> DataFrame:
    return late_flags(events, "event_seq", "timestamp", WATERMARK_DELAY)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a one-hour event-time watermark would drop, with how far behind the mark they are."""
    events = _events(spark, folder)
    flagged = _flagged(events).filter("late").repartition(partitions_for(events), "event_seq")
    lateness = (F.unix_micros("max_before") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return flagged.select("event_seq", "stream_id", "timestamp", lateness.alias("lateness_seconds")).dropDuplicates(
        ["event_seq"]
    )


DECAYED_COUNTS_LATE_DROPPED_SQL = """
WITH flagged AS (
  SELECT e.*, (SELECT max(x.timestamp) FROM event_log x WHERE x.event_seq < e.event_seq) AS mark
  FROM event_log e WHERE e.timestamp IS NOT NULL),
s AS (
  SELECT stream_id, event, row_number() OVER (PARTITION BY stream_id ORDER BY timestamp, event_seq) AS seq,
         count(*) OVER (PARTITION BY stream_id) AS n
  FROM flagged WHERE mark IS NULL OR timestamp >= mark - INTERVAL 1 HOUR)
SELECT stream_id, event, sum(pow(1 - 1e-6, n - seq)) AS weight
FROM s WHERE event IS NOT NULL GROUP BY stream_id, event HAVING sum(pow(1 - 1e-6, n - seq)) >= 0.5
"""


def decayed_counts_without_late(spark: SparkSession, folder: str) -> DataFrame:
    """Decayed weights per feed when rows behind the one-hour watermark are dropped."""
    kept = _flagged(_events(spark, folder)).filter(~F.col("late") & F.col("timestamp").isNotNull())
    rows = with_age(with_sequence(kept.select("stream_id", "event_seq", "timestamp", "event"), KEYS, ORDER))
    return decayed_counts(rows, KEYS, "event", DECAY, THRESHOLD)


EVENT_LOG_QUALITY_SQL = """
WITH flagged AS (
  SELECT e.*, CASE WHEN e.timestamp IS NOT NULL AND e.timestamp <
      (SELECT max(x.timestamp) FROM event_log x WHERE x.event_seq < e.event_seq) - INTERVAL 1 HOUR
    THEN 1 ELSE 0 END AS late
  FROM event_log e)
SELECT stream_id, count(*) AS rows, count(*) - count(timestamp) AS null_timestamp,
  count(*) - count(event) AS null_event, count(*) - count(DISTINCT event_seq) AS copies,
  CAST(sum(late) AS BIGINT) AS late, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM flagged GROUP BY stream_id
"""


def event_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, missing times and events, redelivered copies, watermark-late rows, time span."""
    flagged = _flagged(_events(spark, folder))
    return flagged.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("event").isNull()).alias("null_event"),
        (F.count(F.lit(1)) - F.countDistinct("event_seq")).alias("copies"),
        F.count_if("late").alias("late"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def ranked_weights(weights: DataFrame) -> DataFrame:
    """All surviving weights of each feed with their rank (1 heaviest, ties by event)."""
    return rank_within(weights, KEYS, "event", "weight").select("stream_id", "event", "weight", "rank")
