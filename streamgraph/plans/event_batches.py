"""Jobs that take the event log in batches of one UTC day, and the cleaning of its codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.functions.text import normalize_code, utc_day
from streamgraph.operators.decay import aged_weight, batch_weights
from streamgraph.plans.events import KEYS, sequenced_events
from streamgraph.session import fresh_folder, partitions_for
from streamgraph.sources.tables import read_table, write_split

DAILY_DECAY = 0.001
THRESHOLD = 0.5


DAILY_REPLAY_SQL = """
WITH RECURSIVE s AS (
  SELECT stream_id, event, CAST(timestamp AS DATE) AS day, row_number() OVER w AS seq, count(*) OVER (PARTITION BY stream_id) AS n
  FROM event_log WHERE timestamp IS NOT NULL WINDOW w AS (PARTITION BY stream_id ORDER BY timestamp, event_seq)),
b AS (SELECT stream_id, day, max(seq) AS last, count(*) AS size, row_number() OVER (PARTITION BY stream_id ORDER BY day) AS step
      FROM s GROUP BY stream_id, day),
f AS (SELECT stream_id, event, step, sum(pow(0.999, last - seq)) AS fresh FROM s JOIN b USING (stream_id, day)
      WHERE event IS NOT NULL GROUP BY stream_id, event, step),
i AS (SELECT DISTINCT stream_id, event FROM f),
r AS (
  SELECT stream_id, event, CAST(0 AS BIGINT) AS step, CAST(0 AS DOUBLE) AS weight FROM i
  UNION ALL
  SELECT r.stream_id, r.event, b.step,
         CASE WHEN r.weight * pow(0.999, b.size) + coalesce(f.fresh, 0) >= 0.5
              THEN r.weight * pow(0.999, b.size) + coalesce(f.fresh, 0) ELSE 0 END
  FROM r JOIN b ON b.stream_id = r.stream_id AND b.step = r.step + 1
  LEFT JOIN f ON f.stream_id = r.stream_id AND f.event = r.event AND f.step = b.step),
w AS (SELECT stream_id, event, sum(pow(0.999, n - seq)) AS full_weight FROM s WHERE event IS NOT NULL GROUP BY stream_id, event)
SELECT w.stream_id, w.event, round(full_weight, 6) AS full_weight, round(r.weight, 6) AS replay_weight,
       round(full_weight - r.weight, 6) AS shortfall
FROM w JOIN r USING (stream_id, event) JOIN (SELECT stream_id, max(step) AS step FROM b GROUP BY stream_id) USING (stream_id, step)
WHERE full_weight >= 0.5
"""


def daily_replay(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """How far dropping faded events every day leaves stored weights below those of one pass.

    The weights stored after each day are written to ``table``, or a new scratch folder; the
    result compares the last of them with the weights over all rows.
    """
    rows = sequenced_events(read_table(spark, folder, "event_log")).withColumn("day", utc_day("timestamp"))
    table = table or fresh_folder(spark, "daily-weights")
    stored = write_split(batch_weights(rows, KEYS, "event", "day", DAILY_DECAY, THRESHOLD), table, "day")
    last = stored.groupBy("stream_id", "event").agg(F.max_by(F.struct("batch_end", "weight"), "day").alias("last"))
    full = rows.filter("event is not null").groupBy("stream_id", "event")
    full = full.agg(F.sum(F.pow(F.lit(1 - DAILY_DECAY), F.col("age"))).alias("full"), F.max("stream_rows").alias("rows"))
    replayed = aged_weight(F.col("last.weight"), F.col("rows") - F.col("last.batch_end"), DAILY_DECAY, THRESHOLD)
    both = full.filter(F.col("full") >= THRESHOLD).join(last, ["stream_id", "event"]).withColumn("replayed", replayed)
    return both.select(
        "stream_id",
        "event",
        F.round("full", 6).alias("full_weight"),
        F.round("replayed", 6).alias("replay_weight"),
        F.round(F.col("full") - F.col("replayed"), 6).alias("shortfall"),
    )


# Deliveries whose code is usable as received; the spelling of others has no equal in SQL.
PLAIN_EVENTS_SQL = r"""
WITH once AS (SELECT event_seq, any_value(stream_id) AS stream_id, any_value(timestamp) AS timestamp, any_value(event) AS event
              FROM event_log GROUP BY event_seq)
SELECT event_seq, stream_id, timestamp, event FROM once WHERE timestamp IS NOT NULL AND regexp_full_match(event, '[A-Z]{1,3}')
"""


def clean_event_log(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """The event log with each delivery once and one spelling per event code.

    A delivery is clean if it has a time and its code is one to three letters A-Z once case,
    padding and full-width letters are evened out. Both kinds are written in one pass below
    ``tables``, or a new scratch folder: ``clean=true``, and ``clean=false`` as the quarantine.
    ``received`` keeps the code as it came.
    """
    log = read_table(spark, folder, "event_log")
    once = log.repartition(partitions_for(log), "event_seq").dropDuplicates(["event_seq"]).withColumnRenamed("event", "received")
    coded = once.withColumn("event", normalize_code("received"))
    usable = F.col("timestamp").isNotNull() & F.coalesce(F.col("event").rlike(r"\A[A-Z]{1,3}\z"), F.lit(False))
    written = write_split(coded.withColumn("clean", usable), tables or fresh_folder(spark, "clean-events"), "clean")
    return written.filter("clean").select("event_seq", "stream_id", "timestamp", "event")
