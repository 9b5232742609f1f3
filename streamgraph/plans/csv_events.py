"""Jobs over CSV event files replayed as one stream.

Files are given as numbered lines (``log_lines``). Headers locate the ``timestamp`` and
``event`` columns by name; lines that do not yield a valid event and time are
quarantined. Accepted rows of all files form one stream ordered by
``(timestamp, file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.operators.decay import item_counts
from streamgraph.operators.sequence import with_previous, with_sequence
from streamgraph.operators.topk_history import (
    exact_top_k_history,
    snapshot_list,
    top_k_agreement,
    top_k_history,
)
from streamgraph.session import fresh_folder, partitions_for
from streamgraph.sources.event_csv import classified_lines, event_csv_rejects, read_event_csv
from streamgraph.sources.tables import read_table, write_split

ORDER = ("timestamp", "file_name", "line_no")
DECAY = 1e-6
THRESHOLD = 0.5
TOP_K = 5
EVERY = 1000


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


# Accepted CSV rows in SQL: header names locate the columns; quotes around a field are dropped.
ACCEPTED_CSV_SQL = r"""
WITH h AS (
  SELECT file_name, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ',') AS names
  FROM log_lines WHERE line_no = 1),
hp AS (SELECT file_name, len(names) AS width, list_position(names, 'timestamp') AS ts_at,
              list_position(names, 'event') AS ev_at FROM h),
d AS (
  SELECT l.file_name, l.line_no, l.line, hp.width, hp.ts_at, hp.ev_at,
         string_split(regexp_replace(l.line, '\r$', ''), ',') AS f
  FROM log_lines l LEFT JOIN hp USING (file_name) WHERE l.line_no > 1),
v AS (
  SELECT file_name, line_no, line,
    CASE WHEN len(f) = width AND ts_at > 0 AND ev_at > 0 THEN f[ts_at] END AS ts_raw,
    CASE WHEN len(f) = width AND ts_at > 0 AND ev_at > 0 THEN f[ev_at] END AS ev_raw
  FROM d),
u AS (
  SELECT file_name, line_no, line,
    CASE WHEN length(ts_raw) >= 2 AND starts_with(ts_raw, '"') AND ends_with(ts_raw, '"')
         THEN substr(ts_raw, 2, length(ts_raw) - 2) ELSE ts_raw END AS ts_text,
    CASE WHEN length(ev_raw) >= 2 AND starts_with(ev_raw, '"') AND ends_with(ev_raw, '"')
         THEN substr(ev_raw, 2, length(ev_raw) - 2) ELSE ev_raw END AS event
  FROM v),
p AS (
  SELECT file_name, line_no, line, event,
    CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS timestamp
  FROM u),
a AS (SELECT * FROM p WHERE timestamp IS NOT NULL AND event IS NOT NULL AND event <> '')
"""

READ_EVENT_CSV_SQL = ACCEPTED_CSV_SQL + "SELECT file_name, line_no, timestamp, event FROM a"


def read_event_csv_job(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Typed event rows of CSV files whose header names the columns in any order.

    Accepted and rejected lines are written in one pass, below ``tables`` or a new scratch
    folder: ``accepted=true`` holds the events, ``accepted=false`` is the quarantine.
    """
    written = write_split(classified_lines(_lines(spark, folder)), tables or fresh_folder(spark, "event-csv"), "accepted")
    return written.filter("accepted").select("file_name", "line_no", "timestamp", "event")


EVENT_CSV_REJECTS_SQL = ACCEPTED_CSV_SQL + """
SELECT l.file_name, l.line_no, l.line FROM log_lines l
WHERE l.line_no > 1 AND NOT EXISTS (SELECT 1 FROM a WHERE a.file_name = l.file_name AND a.line_no = l.line_no)
"""


def event_csv_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: data lines that do not yield a valid event and time, as stored."""
    return event_csv_rejects(_lines(spark, folder))


CSV_ITEM_COUNTS_SQL = ACCEPTED_CSV_SQL + "SELECT event, count(*) AS count FROM a GROUP BY event"


def csv_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count of each event over all CSV files."""
    return item_counts(read_event_csv(_lines(spark, folder)), (), "event")


def sequenced_csv_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of all files as one stream with ``seq`` and ``stream_rows``."""
    lines = _lines(spark, folder)
    return with_sequence(read_event_csv(lines), (), ORDER, num_partitions=partitions_for(lines))


CSV_SEQUENCED_SQL = ACCEPTED_CSV_SQL + """
, s AS (SELECT file_name, line_no, timestamp, event,
               row_number() OVER (ORDER BY timestamp, file_name, line_no) AS seq, count(*) OVER () AS n FROM a),
snaps AS (SELECT DISTINCT least(CAST(ceil(seq / 1000.0) AS BIGINT) * 1000, n) AS as_of_seq FROM s),
w AS (SELECT p.as_of_seq, s.event, sum(pow(1 - 1e-6, p.as_of_seq - s.seq)) AS weight, count(*) AS cnt
      FROM snaps p JOIN s ON s.seq <= p.as_of_seq GROUP BY p.as_of_seq, s.event),
dk AS (SELECT * FROM (SELECT as_of_seq, event, weight,
        row_number() OVER (PARTITION BY as_of_seq ORDER BY weight DESC, event) AS rank
        FROM w WHERE weight >= 0.5) WHERE rank <= 5),
ek AS (SELECT * FROM (SELECT as_of_seq, event, cnt,
        row_number() OVER (PARTITION BY as_of_seq ORDER BY cnt DESC, event) AS rank FROM w) WHERE rank <= 5)
"""

CSV_EXACT_TOP5_HISTORY_SQL = CSV_SEQUENCED_SQL + (
    "SELECT as_of_seq, CAST(rank AS INTEGER) AS rank, event, cnt AS count FROM ek"
)

CSV_TRENDING_AGREEMENT_SQL = CSV_SEQUENCED_SQL + """
SELECT p.as_of_seq,
  (SELECT count(*) FROM dk JOIN ek USING (as_of_seq, event) WHERE dk.as_of_seq = p.as_of_seq) AS shared,
  (SELECT count(*) FROM dk JOIN ek USING (as_of_seq, event) WHERE dk.as_of_seq = p.as_of_seq AND dk.rank = ek.rank) AS same_rank
FROM snaps p
"""


def csv_exact_history(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent events so far at every 1000th and the last row of the replay."""
    return exact_top_k_history(sequenced_csv_events(spark, folder), (), "event", TOP_K, EVERY)


def csv_trending_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot of the replay: how the decayed top five agrees with the exact top five."""
    rows = sequenced_csv_events(spark, folder)
    decayed = top_k_history(rows, (), "event", DECAY, TOP_K, EVERY, THRESHOLD)
    exact = exact_top_k_history(rows, (), "event", TOP_K, EVERY)
    return top_k_agreement(decayed, exact, snapshot_list(rows, (), EVERY), (), "event").select(
        "as_of_seq", "shared", "same_rank"
    )


CSV_REPLAY_GAPS_SQL = ACCEPTED_CSV_SQL + """
SELECT row_number() OVER (ORDER BY timestamp, file_name, line_no) AS seq, file_name, line_no,
  (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (ORDER BY timestamp, file_name, line_no))) / 1e6 AS gap_seconds
FROM a
"""


def csv_replay_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between successive events of the replay in event-time order (null first)."""
    paired = with_previous(sequenced_csv_events(spark, folder), (), "seq", ["timestamp"])
    gap = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1_000_000.0)
    return paired.select("seq", "file_name", "line_no", gap.alias("gap_seconds"))
