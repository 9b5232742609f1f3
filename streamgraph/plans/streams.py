"""Streaming jobs run end to end over a folder of feed tables.

Each job streams one table's files (``availableNow``: everything present, then stop),
keeps its state and snapshots in ``job_folder``, and answers from the newest published
snapshot, not from the input. A later call with the same folder goes on where the last one
stopped; without one, a fresh folder below the session's checkpoint folder is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamgraph.functions.text import after_first_comma, utc_time
from streamgraph.plans.csv_events import ACCEPTED_CSV_SQL
from streamgraph.plans.feeds import DGIM_ESTIMATE_SQL, READ_BIT_LINES_SQL, WHOLE_FEED_DGIM_HISTORY_SQL
from streamgraph.session import fresh_folder
from streamgraph.sources.event_csv import LOG_LINES_SCHEMA, event_csv_rejects, file_headers, read_event_csv
from streamgraph.sources.lines import BIT_LINES_SCHEMA, ITEM_LINES_SCHEMA, parse_bit_lines, parse_item_lines
from streamgraph.sources.numbered_text import number_lines
from streamgraph.sources.tables import TABLE_COLUMNS, read_table
from streamgraph.streaming.jobs import DecayStreamJob, DgimStreamJob, StreamJob, file_stream
from streamgraph.streaming.keyed_state import StateStoreDgimJob
from streamgraph.streaming.state import BatchTables

LINE_TIME = r'(?:^|,)"?([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)"?(?:,|\r?$)'
EVENT_LOG_SCHEMA = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS["event_log"].items())


def bit_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    return parse_bit_lines(file_stream(spark, folder, "bit_lines", BIT_LINES_SCHEMA))


def run_dgim_stream(spark: SparkSession, folder: str, job_folder: str | None = None, keys=("channel",), **kw) -> DgimStreamJob:
    job = DgimStreamJob(spark, job_folder or fresh_folder(spark, "dgim-stream"), keys=keys, **kw)
    job.run(bit_line_stream(spark, folder))
    return job


def dgim_stream_estimates(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Stream the bit lines, keep a DGIM sketch per channel, answer from the newest snapshot."""
    return run_dgim_stream(spark, folder, job_folder).latest_estimates()


def state_store_estimates(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """The same estimates with each channel's sketch in Spark's state store, for feeds of very many channels."""
    job = StateStoreDgimJob(spark, job_folder or fresh_folder(spark, "state-store-dgim"))
    job.run(bit_line_stream(spark, folder))
    return job.latest_estimates()


RESTART_TIME = "2026-03-05 00:00:00"
RESUMED_DGIM_SQL = f"""
SELECT e.channel, (SELECT count(*) FROM ({READ_BIT_LINES_SQL}) b WHERE b.channel = e.channel AND b.timestamp < TIMESTAMP '{RESTART_TIME}') AS rows_before,
       e.rows, e.estimate
FROM ({DGIM_ESTIMATE_SQL}) e
"""


def resumed_dgim_stream(spark: SparkSession, folder: str, job_folder: str | None = None, restart: str = RESTART_TIME) -> DataFrame:
    """Stop the DGIM stream after the lines before ``restart`` (UTC), and let a new job go on with the others.

    Reports each channel's rows at the stop and at the end, with its estimate, from the
    published snapshots; the estimate equals that of one uninterrupted pass.
    """
    root = job_folder or fresh_folder(spark, "resumed-dgim")
    lines = read_table(spark, folder, "bit_lines")
    early = F.coalesce(utc_time(after_first_comma("value")) < utc_time(F.lit(restart)), F.lit(False))
    stops = []
    for number, part in enumerate((early, ~early)):
        lines.filter(part).write.mode("ignore").parquet(f"{root}/lines/part-{number}")
        job = DgimStreamJob(spark, f"{root}/job")
        job.run(parse_bit_lines(spark.readStream.schema(BIT_LINES_SCHEMA).parquet(f"{root}/lines/*")))
        stops.append(job.snapshots.batches()[-1])
    before = job.snapshots.read_all([b for b in job.snapshots.batches() if b <= stops[0]])
    before = before.groupBy("channel").agg(F.max("rows").alias("rows_before"))
    found = job.latest_estimates().join(before, "channel", "left")
    return found.select("channel", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"), "rows", "estimate")


def dgim_stream_latest_buckets(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Buckets of the newest published DGIM snapshot of each channel."""
    return run_dgim_stream(spark, folder, job_folder).latest_buckets()


def dgim_whole_feed_stream(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """All bit lines as one stream with a single sketch: rows and the estimate of the last 900."""
    return run_dgim_stream(spark, folder, job_folder, keys=()).latest_estimates()


def run_item_decay_stream(spark: SparkSession, folder: str, job_folder: str | None = None) -> DecayStreamJob:
    job = DecayStreamJob(spark, job_folder or fresh_folder(spark, "item-decay-stream"), keys=(), item="item")
    stream = parse_item_lines(file_stream(spark, folder, "item_lines", ITEM_LINES_SCHEMA))
    job.run(stream)
    return job


def item_decay_stream(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Stream the item lines, keep decaying weights, publish all survivors ranked."""
    return run_item_decay_stream(spark, folder, job_folder).latest_ranked()


def item_decay_latest_top5(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """The five heaviest items of the newest published snapshot."""
    latest = run_item_decay_stream(spark, folder, job_folder).latest_ranked()
    return latest.filter(F.col("rank") <= 5).select("rank", "item", "weight")


def event_decay_stream(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Stream the event log, keep decaying weights per feed, publish every survivor ranked."""
    job = DecayStreamJob(
        spark,
        job_folder or fresh_folder(spark, "event-decay-stream"),
        keys=("stream_id",),
        item="event",
        order=("timestamp", "event_seq"),
        arrival="event_seq",
    )
    job.run(file_stream(spark, folder, "event_log", EVENT_LOG_SCHEMA))
    return job.latest_ranked()


class CsvHeaders:
    """Join lines of CSV event files with their headers, over as many batches as they take.

    Headers are kept by file, and lines that come before their file's header wait for it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.headers = BatchTables(spark, f"{root}/headers")
        self.waiting = BatchTables(spark, f"{root}/waiting")

    def complete(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The lines whose header is known, now or since earlier batches, each with its ``header``.

        Lines that come straight from text files are numbered here.
        """
        if "line_no" not in batch.columns:
            batch = number_lines(batch)
        # Read several times, and each time from the files otherwise.
        lines = self._held = batch.select("file_name", "line_no", "line").persist()
        headers = file_headers(lines)
        before, waiting = self.headers.read_before(batch_id), self.waiting.read_before(batch_id)
        if before is not None:
            headers = before.unionByName(headers)
        if waiting is not None:
            lines = lines.unionByName(waiting)
        headers = self.headers.write(batch_id, headers.dropDuplicates(["file_name"]))
        self.waiting.write(batch_id, lines.join(headers, "file_name", "left_anti"))
        return lines.join(headers, "file_name")

    def drop_older_than(self, batch_id: int) -> None:
        self._held.unpersist()
        for table in (self.headers, self.waiting):
            table.drop_older_than(batch_id)


class CsvDecayStreamJob(DecayStreamJob):
    """Decaying weights over the lines of CSV event files, which may arrive over several batches."""

    def __init__(self, spark: SparkSession, root: str, **kw):
        super().__init__(spark, root, quarantine=event_csv_rejects, **kw)
        self.files = CsvHeaders(spark, self.root)

    def prepare(self, batch: DataFrame) -> DataFrame:
        return read_event_csv(batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(self.files.complete(batch, batch_id), batch_id)
        self.files.drop_older_than(batch_id - 1)


class CsvLateRowsJob(StreamJob):
    """Drop CSV rows that arrive behind the watermark, set them aside, and report on each file.

    Rows arrive in the order of file name and line. The largest event time is kept across
    batches and restarts, so it does not matter how many files a batch holds.
    """

    def __init__(self, spark: SparkSession, root: str, **kw):
        super().__init__(spark, root, (), (), ("file_name", "line_no"), late="drop", **kw)
        self.files = CsvHeaders(spark, self.root)
        self.kept = BatchTables(spark, f"{self.root}/kept")
        self.dropped = BatchTables(spark, f"{self.root}/dropped")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pinned: list = []
        before = self.marks.read_before(batch_id)
        rows = self._flagged(read_event_csv(self.files.complete(batch, batch_id)), batch_id, pinned).persist()
        pinned.append(rows)
        self.kept.write(batch_id, rows.filter("not late").drop("late"))
        self.dropped.write(batch_id, rows.filter("late").drop("late"))
        by_file = rows.groupBy("file_name").agg(
            F.count_if(~F.col("late")).alias("kept"), F.count_if("late").alias("dropped"), F.max("timestamp").alias("newest")
        )
        # One row per file, and the mark of earlier batches before them all.
        marked = by_file.withColumn("_first", F.lit(1))
        if before is not None:
            marked = marked.unionByName(before.select(F.col("mark").alias("newest"), F.lit(0).alias("_first")), allowMissingColumns=True)
        newest = F.max("newest").over(Window.orderBy("_first", "file_name").rowsBetween(Window.unboundedPreceding, 0))
        self._publish(batch_id, marked.withColumn("newest", newest).filter("_first = 1").drop("_first"))
        for df in pinned:
            df.unpersist()
        self.files.drop_older_than(batch_id - 1)
        self.marks.drop_older_than(batch_id - 1)


def csv_decay_stream(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Stream the CSV event files, quarantine bad lines, publish the surviving events ranked."""
    job = CsvDecayStreamJob(
        spark,
        job_folder or fresh_folder(spark, "csv-decay-stream"),
        keys=(),
        item="event",
        order=("timestamp", "file_name", "line_no"),
        arrival=("file_name", "line_no"),
    )
    job.run(stamped_lines(file_stream(spark, folder, "log_lines", LOG_LINES_SCHEMA)), event_time="_line_time")
    return job.latest_ranked()


def stamped_lines(lines: DataFrame) -> DataFrame:
    """CSV lines with the first field that looks like a time, for the watermark: the header
    that names the time column travels in the same batch."""
    found = lines.withColumn("_line_time", F.regexp_extract("line", LINE_TIME, 1))
    return found.withColumn("_line_time", utc_time("_line_time", allow_t=True))


CSV_LATE_ROWS_SQL = ACCEPTED_CSV_SQL + """
, m AS (SELECT file_name, timestamp,
               max(timestamp) OVER (ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
               max(timestamp) OVER (ORDER BY file_name, line_no) AS top FROM a)
SELECT file_name, count(*) FILTER (WHERE NOT coalesce(timestamp < mark - INTERVAL 1 HOUR, false)) AS kept,
       count(*) FILTER (WHERE timestamp < mark - INTERVAL 1 HOUR) AS dropped, max(top) AS newest
FROM m GROUP BY file_name
"""


def csv_late_rows(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Stream the CSV event files, set rows behind the one-hour watermark aside, and report per file."""
    job = CsvLateRowsJob(spark, job_folder or fresh_folder(spark, "csv-late-rows"))
    job.run(stamped_lines(file_stream(spark, folder, "log_lines", LOG_LINES_SCHEMA)), event_time="_line_time")
    # A file whose lines came in several batches has a row in each.
    totals = F.sum("kept").alias("kept"), F.sum("dropped").alias("dropped"), F.max("newest").alias("newest")
    return job.snapshots.read_all().groupBy("file_name").agg(*totals)


# The same results in plain SQL, for a stream that consumed its whole table in one micro-batch.
ITEM_DECAY_STREAM_SQL = r"""
WITH raw AS (
  SELECT line_no, split_part(value, ',', 1) AS item,
         CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS tt
  FROM item_lines),
t AS (SELECT line_no, item,
       CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN try_cast(tt AS TIMESTAMP) END AS timestamp FROM raw),
s AS (SELECT item, row_number() OVER (ORDER BY timestamp, line_no) AS seq, count(*) OVER () AS n
      FROM t WHERE timestamp IS NOT NULL),
w AS (SELECT item, sum(pow(1 - 1e-6, n - seq)) AS weight FROM s GROUP BY item)
SELECT item, weight, CAST(row_number() OVER (ORDER BY weight DESC, item) AS INTEGER) AS rank
FROM w WHERE weight >= 0.5
"""

ITEM_DECAY_LATEST_TOP5_SQL = (
    "SELECT rank, item, weight FROM (" + ITEM_DECAY_STREAM_SQL + ") WHERE rank <= 5"
)

EVENT_DECAY_STREAM_SQL = """
WITH s AS (
  SELECT stream_id, event, row_number() OVER (PARTITION BY stream_id ORDER BY timestamp, event_seq) AS seq,
         count(*) OVER (PARTITION BY stream_id) AS n
  FROM event_log WHERE timestamp IS NOT NULL),
w AS (SELECT stream_id, event, sum(pow(1 - 1e-6, n - seq)) AS weight FROM s WHERE event IS NOT NULL
      GROUP BY stream_id, event)
SELECT stream_id, event, weight,
       CAST(row_number() OVER (PARTITION BY stream_id ORDER BY weight DESC, event) AS INTEGER) AS rank
FROM w WHERE weight >= 0.5
"""



CSV_DECAY_STREAM_SQL = ACCEPTED_CSV_SQL + """
, s AS (SELECT event, row_number() OVER (ORDER BY timestamp, file_name, line_no) AS seq, count(*) OVER () AS n FROM a),
w AS (SELECT event, sum(pow(1 - 1e-6, n - seq)) AS weight FROM s GROUP BY event)
SELECT event, weight, CAST(row_number() OVER (ORDER BY weight DESC, event) AS INTEGER) AS rank
FROM w WHERE weight >= 0.5
"""

WHOLE_FEED_STREAM_SQL = (
    "SELECT as_of_seq AS rows, estimate FROM (" + WHOLE_FEED_DGIM_HISTORY_SQL + ") "
    "WHERE as_of_seq = (SELECT max(as_of_seq) FROM (" + WHOLE_FEED_DGIM_HISTORY_SQL + "))"
)
