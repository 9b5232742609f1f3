"""Streams of bare text lines: ``VALUE,TIMESTAMP`` and nothing else.

Lines are delivered to a watched folder batch by batch, as a collector would drop files
there, and each delivery is one micro-batch. The streaming job keeps its state between
deliveries, so every delivery also continues a job that had stopped. All snapshots stay in
a table that SQL can query by name while the job runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.functions.text import feed_time, utc_day
from streamgraph.session import fresh_folder
from streamgraph.sources.event_csv import read_event_csv
from streamgraph.sources.lines import parse_bit_lines, read_item_stream
from streamgraph.sources.tables import read_table
from streamgraph.streaming.jobs import DecayStreamJob, DgimStreamJob, StreamJob

ONES_WINDOWS = (900, 1000)
TRENDING = 5


def text_stream(spark: SparkSession) -> Callable[[str], DataFrame]:
    """How to stream bare ``VALUE,TIMESTAMP`` lines from the text files of a path."""
    return lambda path: read_item_stream(spark, path=path, lineSep="\n")


class Deliveries:
    """Rows that reach a watched folder in batches.

    ``rows`` are written once, a folder per value of ``batch``; delivering a batch moves its
    folder to where the stream looks, and ``read`` makes a stream of what lies there. A single
    ``value`` is written as text lines, other columns as Parquet. What was delivered before is
    not delivered again.
    """

    def __init__(self, spark: SparkSession, root: str, rows: DataFrame, read: Callable[[str], DataFrame]):
        self.watched, self._read = f"{root}/delivered", read
        self._ready = fresh_folder(spark, "deliveries")
        writer = rows.write.partitionBy("batch")
        if set(rows.columns) == {"value", "batch"}:
            writer.option("lineSep", "\n").text(self._ready)
        else:
            writer.parquet(self._ready)
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.watched).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        found = self._fs.listStatus(self._path(folder)) if self._fs.exists(self._path(folder)) else []
        return sorted(name for status in found if (name := status.getPath().getName()).startswith("batch="))

    def feed(self, job: StreamJob) -> list[str]:
        """Deliver what is new in order, and let ``job`` take each delivery as one batch.

        Returns the names of all batches so far; the first is the job's batch 0.
        """
        self._fs.mkdirs(self._path(self.watched))
        done = self._names(self.watched)
        new = [name for name in self._names(self._ready) if name not in done]
        # One query for all deliveries: starting one takes as long as a small batch.
        query = job.start(self._read(f"{self.watched}/*"), trigger={"processingTime": "0 seconds"})
        try:
            query.processAllAvailable()  # a delivery that the job did not finish
            for name in new:
                self._fs.rename(self._path(f"{self._ready}/{name}"), self._path(f"{self.watched}/{name}"))
                query.processAllAvailable()
        finally:
            query.stop()
        return [name.split("=", 1)[1] for name in self._names(self.watched)]


def single_line(text: str) -> F.Column:
    """Whether a text can be a line of its own."""
    return ~F.col(text).rlike(r"[\r\n]")


def daily_ones(spark: SparkSession, folder: str, job_folder: str | None = None, history: str = "ones_history") -> DataFrame:
    """Stream all bit lines as plain text, a day at a time, into one sketch, and estimate the
    ones among the last 900 and 1,000 lines from what was stored after each day.

    The sketches of all days can be queried as ``history``.
    """
    root = job_folder or fresh_folder(spark, "text-ones")
    lines = parse_bit_lines(read_table(spark, folder, "bit_lines").withColumn("line", F.col("value")), keep=("line",))
    lines = lines.filter(F.col("timestamp").isNotNull() & single_line("line"))
    days = lines.select(F.col("line").alias("value"), utc_day("timestamp").cast("string").alias("batch"))
    job = DgimStreamJob(spark, root, keys=(), n=max(ONES_WINDOWS), order=("timestamp", "item"), history=history)
    delivered = Deliveries(spark, root, days, text_stream(spark)).feed(job)
    spark.createDataFrame(list(enumerate(delivered)), "batch_id int, day string").createOrReplaceTempView(f"{history}_days")
    return spark.sql(
        f"""
        SELECT CAST(day AS DATE) AS day, k, rows AS lines,
               coalesce(sum(bucket_size) FILTER (WHERE age < k), 0)
                 - coalesce(max_by(bucket_size, age) FILTER (WHERE age < k), 0) DIV 2 AS estimate
        FROM (SELECT *, explode(array({", ".join(map(str, ONES_WINDOWS))})) AS k FROM {history} JOIN {history}_days USING (batch_id))
        GROUP BY day, k, rows
        """
    )


def trending_by_file(spark: SparkSession, folder: str, job_folder: str | None = None, history: str = "trending_history") -> DataFrame:
    """Stream the accepted rows of the CSV event files as plain text, a file at a time, and
    report the five heaviest events after each.

    The surviving events after every file can be queried as ``history``.
    """
    root = job_folder or fresh_folder(spark, "text-trending")
    rows = read_event_csv(read_table(spark, folder, "log_lines")).filter(single_line("event"))
    # One name per batch that is to run.
    names = sorted(row.file_name for row in rows.select("file_name").distinct().collect())
    numbers = spark.createDataFrame([(name, f"{i:09d}") for i, name in enumerate(names)], "file_name string, batch string")
    lines = rows.join(numbers, "file_name").select(F.concat_ws(",", "event", feed_time("timestamp")).alias("value"), "batch")
    job = DecayStreamJob(spark, root, keys=(), order=("timestamp", "item"), history=history)
    Deliveries(spark, root, lines, text_stream(spark)).feed(job)
    return spark.sql(f"SELECT CAST(batch_id + 1 AS BIGINT) AS batch, rank, item AS event, weight FROM {history} WHERE rank <= {TRENDING}")

