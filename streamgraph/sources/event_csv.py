"""CSV event files whose header names the columns, in any order.

Input is a table of lines ``(file_name, line_no, line)``: either stored that way, or
made from CSV files by :func:`csv_file_lines`. Line 1 of a file is its header; columns
are located by the names ``timestamp`` and ``event``, others are ignored. Lines that do
not yield a valid event and time go to a quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamgraph.functions.text import strip_trailing_cr, unquote, utc_time
from streamgraph.sources.numbered_text import number_lines, text_lines

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def csv_file_lines(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """The numbered lines of CSV files: ``file_name, line_no, line``.

    With ``streaming=True`` new files are picked up as they appear, and each line carries its
    file's ``header``. Spark cannot number rows of a stream, so there a file becomes one row
    before it is split and has to stay below 2 GB; stream jobs that take the lines of
    :func:`~streamgraph.sources.numbered_text.text_lines` have no such limit.
    """
    if not streaming:
        return number_lines(text_lines(spark, path, **options))
    files = spark.readStream.format("text").option("wholetext", "true").options(**options).load(path)
    # A final newline ends the last line rather than starting an empty one.
    text = F.regexp_replace(F.col("value"), "\n\\z", "")
    lines = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.substring_index(text, "\n", 1).alias("header"),
        F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"),
    )
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "header")


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name, header`` of every file whose first line is among ``lines``."""
    return lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))


def _with_places(rows: DataFrame) -> DataFrame:
    """Replace ``header`` by its number of columns and the places of the two that are read."""
    names = F.split(F.regexp_replace(strip_trailing_cr(F.col("header")), "\\A\ufeff", ""), ",", -1)
    rows = rows.withColumn("_names", names)
    places = [F.array_position("_names", name).cast("int").alias(place) for name, place in (("timestamp", "_ts_at"), ("event", "_ev_at"))]
    return rows.select("*", F.size("_names").alias("_width"), *places).drop("header", "_names")


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its ``timestamp`` and ``event`` as far as it has them, and whether it is ``accepted``."""
    data = lines.filter(F.col("line_no") > 1)
    data = _with_places(data) if "header" in data.columns else data.join(_with_places(file_headers(lines)), "file_name", "left")
    kept = ["file_name", "line_no", "line"]
    # In steps, so that a line is split once and not wherever one of its fields is used.
    fields = data.select(*kept, "_width", "_ts_at", "_ev_at", F.split(strip_trailing_cr(F.col("line")), ",", -1).alias("_fields"))
    shaped = (F.size("_fields") == F.col("_width")) & (F.col("_ts_at") > 0) & (F.col("_ev_at") > 0)
    raw = fields.select(*kept, *[F.when(shaped, F.try_element_at("_fields", F.col(place))).alias(place) for place in ("_ts_at", "_ev_at")])
    texts = raw.select(*kept, unquote("_ts_at").alias("_ts_text"), unquote("_ev_at").alias("event"))
    parsed = texts.select(*kept, utc_time("_ts_text", allow_t=True).alias("timestamp"), "event")
    ok = F.col("timestamp").isNotNull() & F.col("event").isNotNull() & (F.col("event") != "")
    found = F.struct("timestamp", "event", F.coalesce(ok, F.lit(False)).alias("accepted"))
    # A filter on what a generator returns stays behind it; moved to the lines, it would parse them again.
    return parsed.select(*kept, F.inline(F.array(found)))


def read_event_csv(lines: DataFrame) -> DataFrame:
    """Accepted data lines as ``file_name, line_no, timestamp, event`` (event as written)."""
    return classified_lines(lines).filter("accepted").select("file_name", "line_no", "timestamp", "event")


def event_csv_rejects(lines: DataFrame) -> DataFrame:
    """Data lines (after line 1) that give no valid event and time, with the line as stored."""
    return classified_lines(lines).filter(~F.col("accepted")).select("file_name", "line_no", "line")


def read_event_log(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """CSV event files under ``path`` as accepted ``file_name, line_no, timestamp, event`` rows."""
    return read_event_csv(csv_file_lines(spark, path, streaming))
