"""Raw feed lines of the form ``VALUE,TIMESTAMP`` into typed rows.

Parsing never fails: a line whose time text is malformed or names an impossible instant
gets a null time, and the stream jobs leave such rows out before they sequence anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamgraph.functions.text import after_first_comma, before_first_comma, utc_time

BIT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
ITEM_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)


def parse_item_lines(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Split each line at its first comma into ``item`` and a UTC ``timestamp``.

    The item keeps its case, spaces and Unicode form; an item holding a comma pushes the
    rest of its text into the time field, which then does not parse.
    """
    return df.select(
        *keep,
        before_first_comma(value).alias("item"),
        utc_time(after_first_comma(value)).alias("timestamp"),
    )


def parse_bit_lines(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_no", "channel")) -> DataFrame:
    """Bit feed lines into ``line_no, channel, item, timestamp, bit``; only item '1' is a one."""
    parsed = parse_item_lines(df, value, keep)
    return parsed.withColumn("bit", F.coalesce(F.col("item") == F.lit("1"), F.lit(False)))


def line_rejects(df: DataFrame, feed: str, value: str = "value") -> DataFrame:
    """Lines without a valid event time: ``feed, line_no, value``, copies kept."""
    return df.filter(utc_time(after_first_comma(value)).isNull()).select(
        F.lit(feed).alias("feed"), F.col("line_no"), F.col(value).alias("value")
    )


def read_item_stream(spark, format: str = "text", path: str | None = None, **options) -> DataFrame:
    """An unbounded stream of ``ITEM,TIMESTAMP`` lines, parsed.

    ``format='text'`` watches a folder of text files; ``'socket'`` (with ``host`` and
    ``port`` options) reads a TCP text source. Columns: ``item, timestamp, bit``, as the
    stream jobs without keys take them.
    """
    reader = spark.readStream.format(format).options(**options)
    lines = reader.load(path) if path is not None else reader.load()
    return parse_item_lines(lines, keep=()).withColumn("bit", F.coalesce(F.col("item") == F.lit("1"), F.lit(False)))
