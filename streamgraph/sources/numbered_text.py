"""Number the lines of text files of any size.

A large file is read in splits, by many tasks at once. Lines are numbered within their split,
and a small table of line counts per split gives each split its offset, so no file is ever
read by one task unless its format, such as gzip, cannot be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """The lines of text files with the split they came from: ``file_name, split, line``.

    Only a line feed ends a line; a carriage return before it stays.
    """
    reader = (spark.readStream if streaming else spark.read).format("text").options(**{"lineSep": "\n", **options})
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line")
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of whole files, from rows as :func:`text_lines` returns them.

    Numbers start at 1. For a stream, call this on the micro-batch, which holds whole files.
    """
    counts = lines.groupBy("file_name", "split").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # Tasks read a split in order, and this id rises with the rows of a task.
    ordered = lines.withColumn("_read", F.monotonically_increasing_id())
    number = F.row_number().over(Window.partitionBy("file_name", "split").orderBy("_read"))
    return ordered.withColumn("_number", number).join(offsets, ["file_name", "split"]).select(
        "file_name", (F.col("offset") + F.col("_number")).cast("long").alias("line_no"), "line"
    )
