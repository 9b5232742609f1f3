"""Reading document tables and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.session import fresh_folder
from streamgraph.sources.tables import table_path


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of ``folder``."""
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def whole_text(column: str = "text") -> F.Column:
    """A text column in which a missing text is an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


_temporary: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes within the block when it ends.

    Results that are needed afterwards are stored with ``keep``.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, _temporary.pop()):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and return the written table.

    Used for results that several later steps read: they are computed once, plans stay
    short, and the loss of an executor never loses them.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    if _temporary and not keep:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], list[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; it returns the batches to emit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)
