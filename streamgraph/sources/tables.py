"""Named Parquet tables in one folder, read with explicit columns so scans prune."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns and Spark types of the project's input tables.
TABLE_COLUMNS = {
    "event_log": {"event_seq": "long", "stream_id": "string", "timestamp": "timestamp", "event": "string"},
    "bit_lines": {"line_no": "long", "channel": "string", "value": "string"},
    "item_lines": {"line_no": "long", "value": "string"},
    "log_lines": {"file_name": "string", "line_no": "long", "line": "string"},
    "social_edges": {"src": "long", "dst": "long"},
    "member_circles": {"vertex_id": "long", "circle": "string"},
    "edge_file_lines": {"dataset": "string", "file_name": "string", "line_no": "long", "line": "string"},
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with its known columns cast to their types."""
    df = spark.read.parquet(table_path(folder, name))
    cols = TABLE_COLUMNS.get(name)
    if cols is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in cols.items()])


def write_split(df: DataFrame, path: str, *columns: str) -> DataFrame:
    """Write ``df`` in one pass as a table per value of ``columns`` and return it as written.

    The tables lie in folders such as ``path/kind=edge``; a filter on the columns reads only
    those it needs. An existing table at ``path`` is not touched, and writing fails.
    """
    df.write.partitionBy(*columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
