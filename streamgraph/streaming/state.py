"""Tables kept as one Parquet folder per micro-batch id.

A batch reads the newest complete table written by an earlier batch and overwrites
only its own folder. Spark replays an unfinished batch with the same id after a
restart, so replaying rewrites the same rows: nothing is lost or counted twice. The
folders live below a root on a shared file system (the session's checkpoint folder
by default), so they survive the loss of any executor or of the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType


class BatchTables:
    """Parquet tables under ``root/batch_id=N``; a folder counts once its ``_SUCCESS`` exists."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[int] = set()
        # Known once this object has written a table; before, Spark looks it up in the files.
        self._schema: StructType | None = None

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, root, root.getFileSystem(conf)

    def batches(self) -> list[int]:
        """Ids of the complete tables, ascending."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def latest_before(self, batch_id: int) -> int | None:
        earlier = [b for b in self.batches() if b < batch_id]
        return earlier[-1] if earlier else None

    def read(self, batch_id: int) -> DataFrame:
        return self._reader().parquet(self.path(batch_id))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._schema) if self._schema else self.spark.read

    def read_before(self, batch_id: int) -> DataFrame | None:
        """The newest table written by a batch before ``batch_id``, or None."""
        previous = self.latest_before(batch_id)
        return None if previous is None else self.read(previous)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(batch_id))
        self._written.add(batch_id)
        self._schema = df.schema
        return self.read(batch_id)

    def drop_older_than(self, batch_id: int) -> None:
        """Delete tables this object wrote for batches before ``batch_id``.

        A replay of batch ``b`` reads only the newest table before ``b``, so state
        tables older than the previous batch are never read again.
        """
        jvm, _, fs = self._fs()
        for old in sorted(b for b in self._written if b < batch_id):
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(old)), True)
            self._written.discard(old)

    def read_all(self, batches: list[int] | None = None) -> DataFrame:
        """The tables of all batches, or of those given, as one DataFrame with a ``batch_id`` column (partition discovery)."""
        batches = self.batches() if batches is None else batches
        return self._reader().option("basePath", self.root).parquet(*[self.path(b) for b in batches])
