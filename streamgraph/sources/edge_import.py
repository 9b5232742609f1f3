"""Import edge-list files into stored edge tables, run after run, as new files arrive.

Every run reads only lines of files that no earlier run imported, and writes tables of its
own below the import folder: the edges and vertices that are new to their dataset, with the
file that brought them, the rejected lines, and a log row per file. The log is written last
and makes the run count: a run that was stopped is done again and overwrites its own tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.sources.edge_files import DEFAULT_SEPARATORS, classified_lines
from streamgraph.streaming.state import BatchTables

FILE = ["dataset", "file_name"]


class EdgeImport:
    """The tables of one import folder, each with a part per run."""

    def __init__(self, spark: SparkSession, root: str, separators: Mapping[str, str] = DEFAULT_SEPARATORS):
        self._separators = separators
        self.edges, self.vertices, self.rejects, self.files = (
            BatchTables(spark, f"{root.rstrip('/')}/{name}") for name in ("edges", "vertices", "rejects", "files")
        )

    def run(self, lines: DataFrame) -> DataFrame | None:
        """Import the files of ``lines(dataset, file_name, line_no, line)`` that are new.

        Files of one dataset count as arriving in the order of their names, after those of
        earlier runs. Returns the log of all runs so far.
        """
        done = self.files.batches()
        number = done[-1] + 1 if done else 0
        if done:
            lines = lines.join(self.files.read_all().select(*FILE), FILE, "left_anti")
        kinds = classified_lines(lines, self._separators)
        self.rejects.write(number, kinds.filter("kind = 'reject'").select(*FILE, "line_no", "line"))
        accepted = kinds.filter("kind = 'edge'")
        pairs = accepted.select(*FILE, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        edges = self.edges.write(number, self._new(self.edges, done, pairs, ["dataset", "src", "dst"]))
        ends = accepted.select(*FILE, F.explode(F.array("src", "dst")).alias("id"))
        vertices = self.vertices.write(number, self._new(self.vertices, done, ends, ["dataset", "id"]))
        of_kind = lambda kind: F.count_if(F.col("kind") == kind)
        log = kinds.groupBy(*FILE).agg(of_kind("edge").alias("accepted"), of_kind("reject").alias("rejected"), of_kind("skipped").alias("skipped"))
        for name, found in (("new_edges", edges), ("new_vertices", vertices)):
            log = log.join(found.groupBy(*FILE).agg(F.count(F.lit(1)).alias(name)), FILE, "left").fillna(0, [name])
        self.files.write(number, log)
        return self.files.read_all().drop("batch_id")

    def _new(self, table: BatchTables, done: list[int], rows: DataFrame, key: list[str]) -> DataFrame:
        """Each key once, under the first file that holds it, unless an earlier run stored it."""
        first = rows.groupBy(*key).agg(F.min("file_name").alias("file_name"))
        return first.join(table.read_all(done).select(*key), key, "left_anti") if done else first
