"""Undirected graphs as DataFrames: ``vertices(id)`` and ``edges(src <= dst)``.

Repeated and reversed edges collapse to one; a self-loop is one edge. Matrices are
sparse entry tables ``(i, j, value)``. Vertex-keyed joins meet hub vertices of huge
degree; they are plain equi-joins, so adaptive execution can broadcast a small side or
split a skewed partition at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamgraph.session import fresh_folder


@dataclass
class Graph:
    """An undirected graph: ``vertices(id)`` and distinct ``edges(src, dst)`` with ``src <= dst``."""

    vertices: DataFrame
    edges: DataFrame


def as_edges(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Name and type the endpoints, with unit weight."""
    return df.select(
        F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"), F.lit(1.0).alias("weight")
    )


def undirected_graph(edges: DataFrame, keys: tuple[str, ...] = ()) -> Graph:
    """Collapse repeated and reversed rows into distinct ``src <= dst`` edges; keep self-loops.

    ``keys`` (for example a dataset name) keeps several graphs apart in one table.
    """
    keys = tuple(keys)
    und = edges.select(
        *keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()
    vertices = und.select(*keys, F.explode(F.array("src", "dst")).alias("id")).distinct()
    return Graph(vertices, und)


def stored(graph: Graph) -> Graph:
    """The same graph, read back from tables below the checkpoint folder.

    For jobs that use a graph many times: its source is then read and parsed once per table.
    """
    folder = fresh_folder(graph.edges.sparkSession, "graph")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    return Graph(written(graph.vertices, "vertices"), written(graph.edges, "edges"))


def degrees(graph: Graph, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct edges at each vertex, a self-loop counting 2: ``keys, id, degree`` (0 kept)."""
    keys = tuple(keys)
    ends = graph.edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"))
    counted = ends.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("degree"))
    return graph.vertices.join(counted, [*keys, "id"], "left").select(
        *keys, "id", F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree")
    )


def neighbour_counts(graph: Graph, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct neighbours other than the vertex itself: ``keys, id, d`` (0 kept)."""
    keys = tuple(keys)
    plain = graph.edges.filter(F.col("src") != F.col("dst"))
    ends = plain.select(*keys, F.explode(F.array("src", "dst")).alias("id"))
    counted = ends.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("d"))
    return graph.vertices.join(counted, [*keys, "id"], "left").select(
        *keys, "id", F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("d")
    )


def prune_low_degree(
    graph: Graph, min_degree: int | None | DataFrame = 7, keys: tuple[str, ...] = ()
) -> tuple[Graph, DataFrame]:
    """One pass: keep vertices with degree >= ``min_degree`` and edges with both ends kept.

    Not repeated, so survivors may fall below the limit or become isolated; they stay.
    Returns the pruned graph and ``keys, id, degree, new_degree`` for the kept vertices.
    ``None`` keeps everything; a DataFrame ``keys, min_degree`` sets the limit per graph
    (a null limit keeps that graph whole).
    """
    keys = tuple(keys)
    deg = degrees(graph, keys)
    if isinstance(min_degree, DataFrame):
        limits = deg.join(min_degree.select(*keys, F.col("min_degree").alias("_limit")), list(keys), "left")
        kept = limits.filter(F.col("_limit").isNull() | (F.col("degree") >= F.col("_limit"))).drop("_limit")
    elif min_degree is None:
        kept = deg
    else:
        kept = deg.filter(F.col("degree") >= min_degree)
    kept_ids = kept.select(*keys, "id")
    edges = graph.edges.join(kept_ids.withColumnRenamed("id", "src"), [*keys, "src"], "left_semi").join(
        kept_ids.withColumnRenamed("id", "dst"), [*keys, "dst"], "left_semi"
    ).select(*keys, "src", "dst")
    pruned = Graph(kept_ids, edges)
    report = kept.join(degrees(pruned, keys).withColumnRenamed("degree", "new_degree"), [*keys, "id"]).select(
        *keys, "id", "degree", "new_degree"
    )
    return pruned, report


def adjacency(graph: Graph, keys: tuple[str, ...] = ()) -> DataFrame:
    """Nonzero entries of the symmetric 0/1 adjacency matrix; a self-loop is one diagonal entry."""
    keys = tuple(keys)
    forward = graph.edges.select(*keys, F.col("src").alias("i"), F.col("dst").alias("j"))
    backward = graph.edges.filter(F.col("src") != F.col("dst")).select(
        *keys, F.col("dst").alias("i"), F.col("src").alias("j")
    )
    return forward.unionByName(backward).withColumn("value", F.lit(1.0))


def laplacian(graph: Graph, keys: tuple[str, ...] = ()) -> DataFrame:
    """``L = D - A`` as entries; self-loops cancel, so the diagonal is the neighbour count."""
    keys = tuple(keys)
    off = adjacency(graph, keys).filter(F.col("i") != F.col("j")).withColumn("value", F.lit(-1.0))
    diag = neighbour_counts(graph, keys).select(
        *keys, F.col("id").alias("i"), F.col("id").alias("j"), F.col("d").cast("double").alias("value")
    )
    return diag.unionByName(off)


def normalized_laplacian(graph: Graph, keys: tuple[str, ...] = ()) -> DataFrame:
    """``I - D^-1/2 A D^-1/2`` ignoring self-loops; an isolated vertex has a zero row."""
    keys = tuple(keys)
    d = neighbour_counts(graph, keys)
    off = adjacency(graph, keys).filter(F.col("i") != F.col("j"))
    off = off.join(d.select(*keys, F.col("id").alias("i"), F.col("d").alias("di")), [*keys, "i"]).join(
        d.select(*keys, F.col("id").alias("j"), F.col("d").alias("dj")), [*keys, "j"]
    )
    off = off.select(*keys, "i", "j", (F.lit(-1.0) / F.sqrt(F.col("di") * F.col("dj"))).alias("value"))
    diag = d.select(
        *keys,
        F.col("id").alias("i"),
        F.col("id").alias("j"),
        F.when(F.col("d") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
    )
    return diag.unionByName(off)
