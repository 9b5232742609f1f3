"""Spectral analysis and graph partitioning jobs.

The friendship graph (``social_edges``) is analysed whole, without pruning. The
edge-list datasets (``edge_file_lines``) are each built into one graph, pruned once by
their low-degree limit, and partitioned with their own cluster and component counts.
Eigenpairs come from the distributed block Davidson solver; a solve that does not converge
raises instead of returning rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamgraph.operators import graph as G
from streamgraph.operators import spectral as S
from streamgraph.operators.eigen import eigenvalue_rows
from streamgraph.operators.evaluate import adjusted_rand_index, contingency, resolve_labels
from streamgraph.plans.graph import social_graph
from streamgraph.sources.edge_files import read_edge_files
from streamgraph.sources.tables import read_table, table_path

SOCIAL_COMPONENTS = 8
SOCIAL_CLUSTERS = 6
# Per dataset: (clusters, eigenvectors, one-pass degree limit or None).
PARTITION_SETTINGS = {"friends": (6, 8, None), "coauthor": (15, 20, 7), "proteins": (12, 12, 7)}
COMPARISON_DATASET = "proteins"

# Several jobs share a stored graph and its solve; they are used only by the application that made them
# and only while the graph's files stay as they were.
_SOLVED: dict = {}
_LOCKS: dict = {}


def _once(key: tuple, make: Callable):
    """The value kept under ``key``; the first job that asks makes it, others wait for it."""
    with _LOCKS.setdefault(key, Lock()):
        if key not in _SOLVED:
            _SOLVED[key] = make()
    return _SOLVED[key]


def side_by_side(spark: SparkSession, function: Callable, cases: list) -> list:
    """``function`` of each case, in order, with the Spark jobs of all cases running at once.

    Solves are long rows of short jobs, which one at a time leave most of a cluster idle.
    """
    with ThreadPoolExecutor(max(len(cases), 1)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(function), case) for case in cases]
        return [job.result() for job in running]


def _version(spark: SparkSession, folder: str, table: str) -> tuple:
    """The application and the files of a table, with their sizes and times of change."""
    files = spark.read.parquet(table_path(folder, table)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return (spark.sparkContext.applicationId, files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns)), F.max("file_modification_time")).first())


def _social_stored(spark: SparkSession, folder: str) -> G.Graph:
    key = (_version(spark, folder, "social_edges"), folder, "graph")
    return _once(key, lambda: G.stored(social_graph(spark, folder)))


def _social_spectrum(spark: SparkSession, folder: str) -> S.Spectrum:
    key = (_version(spark, folder, "social_edges"), folder, "laplacian", SOCIAL_COMPONENTS)
    return _once(key, lambda: S.laplacian_spectrum(_social_stored(spark, folder), SOCIAL_COMPONENTS))


def _social_normalized(spark: SparkSession, folder: str, components: int = SOCIAL_CLUSTERS):
    key = (_version(spark, folder, "social_edges"), folder, "normalized", components)
    return _once(key, lambda: S.normalized_spectrum(_social_stored(spark, folder), components))


def laplacian_eigenvalues(spark: SparkSession, folder: str) -> DataFrame:
    """The eight smallest eigenvalues of the friendship graph's Laplacian, with multiplicity."""
    spec = _social_spectrum(spark, folder)
    return eigenvalue_rows(spark, spec.values)


def normalized_laplacian_eigenvalues(spark: SparkSession, folder: str) -> DataFrame:
    """The six smallest eigenvalues of the normalised Laplacian (self-loops ignored)."""
    res, _ = _social_normalized(spark, folder)
    return eigenvalue_rows(spark, res.values)


def spectral_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex's coordinates in the eight smallest Laplacian eigenvectors."""
    return _social_spectrum(spark, folder).embedding


def normalized_spectral_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Six normalised-Laplacian eigenvector coordinates per vertex, scaled by 1/sqrt(degree)."""
    _, scaled = _social_normalized(spark, folder)
    return scaled


def eigengaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between successive smallest Laplacian eigenvalues of the friendship graph."""
    spec = _social_spectrum(spark, folder)
    return S.gap_rows(spark, spec.values)


def suggested_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """A cluster count for the friendship graph: the idx >= 2 with the largest eigengap."""
    spec = _social_spectrum(spark, folder)
    schema = T.StructType([T.StructField("suggested_k", T.IntegerType())])
    return spark.createDataFrame([(S.suggest_k(spec.values),)], schema)


def embedding_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """k-means (k = 6) on the eight-dimensional Laplacian embedding of the friendship graph."""
    spec = _social_spectrum(spark, folder)
    return S.cluster_embedding(spec.embedding, SOCIAL_CLUSTERS)


def circle_partition_agreement(spark: SparkSession, folder: str, clusters: int = SOCIAL_CLUSTERS) -> DataFrame:
    """Declared circles against normalised spectral communities: contingency counts and ARI.

    Communities come from normalised spectral clustering of the whole friendship graph into
    ``clusters`` groups; only members in both are compared. The solver's work grows with
    ``clusters``, so it is a setting and not the number of circles, which grows with the
    data: with fewer clusters than circles, each cluster holds several circles and the
    index is lower.
    """
    circles = resolve_labels(read_table(spark, folder, "member_circles"))
    found = S.cluster_embedding(_social_normalized(spark, folder, clusters)[1], clusters)
    table = contingency(
        circles.select(F.col("vertex_id").alias("id"), "circle"), found, a_label="circle", b_label="cluster"
    ).withColumnRenamed("a", "circle").withColumnRenamed("b", "cluster")
    ari = adjusted_rand_index(table.withColumnRenamed("circle", "a").withColumnRenamed("cluster", "b"))
    return table.crossJoin(F.broadcast(ari)).select(
        "circle", F.col("cluster").cast("long").alias("cluster"), F.col("n").alias("members"), "ari"
    )


def dataset_graph(spark: SparkSession, folder: str, dataset: str) -> G.Graph:
    """One dataset's graph after its low-degree cut, stored for the jobs that share it."""

    def cut() -> G.Graph:
        lines = read_table(spark, folder, "edge_file_lines").filter(F.col("dataset") == dataset)
        graph = G.stored(G.undirected_graph(read_edge_files(lines)))
        limit = PARTITION_SETTINGS[dataset][2]
        return graph if limit is None else G.stored(G.prune_low_degree(graph, limit)[0])

    return _once((_version(spark, folder, "edge_file_lines"), folder, dataset, "graph"), cut)


def _dataset_spectrum(spark: SparkSession, folder: str, dataset: str) -> S.Spectrum:
    key = (_version(spark, folder, "edge_file_lines"), folder, dataset, "laplacian")
    return _once(key, lambda: S.laplacian_spectrum(dataset_graph(spark, folder, dataset), PARTITION_SETTINGS[dataset][1]))


def _dataset_normalized(spark: SparkSession, folder: str, dataset: str):
    key = (_version(spark, folder, "edge_file_lines"), folder, dataset, "normalized")
    return _once(key, lambda: S.normalized_spectrum(dataset_graph(spark, folder, dataset), PARTITION_SETTINGS[dataset][0]))


def datasets(spark: SparkSession, folder: str) -> list[str]:
    present = {r["dataset"] for r in read_table(spark, folder, "edge_file_lines").select("dataset").distinct().collect()}
    if unknown := present - PARTITION_SETTINGS.keys():
        raise ValueError(f"no partition settings for {sorted(map(str, unknown))}")
    return [d for d in PARTITION_SETTINGS if d in present]


def eigengap_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: the smallest Laplacian eigenvalues of the pruned graph, gaps, and the suggested count."""
    rows = []
    present = datasets(spark, folder)
    spectra = side_by_side(spark, lambda dataset: _dataset_spectrum(spark, folder, dataset), present)
    for dataset, values in zip(present, [spectrum.values for spectrum in spectra]):
        best = S.suggest_k(values)
        gaps = dict(S.eigengaps(values))
        for i, v in enumerate(values):
            idx = i + 1
            rows.append((dataset, idx, float(v), gaps.get(idx), idx == best))
    schema = "dataset string, idx int, eigenvalue double, gap double, suggested boolean"
    return spark.createDataFrame(rows, schema)


def _partition(spark: SparkSession, folder: str, method: str) -> DataFrame:
    present = datasets(spark, folder)
    labels = side_by_side(spark, lambda dataset: dataset_labels(spark, folder, dataset, method), present)
    parts = [found.select(F.lit(dataset).alias("dataset"), "id", "cluster") for dataset, found in zip(present, labels)]
    return reduce(DataFrame.unionByName, parts)


def dataset_labels(spark: SparkSession, folder: str, dataset: str, method: str) -> DataFrame:
    """Vertex labels of one dataset's pruned graph; solves are shared within a session."""
    k = PARTITION_SETTINGS[dataset][0]
    if method == "spectral":
        return S.cluster_embedding(_dataset_spectrum(spark, folder, dataset).embedding, k)
    if method == "normalized":
        return S.cluster_embedding(_dataset_normalized(spark, folder, dataset)[1], k)
    if method == "power_iteration":
        return S.power_iteration_clustering(dataset_graph(spark, folder, dataset), k)
    raise ValueError(method)


def spectral_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: prune, embed by the smallest Laplacian eigenvectors, k-means; vertex labels."""
    return _partition(spark, folder, "spectral")


def normalized_spectral_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: normalised spectral clustering with k components; vertex labels."""
    return _partition(spark, folder, "normalized")


def power_iteration_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: power iteration clustering (unit weights, 60 iterations, random start)."""
    return _partition(spark, folder, "power_iteration")


def partition_methods_comparison(spark: SparkSession, folder: str, dataset: str = COMPARISON_DATASET) -> DataFrame:
    """All three methods on one pruned graph: cluster sizes per method and pairwise ARI.

    Rows with ``other`` null give a method's cluster sizes; rows with ``other`` set give
    the contingency count of one label pair and the pair's adjusted Rand index.
    """
    methods = ["spectral", "normalized", "power_iteration"]
    found = side_by_side(spark, lambda method: dataset_labels(spark, folder, dataset, method).persist(), methods)
    labels = dict(zip(methods, found))
    out = []
    for m, lab in labels.items():
        out.append(
            lab.groupBy("cluster").agg(F.count(F.lit(1)).alias("vertices")).select(
                F.lit(m).alias("method"),
                F.lit(None).cast("string").alias("other"),
                F.col("cluster").cast("long").alias("cluster"),
                F.lit(None).cast("long").alias("other_cluster"),
                "vertices",
                F.lit(None).cast("double").alias("ari"),
            )
        )
    names = list(labels)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            clustered = [labels[m].filter("cluster is not null") for m in (a, b)]
            table = contingency(*clustered, a_label="cluster", b_label="cluster")
            ari = adjusted_rand_index(table).select("ari")
            out.append(
                table.crossJoin(F.broadcast(ari)).select(
                    F.lit(a).alias("method"),
                    F.lit(b).alias("other"),
                    F.col("a").cast("long").alias("cluster"),
                    F.col("b").cast("long").alias("other_cluster"),
                    F.col("n").alias("vertices"),
                    "ari",
                )
            )
    return reduce(DataFrame.unionByName, out).select(F.lit(dataset).alias("dataset"), "*")
