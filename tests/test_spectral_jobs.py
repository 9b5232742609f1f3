"""Spectral jobs on the small tables, checked against a dense solver and by their laws."""

from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from streamgraph.operators import graph as G
from streamgraph.plans import spectral_jobs as J
from streamgraph.plans.graph import member_circle_labels, social_graph


def _dense(entries):
    e = entries.toPandas()
    ids = np.unique(np.concatenate([e.i.to_numpy(), e.j.to_numpy()]))
    m = np.zeros((len(ids), len(ids)))
    m[np.searchsorted(ids, e.i), np.searchsorted(ids, e.j)] = e.value
    return ids, m


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_laplacian_eigenvalues_and_embedding(spark, folder):
    g = social_graph(spark, folder)
    ids, m = _dense(G.laplacian(g))
    dmax = G.neighbour_counts(g).agg(F.max("d")).first()[0]
    vals = [r["eigenvalue"] for r in J.laplacian_eigenvalues(spark, folder).orderBy("idx").collect()]
    assert vals == pytest.approx(np.linalg.eigvalsh(m)[:8], abs=1e-6 * 2 * dmax)
    emb = J.spectral_embedding(spark, folder).toPandas().set_index("id").loc[ids]
    v = np.array(emb["vector"].tolist())
    assert np.abs(v.T @ v - np.eye(8)).max() < 1e-6
    rayleigh = np.diag(v.T @ m @ v)
    assert np.linalg.norm(m @ v - v * rayleigh, axis=0).max() <= 1e-5 * 2 * dmax


def test_normalized_eigenvalues(spark, folder):
    g = social_graph(spark, folder)
    _, m = _dense(G.normalized_laplacian(g))
    vals = [r["eigenvalue"] for r in J.normalized_laplacian_eigenvalues(spark, folder).orderBy("idx").collect()]
    assert vals == pytest.approx(np.linalg.eigvalsh(m)[:6], abs=2e-6)
    assert all(-1e-9 <= v <= 2 + 1e-9 for v in vals)


def test_gaps_and_suggestion_agree(spark, folder):
    gaps = {r["idx"]: r["gap"] for r in J.eigengaps(spark, folder).collect()}
    assert sorted(gaps) == list(range(1, 8))
    k = J.suggested_cluster_count(spark, folder).first()["suggested_k"]
    best = max(g for i, g in gaps.items() if i >= 2)
    assert gaps[k] == pytest.approx(best, abs=1e-6)


def test_partition_labels_are_smallest_member_ids(spark, folder):
    labels = J.power_iteration_partition(spark, folder)
    bad = labels.groupBy("dataset", "cluster").agg(F.min("id").alias("m")).filter(F.col("m") != F.col("cluster"))
    assert bad.count() == 0
    assert labels.select("dataset").distinct().count() == 3


def test_circles_are_compared_with_the_asked_number_of_clusters(spark, folder):
    table = J.circle_partition_agreement(spark, folder, clusters=4).cache()
    assert table.select("cluster").distinct().count() <= 4
    assert table.select("ari").distinct().count() == 1
    in_both = member_circle_labels(spark, folder).join(social_graph(spark, folder).vertices, F.col("vertex_id") == F.col("id"))
    assert table.agg(F.sum("members")).first()[0] == in_both.count()


def test_dataset_graph_is_read_from_stored_tables_and_not_parsed_again(spark, folder):
    graph = J.dataset_graph(spark, folder, "coauthor")
    assert not [f for f in graph.edges.inputFiles() + graph.vertices.inputFiles() if "edge_file_lines" in f]
    lines = J.read_table(spark, folder, "edge_file_lines").filter("dataset = 'coauthor'")
    parsed, _ = G.prune_low_degree(G.undirected_graph(J.read_edge_files(lines)), J.PARTITION_SETTINGS["coauthor"][2])
    assert sorted(graph.edges.collect()) == sorted(parsed.edges.collect())
    assert sorted(graph.vertices.collect()) == sorted(parsed.vertices.collect())


def test_datasets_are_partitioned_at_once(spark, folder, monkeypatch):
    together = Barrier(3, timeout=60)

    def labels(spark, folder, dataset, method):
        together.wait()
        return spark.createDataFrame([(len(dataset), 1)], "id long, cluster long")

    monkeypatch.setattr(J, "dataset_labels", labels)
    found = J.spectral_partition(spark, folder).collect()
    assert [(r.dataset, r.id) for r in found] == [("friends", 7), ("coauthor", 8), ("proteins", 8)]
