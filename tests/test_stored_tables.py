"""Jobs that write tables for others to read, import files run by run, and group what is connected."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from oracle import assert_frames_match, check_against_sql, data_dir, duck, spark_rows
from streamgraph.functions.text import normalize_code
from streamgraph.operators.components import connected_components
from streamgraph.operators.graph import undirected_graph
from streamgraph.plans import csv_events, event_batches, graph


def plain_groups(nodes, links):
    """Smallest node that each node reaches, by search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    group = {}
    for start in sorted(nodes):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in group:
                group[node] = start
                waiting += near[node]
    return group


def test_components_of_a_hub_and_a_long_chain(spark):
    rng = random.Random(2)
    chain = [rng.randrange(10**9) for _ in range(1500)]
    links = list(zip(chain, chain[1:], strict=False)) + [(-5, i) for i in range(10**10, 10**10 + 3000)] + [(7, 7), (-3, None)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [link for link in links if None not in link and link[0] != link[1]]
    assert found == plain_groups({n for link in real for n in link}, real)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_circle_fragments_equal_a_plain_search(spark, scale):
    folder = data_dir(scale)
    con = duck(folder)
    labels = dict(con.execute(f"SELECT vertex_id, circle FROM ({graph.MEMBER_CIRCLE_LABELS_SQL})").fetchall())
    edges = con.execute(graph.UNDIRECTED_SQL).fetchall()
    members = {v for edge in edges for v in edge if v in labels}
    group = plain_groups(members, [(a, b) for a, b in edges if labels.get(a, "") == labels.get(b)])
    expected = defaultdict(Counter)
    for member in members:
        expected[labels[member]][group[member]] += 1
    found = {r.circle: (r.vertices, r.fragments, r.largest) for r in graph.circle_fragments(spark, folder).collect()}
    assert found == {circle: (n.total(), len(n), max(n.values())) for circle, n in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [(event_batches.daily_replay, event_batches.DAILY_REPLAY_SQL), (graph.import_edge_files, graph.EDGE_FILE_LOG_SQL)],
    ids=["daily_replay", "import_edge_files"],
)
def test_job_matches_sql(spark, job, sql, scale):
    check_against_sql(job(spark, data_dir(scale)), sql, data_dir(scale), abs_=2e-6)


def test_edge_import_in_several_runs(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/edge_file_lines.parquet")
    # Cut into more files, whose names keep the order of the lines.
    lines = lines.withColumn("file_name", F.concat("file_name", F.lit("-"), F.floor(F.col("line_no") / 100).cast("string")))
    whole = graph.EdgeImport(spark, str(tmp_path / "once")).run(lines)
    cut = graph.EdgeImport(spark, str(tmp_path / "cut"))
    cut.run(lines.filter("file_name < 'friends'"))
    names = sorted(r.file_name for r in lines.filter("file_name >= 'friends'").select("file_name").distinct().collect())
    cut.run(lines.filter(F.col("file_name") < names[3]))
    parts = graph.EdgeImport(spark, str(tmp_path / "cut")).run(lines)
    assert_frames_match(spark_rows(parts), spark_rows(whole))
    assert cut.edges.read_all().count() == graph.dataset_undirected_edges(spark, small_dir).count()
    assert parts.count() == lines.select("dataset", "file_name").distinct().count()


def test_tables_can_be_read_back(spark, small_dir, tmp_path):
    events = csv_events.read_event_csv_job(spark, small_dir, str(tmp_path / "csv"))
    rejects = spark.read.parquet(str(tmp_path / "csv" / "accepted=false")).select("file_name", "line_no", "line")
    assert_frames_match(spark_rows(rejects), spark_rows(csv_events.event_csv_rejects_job(spark, small_dir)))
    assert spark.read.parquet(str(tmp_path / "csv" / "accepted=true")).count() == events.count()
    graph.dataset_undirected_edges(spark, small_dir, str(tmp_path / "edges"))
    for dataset in ("coauthor", "friends", "proteins"):
        assert spark.read.parquet(str(tmp_path / "edges" / "edges" / f"dataset={dataset}")).count() > 0
    rejects = spark.read.parquet(str(tmp_path / "edges" / "lines" / "kind=reject")).select("dataset", "file_name", "line_no", "line")
    assert_frames_match(spark_rows(rejects), spark_rows(graph.edge_line_rejects_job(spark, small_dir)))
    for job in (graph.member_circle_labels, graph.pruned_vertices):
        path = str(tmp_path / job.__name__)
        assert job(spark, small_dir, path).count() == spark.read.parquet(path).count() > 0


def test_event_codes_have_one_spelling(spark):
    codes = {"js": "JS", " Q\t": "Q", "\uff2a\uff33": "JS", "ab\u200b": "AB", "\u3000x\xa0": "X", "\xdf": "\xdf", "a b": "A B", "\x1ca": "\x1cA", "": "", None: None}
    found = spark.createDataFrame([(c,) for c in codes], "c string").select("c", normalize_code("c")).collect()
    assert {r[0]: r[1] for r in found} == codes


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_events(spark, scale, tmp_path):
    folder = data_dir(scale)
    clean = event_batches.clean_event_log(spark, folder, str(tmp_path / "log")).cache()
    quarantined = spark.read.parquet(str(tmp_path / "log" / "clean=false"))
    sequences = lambda df: {r.event_seq for r in df.select("event_seq").collect()}
    both = sequences(clean) | sequences(quarantined)
    assert clean.count() + quarantined.count() == len(both) == spark.read.parquet(f"{folder}/event_log.parquet").select("event_seq").distinct().count()
    # Codes that need no change are all there, as received.
    plain = {tuple(r) for r in duck(folder).execute(f"SELECT event_seq, stream_id, event FROM ({event_batches.PLAIN_EVENTS_SQL})").fetchall()}
    found = {(r.event_seq, r.stream_id, r.event) for r in clean.collect()}
    assert plain <= found and len(found) > len(plain)
    clean.coalesce(1).write.parquet(str(tmp_path / "again" / "event_log.parquet"))
    again = event_batches.clean_event_log(spark, str(tmp_path / "again"))
    assert again.exceptAll(clean).count() == 0 == clean.exceptAll(again).count()
