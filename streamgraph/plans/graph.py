"""Jobs over the friendship graph, declared circles and edge-list files.

``social_edges`` is one undirected graph; ``member_circles`` labels its members;
``edge_file_lines`` holds three edge-list datasets in different dialects. ``*_SQL``
constants restate results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.operators import graph as G
from streamgraph.operators.evaluate import cluster_summary, label_fragments, name_variants, resolve_labels
from streamgraph.session import fresh_folder
from streamgraph.sources.edge_files import classified_lines, edge_line_rejects, read_edge_files
from streamgraph.sources.edge_import import EdgeImport
from streamgraph.sources.tables import read_table, write_split

MIN_DEGREE = 7
DATASET = ("dataset",)
# Per-dataset pruning limit and number of eigenpairs used by the partition jobs.
DATASET_SETTINGS = {"coauthor": (7, 20), "proteins": (7, 12), "friends": (None, 8)}


def _written(df: DataFrame, path: str | None, purpose: str) -> DataFrame:
    path = path or fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def social_graph(spark: SparkSession, folder: str) -> G.Graph:
    return G.undirected_graph(read_table(spark, folder, "social_edges"))


UNDIRECTED_SQL = "SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM social_edges"


def undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct undirected friendships, smaller id first, self-loops kept."""
    return social_graph(spark, folder).edges


DEGREES_SQL = f"""
WITH e AS ({UNDIRECTED_SQL})
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e) GROUP BY id
"""


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct friendships per member, a self-loop counting twice."""
    return G.degrees(social_graph(spark, folder))


PRUNED_VERTICES_SQL = f"""
WITH e AS ({UNDIRECTED_SQL}),
d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e) GROUP BY id),
k AS (SELECT id, degree FROM d WHERE degree >= 7),
ke AS (SELECT e.* FROM e JOIN k a ON a.id = e.src JOIN k b ON b.id = e.dst),
nd AS (SELECT id, count(*) AS n FROM (SELECT src AS id FROM ke UNION ALL SELECT dst AS id FROM ke) GROUP BY id)
SELECT k.id, k.degree, coalesce(nd.n, 0) AS new_degree FROM k LEFT JOIN nd USING (id)
"""


def pruned_vertices(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Members kept by the one-pass degree-7 cut, with degree before and after.

    They are written to ``table``, or a new scratch folder, and read back.
    """
    _, report = G.prune_low_degree(social_graph(spark, folder), MIN_DEGREE)
    return _written(report, table, "kept-vertices")


PRUNED_EDGES_SQL = f"""
WITH e AS ({UNDIRECTED_SQL}),
d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e) GROUP BY id),
k AS (SELECT id FROM d WHERE degree >= 7)
SELECT e.src, e.dst FROM e JOIN k a ON a.id = e.src JOIN k b ON b.id = e.dst
"""


def pruned_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges whose both members survive the one-pass degree-7 cut."""
    pruned, _ = G.prune_low_degree(social_graph(spark, folder), MIN_DEGREE)
    return pruned.edges


ADJACENCY_SQL = f"""
WITH e AS ({UNDIRECTED_SQL})
SELECT src AS i, dst AS j, 1.0 AS value FROM e
UNION ALL SELECT dst AS i, src AS j, 1.0 AS value FROM e WHERE src <> dst
"""


def adjacency_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Nonzero entries of the symmetric 0/1 adjacency matrix."""
    return G.adjacency(social_graph(spark, folder))


NEIGHBOURS_SQL = f"""
WITH e AS ({UNDIRECTED_SQL}),
v AS (SELECT src AS id FROM e UNION SELECT dst AS id FROM e),
nb AS (SELECT id, count(*) AS d FROM (SELECT src AS id FROM e WHERE src <> dst
        UNION ALL SELECT dst AS id FROM e WHERE src <> dst) GROUP BY id),
vd AS (SELECT v.id, coalesce(nb.d, 0) AS d FROM v LEFT JOIN nb USING (id))
"""

LAPLACIAN_SQL = NEIGHBOURS_SQL + """
SELECT id AS i, id AS j, CAST(d AS DOUBLE) AS value FROM vd
UNION ALL SELECT src, dst, -1.0 FROM e WHERE src <> dst
UNION ALL SELECT dst, src, -1.0 FROM e WHERE src <> dst
"""


def laplacian_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of ``L = D - A``: neighbour counts on the diagonal, -1 per ordered neighbour pair."""
    return G.laplacian(social_graph(spark, folder))


NORMALIZED_LAPLACIAN_SQL = NEIGHBOURS_SQL + """
, o AS (SELECT src AS i, dst AS j FROM e WHERE src <> dst UNION ALL SELECT dst, src FROM e WHERE src <> dst)
SELECT id AS i, id AS j, CASE WHEN d > 0 THEN 1.0 ELSE 0.0 END AS value FROM vd
UNION ALL SELECT o.i, o.j, -1.0 / sqrt(a.d * b.d) FROM o JOIN vd a ON a.id = o.i JOIN vd b ON b.id = o.j
"""


def normalized_laplacian_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of ``I - D^-1/2 A D^-1/2``, self-loops ignored."""
    return G.normalized_laplacian(social_graph(spark, folder))


NORMALIZED_NAME_SQL = "lower(regexp_replace(trim(nfc_normalize(circle)), '\\s+', ' ', 'g'))"

MEMBER_CIRCLE_LABELS_SQL = f"""
WITH c AS (SELECT vertex_id, {NORMALIZED_NAME_SQL} AS circle FROM member_circles)
SELECT vertex_id, min(circle) AS circle, count(DISTINCT circle) AS names
FROM c WHERE circle IS NOT NULL AND circle <> '' GROUP BY vertex_id
"""


def member_circle_labels(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """One clean circle label per member: the smallest normalised name, and the number of names.

    The labels are written to ``table``, or a new scratch folder, and read back.
    """
    return _written(resolve_labels(read_table(spark, folder, "member_circles")), table, "circle-labels")


CIRCLE_NAME_VARIANTS_SQL = f"""
WITH c AS (SELECT vertex_id, circle AS raw, {NORMALIZED_NAME_SQL} AS circle FROM member_circles
           WHERE circle IS NOT NULL)
SELECT circle, count(DISTINCT raw) AS spellings, count(DISTINCT vertex_id) AS members
FROM c WHERE circle <> '' GROUP BY circle
"""


def circle_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised circle: raw spellings that map to it and members declaring it."""
    return name_variants(read_table(spark, folder, "member_circles"))


CIRCLE_SUMMARY_SQL = f"""
WITH c AS (SELECT vertex_id, {NORMALIZED_NAME_SQL} AS circle FROM member_circles),
lab AS (SELECT vertex_id AS id, min(circle) AS circle FROM c WHERE circle IS NOT NULL AND circle <> ''
        GROUP BY vertex_id),
e AS ({UNDIRECTED_SQL}),
v AS (SELECT src AS id FROM e UNION SELECT dst AS id FROM e),
m AS (SELECT lab.* FROM lab JOIN v USING (id)),
x AS (SELECT e.src, e.dst, a.circle AS ca, b.circle AS cb FROM e
      LEFT JOIN m a ON a.id = e.src LEFT JOIN m b ON b.id = e.dst)
SELECT m.circle, count(*) AS vertices,
  (SELECT count(*) FROM x WHERE x.ca = m.circle AND x.cb = m.circle) AS internal_edges,
  (SELECT count(*) FROM x WHERE (x.ca = m.circle AND x.cb IS DISTINCT FROM m.circle)
      OR (x.cb = m.circle AND x.ca IS DISTINCT FROM m.circle)) AS cut_edges
FROM m GROUP BY m.circle
"""


def circle_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared circle: members in the graph, friendships inside it and across its border."""
    labels = resolve_labels(read_table(spark, folder, "member_circles"))
    return cluster_summary(social_graph(spark, folder), labels, label="circle", vertex="vertex_id")


def circle_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each declared circle holds together: its unconnected groups, by friendships inside it alone."""
    labels = resolve_labels(read_table(spark, folder, "member_circles"))
    return label_fragments(social_graph(spark, folder), labels, label="circle", vertex="vertex_id")


CIRCLE_SUGGESTIONS_SQL = f"""
WITH c AS (SELECT vertex_id, {NORMALIZED_NAME_SQL} AS circle FROM member_circles),
lab AS (SELECT vertex_id AS id, min(circle) AS circle FROM c WHERE circle IS NOT NULL AND circle <> ''
        GROUP BY vertex_id),
e AS ({UNDIRECTED_SQL}),
f AS (SELECT src AS id, dst AS friend FROM e WHERE src <> dst UNION ALL SELECT dst, src FROM e WHERE src <> dst),
v AS (SELECT f.id, lab.circle, count(*) AS votes FROM f JOIN lab ON lab.id = f.friend
      WHERE f.id NOT IN (SELECT id FROM lab) GROUP BY f.id, lab.circle)
SELECT id AS vertex_id, circle, votes, CAST(sum(votes) OVER (PARTITION BY id) AS BIGINT) AS labelled_friends
FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, circle) = 1
"""


def circle_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each member without a circle, the one that most of their friends declare.

    Ties go to the smallest name. Members none of whose friends declare a circle get no row.
    """
    labels = resolve_labels(read_table(spark, folder, "member_circles")).select("vertex_id", "circle")
    friends = G.adjacency(social_graph(spark, folder)).filter("i <> j").select(F.col("i").alias("vertex_id"), F.col("j").alias("friend"))
    # Members who need no suggestion leave first; votes are counted before they are ranked.
    undeclared = friends.join(labels, "vertex_id", "left_anti")
    votes = undeclared.join(labels.withColumnRenamed("vertex_id", "friend"), "friend").groupBy("vertex_id", "circle").agg(F.count(F.lit(1)).alias("votes"))
    best = F.min(F.struct((-F.col("votes")).alias("against"), "circle"))
    return votes.groupBy("vertex_id").agg(best.alias("best"), F.sum("votes").alias("labelled_friends")).select(
        "vertex_id", "best.circle", (-F.col("best.against")).alias("votes"), "labelled_friends"
    )


def _edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_file_lines")


# Accepted edge-file lines in SQL: trimmed, comments and blanks skipped, two signed 64-bit ids.
EDGE_LINES_SQL = r"""
WITH c AS (
  SELECT dataset, file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS clean,
         CASE dataset WHEN 'coauthor' THEN chr(9) WHEN 'friends' THEN ' ' WHEN 'proteins' THEN ',' END AS sep
  FROM edge_file_lines),
f AS (SELECT *, string_split(clean, sep) AS parts FROM c WHERE clean <> '' AND NOT starts_with(clean, '#')),
k AS (SELECT *, len(parts) = 2 AND regexp_full_match(parts[1], '-?[0-9]+') AND regexp_full_match(parts[2], '-?[0-9]+')
          AND try_cast(parts[1] AS BIGINT) IS NOT NULL AND try_cast(parts[2] AS BIGINT) IS NOT NULL AS ok
      FROM f)
"""

READ_EDGE_FILES_SQL = EDGE_LINES_SQL + """
SELECT dataset, file_name, line_no, CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst
FROM k WHERE coalesce(ok, false)
"""


def _split_edge_lines(spark: SparkSession, folder: str, tables: str | None) -> DataFrame:
    """Edges (a table per dataset) and rejected lines of all edge files, written in one pass."""
    lines = classified_lines(_edge_lines(spark, folder)).filter("kind <> 'skipped'")
    return write_split(lines, tables or fresh_folder(spark, "edge-files"), "kind", "dataset")


def read_edge_files_job(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Typed edges of headerless edge-list files in three dialects, with file and line.

    Below ``tables``, or a new scratch folder, ``kind=edge`` holds a table of edges for each
    dataset and ``kind=reject`` is the quarantine.
    """
    edges = _split_edge_lines(spark, folder, tables).filter("kind = 'edge'")
    return edges.select("dataset", "file_name", "line_no", "src", "dst")


EDGE_LINE_REJECTS_SQL = EDGE_LINES_SQL + "SELECT dataset, file_name, line_no, line FROM k WHERE NOT coalesce(ok, false)"


def edge_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: edge-file lines that are not blank, comments or two 64-bit ids."""
    return edge_line_rejects(_edge_lines(spark, folder))


def dataset_graphs(spark: SparkSession, folder: str) -> G.Graph:
    """One undirected graph per dataset, keyed by ``dataset``."""
    return G.undirected_graph(read_edge_files(_edge_lines(spark, folder)), DATASET)


DATASET_EDGES_SQL = READ_EDGE_FILES_SQL.replace(
    "SELECT dataset, file_name, line_no, CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst\nFROM k WHERE coalesce(ok, false)",
    """, a AS (SELECT dataset, CAST(parts[1] AS BIGINT) AS s, CAST(parts[2] AS BIGINT) AS d FROM k WHERE coalesce(ok, false))
SELECT DISTINCT dataset, least(s, d) AS src, greatest(s, d) AS dst FROM a""",
)


def dataset_undirected_edges(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Each dataset as a clean table of distinct undirected edges.

    Written below ``tables``, or a new scratch folder: ``edges`` holds a table for each
    dataset, ``lines`` the typed lines and the quarantine they came from.
    """
    tables = tables or fresh_folder(spark, "dataset-edges")
    lines = _split_edge_lines(spark, folder, f"{tables}/lines").filter("kind = 'edge'")
    written = write_split(G.undirected_graph(lines, DATASET).edges, f"{tables}/edges", "dataset")
    return written.select("dataset", "src", "dst")


EDGE_FILE_LOG_SQL = EDGE_LINES_SQL + """
, a AS (SELECT dataset, file_name, CAST(parts[1] AS BIGINT) AS s, CAST(parts[2] AS BIGINT) AS d FROM k WHERE coalesce(ok, false)),
e AS (SELECT dataset, min(file_name) AS file_name FROM a GROUP BY dataset, least(s, d), greatest(s, d)),
v AS (SELECT dataset, min(file_name) AS file_name FROM (SELECT dataset, file_name, s AS id FROM a UNION ALL SELECT dataset, file_name, d FROM a)
      GROUP BY dataset, id)
SELECT dataset, file_name,
  (SELECT count(*) FROM a WHERE a.dataset = l.dataset AND a.file_name = l.file_name) AS accepted,
  (SELECT count(*) FROM k WHERE NOT coalesce(ok, false) AND k.dataset = l.dataset AND k.file_name = l.file_name) AS rejected,
  count(*) - (SELECT count(*) FROM k WHERE k.dataset = l.dataset AND k.file_name = l.file_name) AS skipped,
  (SELECT count(*) FROM e WHERE e.dataset = l.dataset AND e.file_name = l.file_name) AS new_edges,
  (SELECT count(*) FROM v WHERE v.dataset = l.dataset AND v.file_name = l.file_name) AS new_vertices
FROM edge_file_lines l GROUP BY dataset, file_name
"""


def import_edge_files(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Import the edge files that ``tables`` does not hold yet, and report what each file added.

    Without ``tables`` all files go to a new scratch folder.
    """
    return EdgeImport(spark, tables or fresh_folder(spark, "edge-import")).run(_edge_lines(spark, folder))


def settings_table(spark: SparkSession) -> DataFrame:
    """The per-dataset pruning limits and component counts as a small table."""
    rows = [(name, lim, comps) for name, (lim, comps) in DATASET_SETTINGS.items()]
    return spark.createDataFrame(rows, "dataset string, min_degree int, n_components int")


DATASET_PRUNE_SUMMARY_SQL = EDGE_LINES_SQL + """
, a AS (SELECT dataset, CAST(parts[1] AS BIGINT) AS s, CAST(parts[2] AS BIGINT) AS d FROM k WHERE coalesce(ok, false)),
e AS (SELECT DISTINCT dataset, least(s, d) AS src, greatest(s, d) AS dst FROM a),
lim AS (SELECT * FROM (VALUES ('coauthor', 7), ('proteins', 7), ('friends', NULL)) t(dataset, min_degree)),
deg AS (SELECT dataset, id, count(*) AS degree FROM (SELECT dataset, src AS id FROM e UNION ALL SELECT dataset, dst FROM e)
        GROUP BY dataset, id),
kept AS (SELECT deg.* FROM deg LEFT JOIN lim USING (dataset) WHERE lim.min_degree IS NULL OR deg.degree >= lim.min_degree),
ke AS (SELECT e.* FROM e JOIN kept a ON a.dataset = e.dataset AND a.id = e.src JOIN kept b ON b.dataset = e.dataset AND b.id = e.dst),
nd AS (SELECT dataset, id, count(*) AS n FROM (SELECT dataset, src AS id FROM ke UNION ALL SELECT dataset, dst FROM ke)
       GROUP BY dataset, id),
kn AS (SELECT kept.dataset, kept.id, coalesce(nd.n, 0) AS n FROM kept LEFT JOIN nd USING (dataset, id))
SELECT l.dataset, CAST(l.min_degree AS INTEGER) AS min_degree,
  (SELECT count(*) FROM deg WHERE deg.dataset = l.dataset) AS vertices_before,
  (SELECT count(*) FROM kept WHERE kept.dataset = l.dataset) AS vertices_kept,
  (SELECT count(*) FROM e WHERE e.dataset = l.dataset) AS edges_before,
  (SELECT count(*) FROM ke WHERE ke.dataset = l.dataset) AS edges_kept,
  (SELECT count(*) FROM kn WHERE kn.dataset = l.dataset AND l.min_degree IS NOT NULL AND kn.n < l.min_degree) AS weak_kept,
  (SELECT count(*) FROM kn WHERE kn.dataset = l.dataset AND kn.n = 0) AS isolated_kept
FROM lim l WHERE l.dataset IN (SELECT dataset FROM e)
"""


def dataset_prune_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: vertices and edges before and after the one-pass cut, weak and isolated survivors."""
    graphs = dataset_graphs(spark, folder)
    limits = settings_table(spark).select("dataset", "min_degree")
    pruned, report = G.prune_low_degree(graphs, limits, DATASET)
    before_v = graphs.vertices.groupBy("dataset").agg(F.count(F.lit(1)).alias("vertices_before"))
    before_e = graphs.edges.groupBy("dataset").agg(F.count(F.lit(1)).alias("edges_before"))
    kept_e = pruned.edges.groupBy("dataset").agg(F.count(F.lit(1)).alias("edges_kept"))
    kept_v = report.join(limits, "dataset", "left").groupBy("dataset").agg(
        F.count(F.lit(1)).alias("vertices_kept"),
        F.count_if(F.col("min_degree").isNotNull() & (F.col("new_degree") < F.col("min_degree"))).alias("weak_kept"),
        F.count_if(F.col("new_degree") == 0).alias("isolated_kept"),
    )
    out = before_v.join(before_e, "dataset").join(limits, "dataset", "left")
    out = out.join(kept_v, "dataset", "left").join(kept_e, "dataset", "left")
    return out.select(
        "dataset",
        F.col("min_degree").cast("int"),
        "vertices_before",
        F.coalesce("vertices_kept", F.lit(0)).cast("long").alias("vertices_kept"),
        "edges_before",
        F.coalesce("edges_kept", F.lit(0)).cast("long").alias("edges_kept"),
        F.coalesce("weak_kept", F.lit(0)).cast("long").alias("weak_kept"),
        F.coalesce("isolated_kept", F.lit(0)).cast("long").alias("isolated_kept"),
    )


DATASET_GRAPH_PROFILE_SQL = READ_EDGE_FILES_SQL.replace(
    "SELECT dataset, file_name, line_no, CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst\nFROM k WHERE coalesce(ok, false)",
    """, a AS (SELECT dataset, CAST(parts[1] AS BIGINT) AS s, CAST(parts[2] AS BIGINT) AS d FROM k WHERE coalesce(ok, false)),
e AS (SELECT DISTINCT dataset, least(s, d) AS src, greatest(s, d) AS dst FROM a),
deg AS (SELECT dataset, id, count(*) AS degree FROM (SELECT dataset, src AS id FROM e UNION ALL SELECT dataset, dst FROM e)
        GROUP BY dataset, id)
SELECT dataset,
  (SELECT count(*) FROM a WHERE a.dataset = g.dataset) AS accepted_lines,
  (SELECT count(*) FROM e WHERE e.dataset = g.dataset) AS edges,
  (SELECT count(*) FROM e WHERE e.dataset = g.dataset AND e.src = e.dst) AS self_loops,
  count(*) AS vertices, min(degree) AS min_degree, max(degree) AS max_degree,
  count(*) FILTER (WHERE degree < 7) AS below_7
FROM deg g GROUP BY dataset""",
)


def dataset_graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: accepted lines, distinct edges, self-loops, vertices, degree range, vertices below 7."""
    accepted = read_edge_files(_edge_lines(spark, folder))
    graphs = G.undirected_graph(accepted, DATASET)
    lines = accepted.groupBy("dataset").agg(F.count(F.lit(1)).alias("accepted_lines"))
    edges = graphs.edges.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("edges"), F.count_if(F.col("src") == F.col("dst")).alias("self_loops")
    )
    deg = G.degrees(graphs, DATASET).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.min("degree").alias("min_degree"),
        F.max("degree").alias("max_degree"),
        F.count_if(F.col("degree") < MIN_DEGREE).alias("below_7"),
    )
    return lines.join(edges, "dataset").join(deg, "dataset").select(
        "dataset", "accepted_lines", "edges", "self_loops", "vertices", "min_degree", "max_degree", "below_7"
    )
