"""Hand-sized cases and brute-force checks of the operators on rows built here."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamgraph.operators import dgim
from streamgraph.operators import graph as G
from streamgraph.operators.decay import decayed_counts, merge_decayed_counts, top_items
from streamgraph.operators.sequence import late_flags, trailing_count, with_age, with_sequence
from streamgraph.operators.topk_history import exact_top_k_history, top_k_history

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)


def bits_frame(spark, text, key="s"):
    rows = [(key, i + 1, BASE + dt.timedelta(seconds=i), ch == "1") for i, ch in enumerate(text)]
    return spark.createDataFrame(rows, "channel string, line_no long, timestamp timestamp, bit boolean")


def sketch(spark, text, n=1000, k=None):
    rows = with_sequence(bits_frame(spark, text), ["channel"], ["timestamp", "line_no"])
    counted = dgim.with_ones_so_far(rows, ["channel"])
    snaps = dgim.snapshots_of(counted, ["channel"], None)
    buckets = dgim.sketch_buckets(counted, snaps, ["channel"], n)
    pairs = sorted((r["bucket_size"], r["age"]) for r in buckets.collect())
    est = None
    if k is not None:
        est = dgim.estimate(buckets, snaps, ["channel"], k).first()["estimate"]
    return pairs, est


def test_dgim_eight_ones_merge_fully(spark):
    pairs, est = sketch(spark, "11111111", k=8)
    assert sorted(pairs, key=lambda p: p[1]) == [(1, 0), (1, 1), (2, 2), (4, 4)]
    assert est == 6


def test_dgim_with_zeros(spark):
    pairs, est = sketch(spark, "1011011101", k=10)
    assert sorted(pairs, key=lambda p: p[1]) == [(1, 0), (2, 2), (4, 4)]
    assert est == 5


def test_dgim_window_edge_and_empty(spark):
    assert sketch(spark, "1000", k=3)[1] == 0
    assert sketch(spark, "1000", k=4)[1] == 1
    assert sketch(spark, "0000", k=4) == ([], 0)


def test_dgim_error_bound_on_random_streams(spark):
    rng = random.Random(7)
    rows = []
    for s in range(6):
        p = rng.choice([0.05, 0.3, 0.7, 0.95])
        for i in range(rng.randint(50, 400)):
            rows.append((f"c{s}", i + 1, BASE + dt.timedelta(seconds=i), rng.random() < p))
    df = spark.createDataFrame(rows, "channel string, line_no long, timestamp timestamp, bit boolean")
    counted = dgim.with_ones_so_far(with_sequence(df, ["channel"], ["timestamp", "line_no"]), ["channel"])
    snaps = dgim.snapshots_of(counted, ["channel"], 7)
    est = dgim.estimate(dgim.sketch_buckets(counted, snaps, ["channel"], 40), snaps, ["channel"], 30)
    exact = dgim.exact_in_window(counted, snaps, ["channel"], 30, 7)
    checked = 0
    for r in est.join(exact, ["channel", "as_of_seq"]).collect():
        assert abs(r["estimate"] - r["exact"]) <= r["exact"] / 2
        if r["exact"] == 0:
            assert r["estimate"] == 0
        checked += 1
    assert checked > 50


def test_sequence_and_trailing_count_against_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        key = rng.choice("abc")
        ts = BASE + dt.timedelta(seconds=rng.randint(0, 50))  # many ties in time
        rows.append((key, i, ts, rng.random() < 0.4))
    rows += rows[:20]  # exact copies
    df = spark.createDataFrame(rows, "channel string, line_no long, timestamp timestamp, bit boolean")
    seqd = with_sequence(df, ["channel"], ["timestamp", "line_no"], num_partitions=5)
    got = trailing_count(seqd, ["channel"], "seq", "bit", 7, "ones", chunk=16).collect()
    expected = {}
    for key in "abc":
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(ordered):
            window = ordered[max(0, i - 6): i + 1]
            expected[(key, i + 1)] = (r[1], sum(x[3] for x in window), len(ordered))
    assert len(got) == len(rows)
    for r in got:
        line_no, ones, total = expected[(r["channel"], r["seq"])]
        assert r["line_no"] == line_no and r["ones"] == ones and r["stream_rows"] == total


def test_windows_longer_than_a_chunk(spark):
    rows = spark.range(1, 41).selectExpr("id AS seq", "id % 3 = 0 AS bit")
    got = {r["seq"]: r["ones"] for r in trailing_count(rows, [], "seq", "bit", 25, "ones", chunk=4).collect()}
    assert got == {i: i // 3 - max(i - 25, 0) // 3 for i in range(1, 41)}


def test_rows_are_shuffled_once_to_be_numbered(spark, capsys):
    rows = spark.range(2000).selectExpr("id % 3 AS key", "id")
    numbered = with_sequence(rows, ["key"], ["id"])
    numbered.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_decay_merge_decays_adds_then_prunes(spark):
    def batch(items):
        rows = [("s", i + 1, BASE + dt.timedelta(seconds=i), it) for i, it in enumerate(items)]
        df = spark.createDataFrame(rows, "stream_id string, event_seq long, timestamp timestamp, event string")
        return with_age(with_sequence(df, ["stream_id"], ["timestamp", "event_seq"]))

    state = decayed_counts(batch("ABA"), ["stream_id"], "event", c=0.5, threshold=0.3)
    merged = merge_decayed_counts(state, batch("CB"), ["stream_id"], "event", c=0.5, threshold=0.3)
    got = {r["event"]: r["weight"] for r in merged.collect()}
    assert got == pytest.approx({"B": 1.125, "C": 0.5, "A": 0.3125})


def test_top_items_ties_go_by_item(spark):
    weights = spark.createDataFrame([("s", "b", 2.0), ("s", "a", 2.0), ("s", "c", 3.0)], "stream_id string, event string, weight double")
    got = [(r["rank"], r["event"]) for r in top_items(weights, ["stream_id"], "event", k=2).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a")]


def _brute_history(rows, c, k, every, threshold):
    out = {}
    by_key = {}
    for key, seq, item in rows:
        by_key.setdefault(key, []).append((seq, item))
    for key, items in by_key.items():
        n = len(items)
        snaps = sorted({min(((s - 1) // every + 1) * every, n) for s, _ in items})
        for s in snaps:
            w = {}
            for seq, item in items:
                if seq <= s and item is not None:
                    w[item] = w.get(item, 0.0) + (1 - c) ** (s - seq)
            ranked = sorted(((-v, it) for it, v in w.items() if threshold is None or v >= threshold))[:k]
            for r, (negv, it) in enumerate(ranked, start=1):
                out[(key, s, r)] = (it, -negv)
    return out


@pytest.mark.parametrize("c,threshold", [(0.3, 0.2), (0.0, None), (1e-6, 0.5)])
def test_top_k_history_against_brute_force(spark, c, threshold):
    rng = random.Random(11)
    rows = []
    for key in ("k1", "k2"):
        n = rng.randint(20, 60)
        for seq in range(1, n + 1):
            rows.append((key, seq, rng.choice(["a", "b", "c", "d", "e", "f", None])))
    df = spark.createDataFrame(rows, "stream_id string, seq long, event string")
    df = df.join(df.groupBy("stream_id").agg(F.count(F.lit(1)).alias("stream_rows")), "stream_id")
    if c == 0.0:
        hist = exact_top_k_history(df, ["stream_id"], "event", k=3, every=4, group_blocks=3)
        got = {(r["stream_id"], r["as_of_seq"], r["rank"]): (r["event"], float(r["count"])) for r in hist.collect()}
    else:
        hist = top_k_history(df, ["stream_id"], "event", c=c, k=3, every=4, threshold=threshold, group_blocks=3)
        got = {(r["stream_id"], r["as_of_seq"], r["rank"]): (r["event"], r["weight"]) for r in hist.collect()}
    want = _brute_history(rows, c, 3, 4, threshold)
    assert set(got) == set(want)
    for key, (item, weight) in want.items():
        assert got[key][0] == item
        assert got[key][1] == pytest.approx(weight, rel=1e-9)


def test_late_flags_use_arrival_order(spark):
    # Made-up arrivals: the third row is two hours behind the first two.
    rows = [(1, BASE), (2, BASE + dt.timedelta(hours=1)), (3, BASE - dt.timedelta(hours=1, seconds=1)), (4, None)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp")
    got = {r["seq"]: r["late"] for r in late_flags(df, "seq", "ts", chunk=2).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False}


def _graph(spark, pairs):
    return G.undirected_graph(spark.createDataFrame(pairs, "src long, dst long"))


def test_duplicates_reversals_and_loops(spark):
    g = _graph(spark, [(1, 2), (2, 1), (1, 2), (2, 2)])
    assert sorted(tuple(r) for r in g.edges.collect()) == [(1, 2), (2, 2)]
    assert {r["id"]: r["degree"] for r in G.degrees(g).collect()} == {1: 1, 2: 3}
    lap = {(r["i"], r["j"]): r["value"] for r in G.laplacian(g).collect()}
    assert lap == {(1, 1): 1.0, (2, 2): 1.0, (1, 2): -1.0, (2, 1): -1.0}


def test_pruning_is_one_pass(spark):
    g = _graph(spark, [(0, 1), (0, 2), (0, 3)])
    pruned, report = G.prune_low_degree(g, 2)
    assert [tuple(r) for r in report.collect()] == [(0, 3, 0)]
    assert pruned.edges.count() == 0


def _dense(entries):
    rows = entries.collect()
    ids = sorted({r["i"] for r in rows} | {r["j"] for r in rows})
    pos = {v: i for i, v in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for r in rows:
        m[pos[r["i"]], pos[r["j"]]] += r["value"]
    return m
