"""Core numbers, labels that spread, partition reports and trending alerts against plain recomputation."""

import random
from collections import Counter, defaultdict

import pytest

from oracle import duck
from streamgraph.operators.graph import adjacency, undirected_graph
from streamgraph.plans import trending_alerts


@pytest.fixture(scope="module")
def cliques(spark, tmp_path_factory):
    """Made-up edge file: six groups of six friends in a ring, and a member who only befriends itself."""
    lines = [f"{10 * g + a} {10 * g + b}" for g in range(6) for a in range(6) for b in range(a)]
    lines += [f"{10 * g} {10 * ((g + 1) % 6) + 1}" for g in range(6)] + ["99 99"]
    folder = str(tmp_path_factory.mktemp("cliques"))
    rows = [("friends", "friends/a.txt", i, line) for i, line in enumerate(lines, 1)]
    frame = spark.createDataFrame(rows, "dataset string, file_name string, line_no long, line string")
    frame.write.parquet(f"{folder}/edge_file_lines.parquet")
    return folder


def test_trending_changes_equal_a_plain_replay(spark, small_dir):
    rows = duck(small_dir).execute(
        "SELECT stream_id, CAST(timestamp AS DATE), event FROM event_log WHERE timestamp IS NOT NULL ORDER BY timestamp, event_seq"
    ).fetchall()
    batches = defaultdict(list)
    for feed, day, event in rows:
        batches[day, feed].append(event)
    weights, top, expected = defaultdict(Counter), defaultdict(set), set()
    for (day, feed), events in sorted(batches.items()):
        aged = Counter({e: w * (1 - 1e-6) ** len(events) for e, w in weights[feed].items()})
        for i, event in enumerate(events, 1):
            if event is not None:
                aged[event] += (1 - 1e-6) ** (len(events) - i)
        weights[feed] = Counter({e: w for e, w in aged.items() if w >= 0.5})
        now = {e for e, _ in sorted(weights[feed].items(), key=lambda e: (-e[1], e[0]))[:5]}
        expected |= {(feed, day, e, "entered") for e in now - top[feed]} | {(feed, day, e, "left") for e in top[feed] - now}
        top[feed] = now
    assert {tuple(r) for r in trending_alerts.daily_trending_changes(spark, small_dir).collect()} == expected
