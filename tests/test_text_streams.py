"""Streams of bare text lines and of CSV files against plain replays, with stops in between."""

from collections import Counter, defaultdict

import pytest

from oracle import check_against_sql, data_dir, duck
from streamgraph.plans import streams, text_streams
from streamgraph.plans.csv_events import READ_EVENT_CSV_SQL
from streamgraph.plans.feeds import READ_BIT_LINES_SQL
from streamgraph.sources.event_csv import LOG_LINES_SCHEMA


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [(streams.csv_late_rows, streams.CSV_LATE_ROWS_SQL), (streams.resumed_dgim_stream, streams.RESUMED_DGIM_SQL)],
    ids=["csv_late_rows", "resumed_dgim_stream"],
)
def test_job_matches_sql(spark, job, sql, scale):
    check_against_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_daily_ones_are_close_to_exact(spark, small_dir, tmp_path):
    found = text_streams.daily_ones(spark, small_dir, str(tmp_path / "job"), "ones").collect()
    rows = duck(small_dir).execute(f"SELECT CAST(timestamp AS DATE) AS day, item FROM ({READ_BIT_LINES_SQL}) WHERE timestamp IS NOT NULL ORDER BY timestamp, item").fetchall()
    last = {day: i + 1 for i, (day, _) in enumerate(rows)}
    assert {(r.day, r.k, r.lines) for r in found} == {(day, k, n) for day, n in last.items() for k in (900, 1000)}
    for r in found:
        exact = sum(item == "1" for _, item in rows[max(0, r.lines - r.k) : r.lines])
        assert abs(r.estimate - exact) <= exact / 2
    # The same folder again has nothing new to read, and answers alike.
    assert sorted(text_streams.daily_ones(spark, small_dir, str(tmp_path / "job"), "ones_again").collect()) == sorted(found)


def test_trending_by_file_equals_a_plain_replay(spark, small_dir):
    files = defaultdict(list)
    for name, _, time, event in duck(small_dir).execute(READ_EVENT_CSV_SQL).fetchall():
        files[name].append((time, event))
    weights, expected = Counter(), {}
    for number, name in enumerate(sorted(files), 1):
        lines = sorted(files[name])
        weights = Counter({event: w * (1 - 1e-6) ** len(lines) for event, w in weights.items()})
        for i, (_, event) in enumerate(lines, 1):
            weights[event] += (1 - 1e-6) ** (len(lines) - i)
        weights = Counter({event: w for event, w in weights.items() if w >= 0.5})
        for rank, (event, weight) in enumerate(sorted(weights.items(), key=lambda e: (-round(e[1], 9), e[0]))[:5], 1):
            expected[number, rank] = (event, pytest.approx(weight))
    assert {(r.batch, r.rank): (r.event, r.weight) for r in text_streams.trending_by_file(spark, small_dir).collect()} == expected


def test_late_csv_rows_do_not_depend_on_the_batches(spark, tmp_path):
    # Made-up files: line numbers restart in each, and some rows are hours behind.
    hours = {"a.csv": [1, 5, 3, 5], "b.csv": [4, 2, 6, 5], "c.csv": [1, 7]}
    lines = [(name, 1, "timestamp,event") for name in hours]
    lines += [(name, i, f"2026-03-02 {h:02d}:00:00,X") for name, times in hours.items() for i, h in enumerate(times, 2)]

    def dropped(job_name, batches):
        job = streams.CsvLateRowsJob(spark, str(tmp_path / job_name))
        for number, names in enumerate(batches):
            job = streams.CsvLateRowsJob(spark, str(tmp_path / job_name))
            job.process(spark.createDataFrame([line for line in lines if line[0] in names], LOG_LINES_SCHEMA), number)
        return sorted((r.file_name, r.line_no) for r in job.dropped.read_all().collect())

    assert dropped("one", [list(hours)]) == dropped("several", [[name] for name in hours]) == [("a.csv", 4), ("b.csv", 3), ("c.csv", 2)]
