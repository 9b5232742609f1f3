"""Streaming jobs over files that arrive one at a time, with a restart in between.

The feed lines here are made up for the test: in-order bits and items written as small
Parquet files into a fresh temporary folder.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_frames_match, spark_rows
from streamgraph.operators import dgim
from streamgraph.operators.decay import decayed_counts, rank_within
from streamgraph.operators.sequence import with_age, with_sequence
from streamgraph.plans.streams import CsvDecayStreamJob, item_decay_stream
from streamgraph.sources.event_csv import LOG_LINES_SCHEMA, read_event_log
from streamgraph.sources.lines import BIT_LINES_SCHEMA, ITEM_LINES_SCHEMA, parse_bit_lines, parse_item_lines, read_item_stream
from streamgraph.streaming.jobs import DecayStreamJob, DgimStreamJob, file_stream

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)


def _bit_rows(n=900, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        channel = rng.choice(["bits-a", "bits-b", "bits-c"])
        stamp = (BASE + dt.timedelta(seconds=i)).strftime("%Y-%m-%d %H:%M:%S")
        bit = rng.choice(["0", "1", "1", "x"]) if i % 97 else "1"
        value = f"{bit},{stamp}" if i % 101 else "broken line"
        rows.append((i + 1, channel, value))
    return rows


def _write_parts(spark, rows, schema, folder, name, parts):
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}-{p:03d}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _dgim_table(spark, rows, keys, n=50, k=40):
    bits = parse_bit_lines(spark.createDataFrame(rows, BIT_LINES_SCHEMA)).filter(F.col("timestamp").isNotNull())
    counted = dgim.with_ones_so_far(with_sequence(bits.select(*keys, "line_no", "timestamp", "bit"), keys, ["timestamp", "line_no"]), keys)
    snaps = dgim.snapshots_of(counted, keys, None)
    est = dgim.estimate(dgim.sketch_buckets(counted, snaps, keys, n), snaps, keys, k)
    return est.select(*keys, F.col("as_of_seq").alias("rows"), "estimate")


@pytest.mark.parametrize("keys", [("channel",), ()])
def test_dgim_stream_across_batches_and_restart(spark, tmp_path, keys):
    rows = _bit_rows()
    src = str(tmp_path / "src")
    _write_parts(spark, rows[:400], BIT_LINES_SCHEMA, src, "part-a", 3)
    job = DgimStreamJob(spark, str(tmp_path / "job"), keys=keys, n=50, k=40)
    job.run(parse_bit_lines(_stream(spark, src, BIT_LINES_SCHEMA)))
    # A restart with the same folders picks up only the new files.
    _write_parts(spark, rows[400:], BIT_LINES_SCHEMA, src, "part-b", 4)
    again = DgimStreamJob(spark, str(tmp_path / "job"), keys=keys, n=50, k=40)
    again.run(parse_bit_lines(_stream(spark, src, BIT_LINES_SCHEMA)))
    assert len(again.snapshots.batches()) == 7
    assert_frames_match(spark_rows(again.latest_estimates()), spark_rows(_dgim_table(spark, rows, list(keys))))


def test_dgim_stream_replayed_batch_is_idempotent(spark, tmp_path):
    rows = _bit_rows(300)
    batch = parse_bit_lines(spark.createDataFrame(rows, BIT_LINES_SCHEMA))
    job = DgimStreamJob(spark, str(tmp_path / "job"), keys=("channel",), n=50, k=40)
    job.process(batch, 0)
    first = spark_rows(job.latest())
    job.process(batch, 0)
    assert_frames_match(spark_rows(job.latest()), first)


def test_item_decay_stream_matches_table(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for i in range(700):
        stamp = (BASE + dt.timedelta(seconds=i)).strftime("%Y-%m-%d %H:%M:%S.%f")
        rows.append((i + 1, f"{rng.choice(['A', 'B', 'C', 'a', ' A', ''])},{stamp}"))
    src = str(tmp_path / "src")
    _write_parts(spark, rows, ITEM_LINES_SCHEMA, src, "part", 1)
    job = DecayStreamJob(spark, str(tmp_path / "job"), keys=(), item="item", c=0.01, threshold=0.5)
    job.run(parse_item_lines(_stream(spark, src, ITEM_LINES_SCHEMA)))
    items = parse_item_lines(spark.createDataFrame(rows, ITEM_LINES_SCHEMA))
    seqd = with_age(with_sequence(items.filter(F.col("timestamp").isNotNull()), [], ["timestamp", "line_no"]))
    want = rank_within(decayed_counts(seqd, [], "item", 0.01, 0.5), [], "item", "weight").select("item", "weight", "rank")
    assert_frames_match(spark_rows(job.latest_ranked()), spark_rows(want))


def test_late_rows_dropped_against_stored_mark(spark, tmp_path):
    # Made-up one-row batches at 10:00, 11:00, 12:00 and then 01:00 the same day.
    times = ["10:00:00", "11:00:00", "12:00:00", "01:00:00"]
    for late, expected in (("keep", 4), ("drop", 3)):
        job = DgimStreamJob(spark, str(tmp_path / f"job-{late}"), keys=("channel",), n=50, k=40, late=late)
        for i, t in enumerate(times):
            batch = parse_bit_lines(spark.createDataFrame([(i + 1, "c", f"1,2026-03-02 {t}")], BIT_LINES_SCHEMA))
            job.process(batch, i)
        assert job.latest_estimates().first()["rows"] == expected


def test_tables_of_one_file_and_of_parts_stream_alike(spark, tmp_path):
    rows = _bit_rows(120)
    frame = spark.createDataFrame(rows, BIT_LINES_SCHEMA)
    frame.repartition(3, "line_no").write.parquet(str(tmp_path / "parts/bit_lines.parquet"))
    frame.coalesce(1).write.parquet(str(tmp_path / "whole"))
    (tmp_path / "single").mkdir()
    next((tmp_path / "whole").glob("part-*")).rename(tmp_path / "single/bit_lines.parquet")
    found = []
    for folder in ("parts", "single"):
        job = DgimStreamJob(spark, str(tmp_path / f"job-{folder}"), keys=("channel",), n=50, k=40)
        job.run(parse_bit_lines(file_stream(spark, str(tmp_path / folder), "bit_lines", BIT_LINES_SCHEMA)))
        found.append(job)
    assert_frames_match(spark_rows(found[0].latest_estimates()), spark_rows(found[1].latest_estimates()))
    # Made-up later lines in one more part file are counted once.
    late = [(1000 + i, "bits-a", f"1,2026-03-03 00:00:{i:02d}") for i in range(5)]
    spark.createDataFrame(late, BIT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "parts/bit_lines.parquet"))
    before = found[0].latest_estimates().filter("channel = 'bits-a'").first()["rows"]
    found[0].run(parse_bit_lines(file_stream(spark, str(tmp_path / "parts"), "bit_lines", BIT_LINES_SCHEMA)))
    assert found[0].latest_estimates().filter("channel = 'bits-a'").first()["rows"] == before + 5


def test_text_streams_feed_both_jobs(spark, tmp_path):
    # Made-up lines as a text source sends them, without line numbers.
    lines = [(f"{'1' if i % 3 else '0'},2026-03-02 10:00:{i:02d}",) for i in range(30)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.text(str(tmp_path / "text"))
    ones = DgimStreamJob(spark, str(tmp_path / "ones"), keys=(), n=50, k=40)
    ones.run(read_item_stream(spark, path=str(tmp_path / "text")))
    assert ones.latest_estimates().first()["rows"] == 30
    items = DecayStreamJob(spark, str(tmp_path / "items"), c=0.0)
    items.run(read_item_stream(spark, path=str(tmp_path / "text")))
    assert [(r.item, r.weight) for r in items.latest_ranked().orderBy("rank").collect()] == [("1", 20.0), ("0", 10.0)]


def test_stream_resumes_from_its_folder_and_names_its_result(spark, tmp_path):
    # Made-up items in two part files, the second added after the first run.
    def add(first, items):
        rows = [(first + i, f"{item},2026-03-02 10:00:{first + i:02d}") for i, item in enumerate(items)]
        spark.createDataFrame(rows, ITEM_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "item_lines.parquet"))

    for first, items, want in ((0, "AAB", {"A": 2, "B": 1}), (3, "BBC", {"A": 2, "B": 3, "C": 1})):
        add(first, items)
        found = item_decay_stream(spark, str(tmp_path), str(tmp_path / "job")).collect()
        assert {r.item: round(r.weight) for r in found} == want
    job = DecayStreamJob(spark, str(tmp_path / "named"), c=0.0, view="newest_items")
    job.run(parse_item_lines(file_stream(spark, str(tmp_path), "item_lines", ITEM_LINES_SCHEMA)))
    assert spark.sql("SELECT item FROM newest_items WHERE rank = 1").first()["item"] == "B"


def test_faded_items_leave_an_empty_snapshot(spark, tmp_path):
    job = DecayStreamJob(spark, str(tmp_path / "job"), c=0.9, threshold=0.5)
    for batch_id, item in enumerate(["A", None]):
        rows = [(i, item, BASE + dt.timedelta(seconds=i + 10 * batch_id)) for i in range(3)]
        job.process(spark.createDataFrame(rows, "line_no long, item string, timestamp timestamp"), batch_id)
        assert job.latest_ranked().count() == (batch_id == 0)


def test_csv_lines_wait_for_their_header(spark, tmp_path):
    # Made-up event file whose header arrives after its first rows, then more rows.
    job = CsvDecayStreamJob(spark, str(tmp_path / "job"), keys=(), item="event", order=("timestamp", "file_name", "line_no"), arrival="line_no", c=0.0)
    parts = [[(2, "A,2026-03-02 10:00:01")], [(1, "event,timestamp"), (3, "bad")], [(4, "A,2026-03-02 10:00:02")]]
    for batch_id, part in enumerate(parts):
        job.process(spark.createDataFrame([("f.csv", n, line) for n, line in part], LOG_LINES_SCHEMA), batch_id)
    assert [(r.event, r.weight) for r in job.latest_ranked().collect()] == [("A", 2.0)]
    assert [r.line for r in job.rejects.read_all().collect()] == ["bad"]


def test_csv_files_stream(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_text("event,timestamp\nA,2026-03-02 10:00:01\nbroken\n")
    query = read_event_log(spark, str(tmp_path / "csv"), streaming=True).writeStream.format("memory").queryName("csv_events")
    query.trigger(availableNow=True).start().awaitTermination()
    assert [(r.event, r.line_no) for r in spark.table("csv_events").collect()] == [("A", 2)]
