"""Sketches in Spark's state store equal those of one pass over a table. All rows are made up."""

import datetime as dt
import random

from oracle import assert_frames_match, check_against_sql, spark_rows
from pyspark.sql import functions as F

from streamgraph.operators import dgim
from streamgraph.operators.sequence import with_sequence
from streamgraph.plans import streams
from streamgraph.plans.feeds import DGIM_ESTIMATE_SQL
from streamgraph.streaming.keyed_state import StateStoreDgimJob, partial_windows

SCHEMA = "channel string, line_no long, timestamp timestamp, bit boolean"
BASE = dt.datetime(2026, 3, 2, 10)


def test_bucket_ends_equal_the_layout(spark):
    rows = dgim.bucket_layout(spark.range(70).withColumnRenamed("id", "m")).collect()
    assert sorted(map(tuple, rows)) == sorted((m, *bucket) for m in range(70) for bucket in dgim.bucket_ends(m))


def test_restart_and_a_silent_key(spark, tmp_path):
    rng = random.Random(3)
    # Times tie, one key is null, and "early" sends nothing after the first file.
    rows = [(rng.choice(["busy", "busy", "early", None]), i, BASE + dt.timedelta(seconds=i // 3), rng.random() < 0.6) for i in range(600)]
    rows = [r for r in rows if r[0] != "early" or r[1] < 200] + [("busy", 600, None, True)]
    for part in range(3):
        some = [r for r in rows if part * 200 <= r[1] < part * 200 + 200 or (part == 2 and r[1] == 600)]
        rng.shuffle(some)
        spark.createDataFrame(some, SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"src/part-{part}"))
        job = StateStoreDgimJob(spark, str(tmp_path / "job"), n=50, k=40)
        job.run(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "src/*")))
    assert job.snapshots.read(2).filter("channel = 'early'").count() == 0
    timed = spark.createDataFrame(rows, SCHEMA).filter("timestamp is not null")
    counted = dgim.with_ones_so_far(with_sequence(timed, ["channel"], ["timestamp", "line_no"]), ["channel"])
    snapshots = dgim.snapshots_of(counted, ["channel"], None)
    wanted = dgim.estimate(dgim.sketch_buckets(counted, snapshots, ["channel"], 50), snapshots, ["channel"], 40)
    wanted = wanted.select("channel", F.col("as_of_seq").alias("rows"), "estimate").filter("channel is not null")
    assert_frames_match(spark_rows(job.latest_estimates().filter("channel is not null")), spark_rows(wanted))
    unnamed = job.snapshots.read(2).filter("channel is null").select("rows").distinct().collect()
    assert [r.rows for r in unnamed] == [sum(r[0] is None for r in rows)]


def test_a_busy_key_sends_only_its_window(spark):
    rows = spark.range(20_000).selectExpr("'a' channel", "id line_no", f"timestamp '{BASE}' timestamp", "id % 2 = 0 bit").coalesce(1)
    parts = partial_windows(rows, ["channel"], 10).collect()
    assert sum(p.n_rows for p in parts) == 20_000 and sum(p.n_ones for p in parts) == 10_000
    assert all(len(p.bits) == 10 for p in parts)


def test_job_equals_sql(spark, small_dir):
    check_against_sql(streams.state_store_estimates(spark, small_dir), DGIM_ESTIMATE_SQL, small_dir)
