"""Work per task and passes over the input, which must not grow with the table or the number of steps."""

from pyspark.sql import functions as F

from streamgraph.operators.sequence import late_flags
from streamgraph.operators.topk_history import top_k_agreement
from streamgraph.plans.csv_events import sequenced_csv_events
from streamgraph.plans.event_batches import clean_event_log
from streamgraph.plans.streams import stamped_lines
from streamgraph.plans.text_streams import trending_by_file
from streamgraph.streaming.jobs import StreamJob

ROWS = 400


def made_up_events(spark):
    time = F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id"))
    return spark.range(ROWS).select(F.col("id").alias("event_seq"), F.lit("feed").alias("stream_id"), time.alias("timestamp"), F.lit("AB").alias("event"))


def write_log_lines(spark, folder, files):
    """Made-up CSV event files, each with the same rows."""
    rows = [(name, 1, "timestamp,event") for name in files]
    rows += [(name, i + 2, f"2026-03-02 10:{i // 60:02d}:{i % 60:02d},X") for name in files for i in range(ROWS // len(files))]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/log_lines.parquet")


def test_late_rows_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr("streamgraph.session.TASK_ROWS", 10)
    flagged = late_flags(made_up_events(spark), "event_seq", "timestamp", chunk=5)
    assert flagged.rdd.getNumPartitions() > ROWS // 10
    assert flagged.filter("late").count() == 0 and flagged.count() == ROWS


def test_event_log_is_cleaned_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("streamgraph.session.TASK_ROWS", 10)
    made_up_events(spark).write.parquet(f"{tmp_path}/event_log.parquet")
    assert clean_event_log(spark, str(tmp_path), f"{tmp_path}/tables").count() == ROWS
    assert len(list((tmp_path / "tables" / "clean=true").glob("*.parquet"))) > ROWS // 20


def test_csv_rows_are_numbered_in_parts_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("streamgraph.session.TASK_ROWS", 10)
    write_log_lines(spark, tmp_path, ["a.csv"])
    numbered = sequenced_csv_events(spark, str(tmp_path))
    assert numbered.rdd.getNumPartitions() > ROWS // 20
    assert sorted(r.seq for r in numbered.collect()) == list(range(1, ROWS + 1))


def test_agreement_computes_each_list_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    lists = spark.createDataFrame([(10, 1, "X"), (10, 2, "Y")], "as_of_seq long, rank int, item string")
    exact = spark.createDataFrame([(10, 1, "X"), (10, 2, "Z"), (10, 3, "Y")], lists.schema)
    decayed = lists.mapInArrow(counted, lists.schema)
    found = top_k_agreement(decayed, exact, spark.createDataFrame([(10,), (20,)], "as_of_seq long"), (), "item")
    assert sorted(map(tuple, found.collect())) == [(10, 2, 1, 2, 3), (20, 0, 0, 0, 0)]
    assert computed.value == 2


def test_line_times_are_searched_once(spark, capsys):
    lines = spark.createDataFrame([("a.csv", 2, "X,2026-03-02 10:00:00")], "file_name string, line_no long, line string")
    stamped_lines(lines).explain("formatted")
    assert capsys.readouterr().out.count("regexp_extract(") == 1


def test_one_stream_takes_all_deliveries(spark, tmp_path, monkeypatch):
    started, start = [], StreamJob.start
    monkeypatch.setattr(StreamJob, "start", lambda job, *a, **kw: started.append(job) or start(job, *a, **kw))
    write_log_lines(spark, tmp_path, ["a.csv", "b.csv"])
    found = trending_by_file(spark, str(tmp_path), history="deliveries_in_one_stream").collect()
    assert sorted((r.batch, r.event, round(r.weight)) for r in found) == [(1, "X", ROWS // 2), (2, "X", ROWS)]
    assert len(started) == 1
