"""Readers over real files written here: CSV event files and gzip edge lists.

The file contents are made up for the test, including a byte-order mark, carriage
returns, quoted fields, a repeated header and malformed lines.
"""

import gzip

from pyspark.sql import functions as F

from streamgraph.plans.streams import CsvDecayStreamJob, stamped_lines
from streamgraph.sources.event_csv import csv_file_lines, event_csv_rejects, read_event_csv, read_event_log
from streamgraph.sources.numbered_text import text_lines


def test_csv_files_by_header_name(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes(
        "﻿timestamp,event\r\n2026-03-02T00:00:01,JS\r\n2026-03-02 00:00:02.5,\"UH\"\r\n".encode()
    )
    (folder / "b.csv").write_text(
        "event,origin,timestamp\nQX,web,2026-03-02 00:00:03\n,web,2026-03-02 00:00:04\n"
        "event,origin,timestamp\nAB,web,2026-02-30 00:00:05\n\nZZ,web,2026-03-02 00:00:06\n"
    )
    lines = csv_file_lines(spark, str(folder))
    ok = {(r["event"], r["timestamp"].second) for r in read_event_csv(lines).collect()}
    assert ok == {("JS", 1), ("UH", 2), ("QX", 3), ("ZZ", 6)}
    rejects = sorted(r["line_no"] for r in event_csv_rejects(lines).filter(F.col("file_name").endswith("b.csv")).collect())
    assert rejects == [3, 4, 5, 6]
    assert read_event_log(spark, str(folder)).count() == 4


def test_csv_lines_are_split_once(spark, capsys):
    lines = spark.createDataFrame([("a.csv", 1, "event,timestamp"), ("a.csv", 2, "X,2026-03-02 10:00:00")], "file_name string, line_no long, line string")
    read_event_csv(lines).explain("formatted")
    # The line and its file's header.
    assert capsys.readouterr().out.count("split(") <= 2
    assert [(r.event, r.line_no) for r in read_event_csv(lines).collect()] == [("X", 2)]


def test_line_numbers_across_splits(spark, tmp_path):
    # Made-up files, read in splits of 100 bytes; one streams into a job that needs line numbers.
    folder = tmp_path / "split"
    folder.mkdir()
    texts = {f"{n}.csv": [f"line {n} {i} {'x' * (i % 40)}" for i in range(150)] for n in range(2)}
    for name, lines in texts.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert text_lines(spark, str(folder)).select("split").distinct().count() > 20
        found = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in csv_file_lines(spark, str(folder)).collect()}
        (tmp_path / "events").mkdir()
        rows = [f"2026-03-02 00:00:{i % 60:02d},E{i % 7}" for i in range(100)]
        (tmp_path / "events" / "a.csv").write_text("\n".join(["timestamp,event", *rows, "bad"]))
        job = CsvDecayStreamJob(spark, str(tmp_path / "job"), order=("timestamp", "file_name", "line_no"), arrival=("file_name", "line_no"), item="event", c=0.0)
        job.run(stamped_lines(text_lines(spark, str(tmp_path / "events"), streaming=True)), event_time="_line_time")
        assert [r.line_no for r in job.rejects.read_all().collect()] == [102]
        assert {r.event: r.weight for r in job.latest_ranked().collect()} == {f"E{i}": 15.0 if i < 2 else 14.0 for i in range(7)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}
