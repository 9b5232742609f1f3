"""Archives and chat formats read back exactly what was written."""

import base64
import gzip
import hashlib
import json
import random
from datetime import UTC, datetime

from streamgraph.llm import chat, warc
from streamgraph.session import fresh_folder


def test_archives_read_back(spark):
    # Made-up pages: copies, nulls, text that looks like record ends, and one of several segments.
    long = "".join(random.Random(2).choices("abcdé \r\n", k=200_000))
    pages = [(5, "http://a", "same"), (3, "http://b\r\nX: y", "same"), (4, None, None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (8, "u", long), (9, "u", long)]
    path = fresh_folder(spark, "test-archives")
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(frame, path)
    records = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    first = {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = records[f"<urn:page:{page_id}:{digest}>"]
        assert record.complete and record.digest == f"sha1:{digest}"
        if digest in first:
            assert (record.type, record.refers_to) == ("revisit", f"<urn:page:{first[digest]}:{digest}>")
            assert record.http_length == len(payload)
        else:
            first[digest] = page_id
            assert (record.type, bytes(record.payload)) == ("response", payload)
    assert len(records) == len(pages)


def test_missing_segment_is_reported(spark):
    records = [r.split(b"\r\n\r\n", 1) for r in warc._records(1, "u", b"x" * 300_000, "D", None, "2026-01-01T00:00:00Z")]
    whole = [head + b"\r\n\r\n" + body for head, body in records]
    path = fresh_folder(spark, "test-archives")
    lines = spark.createDataFrame([(r.decode(),) for r in whole[:2] + whole[3:]], "value string")
    lines.coalesce(1).write.option("lineSep", "\r\n\r\n").text(path)
    assert [(r.complete, r.payload) for r in warc.read_archives(spark, path).collect()] == [(False, None)]


def test_every_record_has_the_required_headers(spark):
    # Made-up pages: one plain, one revisit, one of several segments.
    pages = [(1, "u", "a"), (2, "u", "a"), (3, "u", "b" * 200_000)]
    path = fresh_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, datetime(2026, 3, 2, 10, tzinfo=UTC))
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    records = [fields for f in files for fields, _ in warc._parsed(gzip.decompress(f.content))]
    assert sorted(r["warc-type"] for r in records) == ["continuation"] * 3 + ["response"] * 2 + ["revisit"]
    assert len({r["warc-record-id"] for r in records}) == len(records)
    for r in records:
        assert r["warc-date"] == "2026-03-02T10:00:00Z" and int(r["content-length"]) > 0
        assert r["warc-type"] == "continuation" or r["content-type"] == "application/http; msgtype=response"


def test_archived_pages_of_a_folder(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    rows = warc.archived_pages(spark, small_dir).collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = pages[r.page_id]
        origin = first[payload]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if origin == r.page_id else ("revisit", origin))


def test_no_pages(spark):
    path = fresh_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_layouts_give_the_same_turns(spark):
    # Made-up chats in the layouts that sources use.
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]},
        {"id": 7, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]},
        {"instruction": "hi", "input": "", "output": "yes"},
        {"prompt": "hi", "response": "yes"},
    ]
    frame = spark.createDataFrame([(i, 0, json.dumps(r)) for i, r in enumerate(records)], "conv_id long, position long, record string")
    found = chat.format_chats(frame).orderBy("conv_id", "turn").collect()
    assert [chat.parse_turn(r.formatted) for r in found] == [("user", "hi"), ("assistant", "yes")] * len(records)


def test_unknown_records_are_kept(spark):
    odd = [None, "no json", "[1]", '{"other": 1}', '{"messages": null}']
    frame = spark.createDataFrame([(i, None, r) for i, r in enumerate(odd)], "conv_id long, position long, record string")
    assert [chat.parse_turn(r.formatted) for r in chat.format_chats(frame).orderBy("conv_id").collect()] == [("", r or "") for r in odd]


def test_no_text_of_a_record_is_lost():
    # Made-up chats with empty turns, context, tool calls and messages in parts.
    call = [{"function": {"name": "add", "arguments": "1, 2"}}]
    parts = [{"type": "text", "text": "look"}, {"type": "image_url", "image_url": "http://a/b.png"}]
    wanted = [
        ({"prompt": "", "response": "yes"}, [("user", ""), ("assistant", "yes")]),
        ({"prompt": None, "completion": 0}, [("user", ""), ("assistant", "0")]),
        ({"question": "who?", "context": "a tale", "answer": "she"}, [("user", "who?\n\na tale"), ("assistant", "she")]),
        ({"system": "be kind", "prompt": "hi", "response": "yes"}, [("system", "be kind"), ("user", "hi"), ("assistant", "yes")]),
        (
            {"system": "be kind", "conversations": [{"from": "human", "value": "hi"}, "aside"]},
            [("system", "be kind"), ("user", "hi"), ("", "aside")],
        ),
        (
            {"messages": [{"role": "user", "content": parts}, {"role": "assistant", "content": None, "tool_calls": call}]},
            [("user", f"look\n{json.dumps(parts[1])}"), ("assistant", json.dumps(call))],
        ),
    ]
    for record, turns in wanted:
        assert chat.select_layout(chat.field_paths(record)).turns(record) == turns


def test_no_chats_and_other_columns(spark):
    schema = "conv_id long, position long, record string, turn string, formatted int"
    assert chat.format_chats(spark.createDataFrame([], schema)).count() == 0
    clashing = spark.createDataFrame([(1, 0, '{"role": "user", "text": "hi"}', "x", 3)], schema)
    assert [chat.parse_turn(r.formatted) for r in chat.format_chats(clashing).collect()] == [("user", "hi")]


def test_texts_survive_formatting():
    # Made-up texts full of control strings and escapes.
    rng = random.Random(4)
    for _ in range(2000):
        text = "".join(rng.choices([*chat.CONTROL, "\\", "-", "n", "\n", "<", "[", "é", "x"], k=rng.randint(0, 8)))
        formatted, start, length = chat.format_turn("assistant", text)
        assert chat.parse_turn(formatted) == ("assistant", text)
        assert chat.unescape(formatted[start : start + length]) == text
        assert not chat.CONTROLS.search(formatted[start : start + length])


def test_conversation_digests(spark):
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None)]
    found = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\nassistant\nb\n").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 2, hashlib.sha256(b"bb").hexdigest())
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()
