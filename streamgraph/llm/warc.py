"""Write web pages to WARC archives and read them back, long records in segments.

A record longer than a segment is continued in further records that name its origin.
Reading groups these by origin, puts them in order, verifies their total length and
undoes HTTP's chunked transfer framing. Pages with equal content are archived once; the
others become revisit records that refer to the page with the smallest id.

Archives are written by Spark's text writer, so they can lie in any file system it knows.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.tables import map_batches, read_columns, stored
from streamgraph.session import fresh_folder

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
#: With segments of 64 KiB, an archive stays below 64 MiB before compression.
RECORDS_PER_FILE = 1000
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    digest = F.upper(F.sha1(payload))
    # Twenty bits are five hexadecimal digits or four of base32.
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing (RFC 9112)."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    found, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(found)
        at = line_end + 2
        found.append(body[at : at + size])
        at += size + 2


def _header(fields: dict[str, object]) -> bytes:
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()


def _records(page_id: int | None, url: str, payload: bytes, digest: str, origin: int | None, date: str) -> Iterator[bytes]:
    """The records of one page, each without the blank lines that end it."""
    name = lambda page: f"<urn:page:{page}:{digest}>"
    fields = {
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    kind = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    plain = kind + b"Content-Length: %d\r\n\r\n" % len(payload)
    if origin is not None:
        more = {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": name(origin)}
        yield _header({**more, **fields, "Content-Length": len(plain)}) + plain
        return
    block = plain + payload if len(payload) <= CHUNK_BYTES else kind + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _header({"WARC-Type": "response", **fields, "Content-Length": len(block)}) + block
        return
    for number, start in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        part = block[start : start + SEGMENT_BYTES]
        segment = {"WARC-Segment-Number": number, "Content-Length": len(part)}
        if number == 1:
            yield _header({"WARC-Type": "response", **fields, **segment}) + part
            continue
        if start + SEGMENT_BYTES >= len(block):
            segment["WARC-Segment-Total-Length"] = len(block)
        named = {"WARC-Record-ID": f"<urn:segment:{number}:{page_id}:{digest}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name(page_id)}
        yield _header({"WARC-Type": "continuation", **named, **segment}) + part


def write_archives(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files below ``path``.

    ``captured`` is the time that every record carries, by default that of the call. A null
    page is an empty one. Line breaks in an address are removed. A page without an id is
    archived, but others with its content cannot refer to it.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    whole = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), payload.alias("payload"), sha1_base32(payload).alias("digest"))
    # Only digests that occur again are joined back. Their table is written first: Spark then
    # knows its size and shuffles the pages only if it is too large to broadcast.
    first = whole.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    named = whole.join(stored(first.drop("n"), "repeated-pages"), "digest", "left").withColumn("origin", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def run(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        rows = zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "origin")), strict=True)
        return [pa.record_batch([pa.array([record for row in rows for record in _records(*row, date)], pa.binary())], ["record"])]

    records = map_batches(named, run, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``: its headers and its own block, whole or in part."""
    schema = "record_id string, type string, refers_to string, digest string, origin_id string, number int, total_length long, block binary"
    headers = ("WARC-Record-ID", "WARC-Type", "WARC-Refers-To", "WARC-Payload-Digest", "WARC-Segment-Origin-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length")
    names = ["record_id", "type", "refers_to", "digest", "origin_id", "number", "total_length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_py()
                found = list(_parsed(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data))
                columns = [pa.array([f.get(h.lower()) for f, _ in found], pa.string()) for h in headers]
                columns[5:7] = [columns[5].cast(pa.int32()), columns[6].cast(pa.int64())]
                yield pa.record_batch([*columns, pa.array([b for _, b in found], pa.binary())], [*names, "block"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def _parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    at = 0
    while at < len(data):
        body = data.index(END, at) + len(END)
        lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}
        stop = body + int(fields["content-length"])
        yield fields, data[body:stop]
        at = stop + len(END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records: ``record_id, type, refers_to, digest, http_length, payload, complete``.

    Only continued records are shuffled. A record of which a segment is missing is
    returned with ``complete`` false and no payload. Revisits have no payload of their own.
    """
    segments = stored(read_segments(spark, path), "archive-records")
    parts = segments.filter("number is not null").withColumn("origin_id", F.coalesce("origin_id", "record_id"))
    head = lambda column: F.max(F.when(F.col("number") == 1, F.col(column))).alias(column)
    # One group holds the segments of one record, never more than that record.
    joined = parts.groupBy("origin_id").agg(
        head("type"), head("digest"), F.max("total_length").alias("total_length"), F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts")
    )
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + F.octet_length(part["block"]))
    continued = joined.select(
        F.col("origin_id").alias("record_id"),
        "type",
        F.lit(None).cast("string").alias("refers_to"),
        "digest",
        F.col("parts.block").alias("blocks"),
        F.coalesce((length == F.col("total_length")) & F.col("type").isNotNull(), F.lit(False)).alias("complete"),
    )
    single = segments.filter("number is null").select("record_id", "type", "refers_to", "digest", F.array("block").alias("blocks"), F.lit(True).alias("complete"))

    @F.arrow_udf("struct<http_length: long, payload: binary>")
    def decode(blocks: pa.Array, complete: pa.Array) -> pa.Array:
        found = [_decoded(b"".join(b.as_py())) if c.as_py() else (None, None) for b, c in zip(blocks, complete, strict=True)]
        columns = [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())]
        return pa.StructArray.from_arrays(columns, ["http_length", "payload"])

    whole = single.unionByName(continued).withColumn("http", decode("blocks", "complete"))
    payload = F.when(F.col("type") != "revisit", F.col("http.payload"))
    return whole.select("record_id", "type", "refers_to", "digest", F.col("http.http_length").alias("http_length"), payload.alias("payload"), "complete")


def _decoded(block: bytes) -> tuple[int | None, bytes]:
    """Content length by the HTTP header, and the body without transfer framing."""
    head, _, body = block.partition(END)
    if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
        return None, unchunked(body)
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    return int(length[1]) if length else None, body


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of ``folder`` and report what the archives hold, one row per page."""
    path = fresh_folder(spark, "archives")
    write_archives(read_columns(spark, folder, "pages", "page_id", "url", "html"), path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(\d+|-\d+):", 1).try_cast("long")
    records = read_archives(spark, path)
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "http_length").cast("long").alias("payload_bytes"),
        F.coalesce(sha1_base32(F.col("payload")), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    ).distinct()
