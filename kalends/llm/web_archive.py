"""Web archives (WARC 1.1) of page contents, written and read by Spark.

A page whose content equals that of an earlier one is written as a ``revisit`` record, which names the earlier record in
place of repeating the content. Contents are sent in chunks, as a web server does, and long records are cut into
segments: the first has the page's headers, the others are ``continuation`` records that name it. The reader groups
them by the record they name, orders them by number, checks their total length and takes the chunks out of their frames.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.llm.sized import sized_side
from kalends.session import work_path

#: Longest block of one record; keeps the rows of Spark small, however long a page is.
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
BATCH_BYTES = 8 << 20

RECORD_END = b"\r\n\r\n"
RECORD_START = b"WARC/1."

RECORD_SCHEMA = """record_id string, url string, record_type string, payload binary, payload_bytes long,
    payload_digest string, refers_to string, intact boolean"""
SEGMENT_SCHEMA = "origin string, number int, total long, headers map<string,string>, block binary"


# ------------------------------------------------------------------ writing

def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + RECORD_END + block


def _page_records(key: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str,
                  segment: int) -> Iterator[bytes]:
    def name(page: int | None) -> str:
        return f"<urn:page:{'' if page is None else page}:{digest}>"

    revisit = first is not None and first != key
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        block = f"{http}Content-Length: {len(payload)}\r\n\r\n".encode()
    else:
        pieces = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
        chunks = b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*pieces, b""])
        block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunks
    blocks = [block[i:i + segment] for i in range(0, len(block), segment)]
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(key),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": name(first) if revisit else None,
        "WARC-Segment-Number": 1 if len(blocks) > 1 else None,
        "Content-Type": "application/http;msgtype=response",
    }
    yield _record(headers, blocks[0])
    for number, piece in enumerate(blocks[1:], start=2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{name(key)[:-1]}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": name(key), "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(blocks) else None}, piece)


def write_archives(df: DataFrame, path: str, key: str, url: str, payload: str, least_revisit: int = 0,
                   segment: int = SEGMENT_BYTES, date: dt.datetime | None = None) -> None:
    """Write one record for each row of ``df`` to gzipped WARC files in the new folder ``path``.

    ``key`` is a column of whole numbers. Of rows with equal payloads of at least ``least_revisit`` bytes, those with the
    smallest key are responses and the others revisits. A null payload is an empty one; a row without a URL has a record
    without one; rows that are equal in all three columns give equal records.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = df.select(df[key].cast("long").alias("key"), df[url].cast("string").alias("url"),
                      F.coalesce(df[payload].cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    copies = pages.where(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    pages = pages.join(sized_side(copies.select("digest", "first")), "digest", "left")
    if least_revisit > 0:
        pages = pages.withColumn("first", F.when(F.octet_length("payload") >= least_revisit, F.col("first")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page in zip(*[batch.column(c) for c in ("key", "url", "payload", "digest", "first")], strict=True):
                number, address, body, digest, first = (value.as_py() for value in page)
                for record in _page_records(number, address, body, base64.b32encode(digest).decode(), first, stamp, segment):
                    held.append(record)
                    size += len(record)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])
                    held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])

    rows = pages.select("key", "url", "payload", "digest", "first").mapInArrow(records, "value binary")
    # A text file with this line end holds the records' bytes as they are, each with the end that the format asks for.
    rows.select(F.col("value").cast("string")).write.option("lineSep", RECORD_END.decode()).option(
        "compression", "gzip").text(path)


# ------------------------------------------------------------------ reading

def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _raw_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record.

    The pieces between two record starts come in file order. What looks like a record start inside a record is part of
    it: pieces are put together again until the headers have an end and the block has the length that they state.
    """
    parts, missing, headers, source = [], 0, None, None
    for batch in batches:
        for value, file in zip(batch.column("value"), batch.column("file"), strict=True):
            piece, file = value.as_py(), file.as_py()
            if missing > 0 and file == source:
                parts += [RECORD_START, piece]
                missing -= len(RECORD_START) + len(piece)
            else:
                if missing > 0:
                    yield headers or {}, b"".join(parts)
                parts, missing, headers, source = [piece], 1, None, file
            if headers is None:
                head, end, block = b"".join(parts).partition(RECORD_END)
                if end:
                    headers, parts = _headers(head), [block]
                missing = int(headers.get("content-length", 0)) - len(block) if end else 1
            if missing <= 0:
                yield headers, b"".join(parts)[:int(headers.get("content-length", 0))]
    if missing > 0:
        yield headers or {}, b"".join(parts)


def join_chunks(body: bytes) -> bytes | None:
    """The content of a chunked HTTP body; null if its framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9A-Fa-f]+)\s*(;.*)?", body[at:end]) if end >= 0 else None
        if size is None:
            return None
        length = int(size[1], 16)
        if length == 0:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + length])
        at = end + 2 + length + 2
        if body[at - 2:at] != b"\r\n":
            return None


def _content(headers: dict[str, str], block: bytes, whole: bool) -> tuple:
    """One row of RECORD_SCHEMA from a complete record."""
    kind = headers.get("warc-type")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    head, _, body = block.partition(RECORD_END)
    http = _headers(head) if headers.get("content-type", "").startswith("application/http") else {}
    size, payload = None, None
    if kind == "revisit":
        size = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
    elif kind == "response" and whole:
        payload = join_chunks(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
        own = None if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode()
        whole = own is not None and digest in (None, own)
        size, digest = (len(payload), own) if whole else (None, digest)
    return (headers.get("warc-record-id"), headers.get("warc-target-uri"), kind, payload if whole else None, size, digest,
            headers.get("warc-refers-to"), whole)


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for row in rows:
        held.append(row)
        size += 200 + sum(len(v) for v in row if isinstance(v, bytes))
        if size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    yield batch()


RECORD_NAMES = ["record_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to", "intact"]
RECORD_TYPES = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
SEGMENT_NAMES = ["origin", "number", "total", "headers", "block"]
SEGMENT_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (_content(headers, block, len(block) == int(headers.get("content-length", -1)))
            for headers, block in _raw_records(batches) if "warc-segment-number" not in headers and headers)
    yield from _batches(rows, RECORD_NAMES, RECORD_TYPES)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((headers.get("warc-segment-origin-id", headers.get("warc-record-id")), int(headers["warc-segment-number"]),
             int(headers.get("warc-segment-total-length", 0)), list(headers.items()), block)
            for headers, block in _raw_records(batches) if "warc-segment-number" in headers)
    yield from _batches(rows, SEGMENT_NAMES, SEGMENT_TYPES)


def _joined_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for cell in batch.column("segments"):
                segments = cell.as_py()
                block = b"".join(s["block"] for s in segments)
                numbered = [s["number"] for s in segments] == list(range(1, len(segments) + 1))
                whole = numbered and segments[-1]["total"] == len(block)
                headers = {entry["key"]: entry["value"] for entry in segments[0]["headers"]}
                for _ in range(min(s["copies"] for s in segments)):
                    yield _content(headers, block, whole)

    yield from _batches(rows(), RECORD_NAMES, RECORD_TYPES)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page record of the WARC files in ``path``, segments joined.

    ``payload`` is the content without chunk frames; revisits have none, but its size and digest. A record is ``intact``
    if its segments are all there, have the stated total length and its payload has the stated digest; otherwise payload
    and size are null. Gzipped files are read as a stream. In plain ones that Spark splits, a payload must not hold the
    start of a record. Only segments are shuffled, and only those of one record meet in a group.
    """
    pieces = spark.read.option("lineSep", RECORD_START.decode()).text(path).select(
        F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"))
    numbered = pieces.mapInArrow(_segments, SEGMENT_SCHEMA)
    # Equal rows were written as equal records: count them, so that copies don't gather in one group.
    single = numbered.groupBy("origin", "number").agg(
        F.max("total").alias("total"), F.first("headers").alias("headers"), F.first("block").alias("block"),
        F.count("*").cast("int").alias("copies"))
    groups = single.groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("number", "total", "copies", F.map_entries("headers").alias("headers"), "block")))
        .alias("segments"))
    joined = groups.select("segments").mapInArrow(_joined_segments, RECORD_SCHEMA)
    return pieces.mapInArrow(_whole_records, RECORD_SCHEMA).union(joined)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages below the shared folder and read them back."""
    path = work_path(spark, "archives", uuid.uuid4().hex)
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path, "page_id", "url", "html")

    def page(record):
        return F.nullif(F.regexp_extract(record, "^<urn:page:([^:]*):", 1), F.lit("")).cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
