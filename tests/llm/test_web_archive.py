"""Archives are written and read back. All pages are made up for the tests, damaged records too."""

import base64
import gzip
import hashlib
from pathlib import Path

from kalends.llm import web_archive

SCHEMA = "page_id long, url string, html string, key string, digest string, first string"
TRICKY = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n0\r\n\r\n"
PAGES = [
    (5, "http://a.example/5", "same"), (3, "http://a.example/3 x\r\ny", "same"), (9, None, "same"),
    (1, "http://a.example/1", None), (2, "", ""), (4, "u", TRICKY), (6, "u", TRICKY * 300), (7, "u", "é日本" * 9000),
    (8, "u", "\r\n\r\n"), (None, "u", "without a key"), (10, "u", "x" * 40000), (10, "u", "x" * 40000), (11, "u", "x" * 40000),
]


def frame(spark, pages=PAGES):
    return spark.createDataFrame([(*page, "k", "d", "f") for page in pages], SCHEMA).repartition(3)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip_of_the_page_table(spark, tmp_path):
    frame(spark).write.parquet(str(tmp_path / "pages.parquet"))
    want = []
    for key, _, html in PAGES:
        first = min((k for k, _, h in PAGES if (h or "") == (html or "") and k is not None), default=None)
        payload = (html or "").encode()
        kind = ("response", None) if key == first else ("revisit", first)
        want.append((key, len(payload), digest(payload), *kind))
    got = [tuple(row) for row in web_archive.page_archive(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_payloads_and_headers_come_back(spark, tmp_path):
    path = str(tmp_path / "archive")
    web_archive.write_archives(frame(spark), path, "page_id", "url", "html", least_revisit=5, segment=700)
    rows = web_archive.read_archives(spark, path).collect()
    assert all(row.intact for row in rows)
    payloads = sorted(bytes(row.payload) for row in rows if row.record_type == "response")
    assert payloads == sorted((html or "").encode() for key, _, html in PAGES if key != 11)
    assert {row.url for row in rows} == {url if url is None else url.replace(" x\r\ny", "%20x%0D%0Ay") for _, url, _ in PAGES}


def test_missing_segments_and_changed_bytes_are_reported(spark, tmp_path):
    path = tmp_path / "archive"
    pages = [(1, "u", "a" * 3000), (2, "u", "b" * 3000), (3, "u", "short"), (4, "u", "changed")]
    web_archive.write_archives(frame(spark, pages).coalesce(1), str(path), "page_id", "url", "html", segment=1000)
    data = b"".join(gzip.decompress(file.read_bytes()) for file in sorted(path.glob("*.gz")))
    records = [b"WARC/1" + record for record in data.split(b"WARC/1")[1:]]
    lost = next(r for r in records if b"Segment-Number: 2" in r and b"page:2:" in r)
    records.remove(lost)
    data = b"".join(reversed(records)).replace(b"changed", b"chanted")
    other = tmp_path / "damaged"
    other.mkdir()
    Path(other / "a.warc.gz").write_bytes(b"".join(gzip.compress(data[i:i + 999]) for i in range(0, len(data), 999)))
    rows = {row.record_id.split(":")[2]: row for row in web_archive.read_archives(spark, str(other)).collect()}
    assert {key: row.intact for key, row in rows.items()} == {"1": True, "2": False, "3": True, "4": False}
    assert bytes(rows["1"].payload) == b"a" * 3000 and rows["2"].payload is None


def test_chunk_extensions_and_broken_frames():
    assert web_archive.join_chunks(b"3;name=x\r\nabc\r\n0A\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc0123456789"
    for broken in (b"", b"3\r\nabc", b"3\r\nabcd\r\n0\r\n\r\n", b"x\r\nabc\r\n0\r\n\r\n"):
        assert web_archive.join_chunks(broken) is None


def test_empty_table(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert web_archive.page_archive(spark, str(tmp_path)).isEmpty()
