"""Web archives: written, read back and compared with the pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from feedhouse.llm import warc
from feedhouse.llm.jobs import archive_pages


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies, small ones, null values, line breaks in a URL, and a
    page that holds what looks like WARC records."""
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 50
    rows = [
        (1, "http://a/", "x" * 1000), (9, "http://b/", "x" * 1000), (3, None, "x" * 1000), (None, "http://c/", "x" * 1000), (4, "http://d/", "é" * 499),
        (5, "http://d/", "é" * 499), (6, "http://e/\r\nWARC-Type: revisit", None), (7, "http://f/", inner), (7, "http://f/", inner), (8, "http://g/", "\r\n\r\n" + "z" * 3_000_000),
    ]
    return spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, digest string")


def test_round_trip(spark, pages, scratch):
    warc.write_archives(pages, f"{scratch}/a")
    got = warc.resolve_revisits(warc.read_archives(spark, f"{scratch}/a")).collect()
    want = [(str(r.page_id) if r.page_id is not None else None, (r.html or "").encode()) for r in pages.collect()]
    assert sorted(((r.key, bytes(r.payload)) for r in got), key=str) == sorted(want, key=str)
    assert all(r.payload_digest == hashlib.sha1(r.payload).hexdigest() and r.payload_bytes == len(r.payload) for r in got)
    again = {(r.key, r.original_key) for r in got if r.record_type == "revisit"}
    assert again == {("1", "9"), ("3", "9"), (None, "9")}
    assert {r.target_uri for r in got if r.key == "6"} == {"http://e/%0D%0AWARC-Type: revisit"}


def test_bytes_that_are_no_text(spark, scratch):
    rows = [(i, "u", bytearray(range(256)) * (i + 4)) for i in range(3)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html binary"), f"{scratch}/b")
    assert {(int(r.key), bytes(r.payload)) for r in warc.read_archives(spark, f"{scratch}/b").collect()} == {(i, bytes(p)) for i, _, p in rows}


def test_empty_table(spark, pages, scratch):
    warc.write_archives(pages.where("false"), f"{scratch}/c")
    assert warc.read_archives(spark, f"{scratch}/c").count() == 0


def test_archives_of_other_tools(spark, tmp_path):
    """Made-up records, each compressed by itself, with a digest in base 32."""
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n"
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <{}>\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:" + digest
    first = head.format("response", "r").encode() + b"\r\nContent-Length: %d\r\n\r\n" % (len(http) + 4) + http + b"body\r\n\r\n"
    later = head.format("revisit", "v").encode() + b"\r\nWARC-Refers-To: <r>\r\nContent-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n"
    (tmp_path / "x.warc.gz").write_bytes(b"".join(map(gzip.compress, (info, first, later))))
    (tmp_path / "y.warc").write_bytes(info)
    got = [(r.record_type, r.payload and bytes(r.payload), r.payload_digest) for r in warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).collect()]
    body, ok = ("body", hashlib.sha1(b"body").hexdigest()), ("ok", hashlib.sha1(b"ok").hexdigest())
    assert sorted(got) == sorted([(t, b.encode(), d) for t, (b, d) in (("response", body), ("revisit", body), ("warcinfo", ok), ("warcinfo", ok))])
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.parse(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(first[:-12])))))


def test_job_describes_every_page(spark, tiny):
    pages = spark.read.parquet(f"{tiny}/pages.parquet").collect()
    latest = {}
    for p in pages:
        latest[p.html] = max(p.page_id, latest.get(p.html, 0))
    want = set()
    for p in pages:
        body = (p.html or "").encode()
        first = latest[p.html] if len(body) >= 1000 else p.page_id
        want.add((p.page_id, len(body), hashlib.sha1(body).hexdigest(), "response" if first == p.page_id else "revisit", None if first == p.page_id else first))
    assert {tuple(r) for r in archive_pages(spark, tiny).collect()} == want
