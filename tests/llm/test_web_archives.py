"""Pages survive the way through the archives, and copies become revisits."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from starsales.llm.web_archives import archive_pages, arrow_uri, read_archives

# Made-up pages: copies, odd addresses, empty and missing payloads, header-like and long texts.
PAGES = [
    (5, "http://a.example/1", "<p>same</p>"), (3, "http://b.example/2", "<p>same</p>"), (9, None, "<p>same</p>"),
    (1, "http://c.example/x y\r\nWARC-Type: evil", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
    (2, "", None), (4, "http://d.example", ""), (6, "http://é.example/ü", "é" * 200_000), (7, "http://e.example", "\x00\r\n\r\n"),
]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = f"file:{scratch}/archives"
    archives = archive_pages(pages, folder)
    found = {r.page_id: tuple(r)[1:] for r in read_archives(archives, f"{folder}/records").collect()}
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    first = {p: min(i for i, other in payloads.items() if other == p) for p in payloads.values()}
    assert found == {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                         "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
                     for i, p in payloads.items()}
    # The archives are plain concatenations of gzip members; nothing of the first stage is left.
    folder = f"{scratch}/archives"
    assert os.listdir(folder) == ["records"]
    text = b"".join(gzip.open(f"{folder}/records/{name}").read() for name in os.listdir(f"{folder}/records")
                    if name.endswith(".gz"))
    assert text.count(b"WARC-Type: revisit") == 3 and text.count(b"<p>same</p>") == 1


def test_an_archive_of_several_batches(spark, scratch):
    pages = spark.range(20).selectExpr("id as page_id", "'' as url", "string(id) as html").coalesce(1)
    archives = archive_pages(pages, f"{scratch}/batches")
    found = read_archives(archives, f"{scratch}/batches/records", batch_records=3).collect()
    assert archives.count() == 1 and sorted(r.page_id for r in found) == list(range(20))


def test_folders_named_as_spark_does():
    assert [arrow_uri(path) for path in ("s3a://bucket/a:b/c", "file:/tmp/a", "file:///tmp/a", "/tmp/a", "hdfs://host:8020/a")] == [
        "s3://bucket/a:b/c", "file:///tmp/a", "file:///tmp/a", "/tmp/a", "hdfs://host:8020/a"]


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = archive_pages(pages, f"{scratch}/none")
    assert read_archives(archives, f"{scratch}/none/records").count() == 0
