"""Web pages as WARC archives that can be read from any record.

Archives often arrive as one gzip stream over the whole file, which can only be read from its start.
The normaliser inflates such a file once and writes every record as a gzip member of its own, with
an index of where each begins beside it.  On the way, pages whose payload another page has already
become revisit records, which name that page and leave the payload out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.llm.tables import read_table, saved
from starsales.llm.text_arrays import byte_slices
from starsales.session import scratch_dir

#: Inflated bytes after which a task starts another archive.
ARCHIVE_BYTES = 1 << 30
#: Payloads below this size are never replaced by a revisit record.
LEAST_REVISIT_BYTES = 0
#: Records that a task hands on at a time.
BATCH_RECORDS = 10_000
#: When the pages were fetched, as far as their table tells.
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Suffix of the index beside an archive: a line with offset and length for each record.
INDEX = ".index"

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def arrow_uri(path: str) -> str:
    """A folder's name as Arrow's file systems take it: Spark writes ``s3a://`` for S3 and ``file:/`` for local ones."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return f"file://{rest.removeprefix('//')}"
    return f"s3:{rest}" if scheme in ("s3a", "s3n") else path


def _files(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by a URI or a plain path, with credentials from the environment."""
    return fs.FileSystem.from_uri(arrow_uri(path))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (lines.encode("utf-8"), len(block), block)


def read_record(archive: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record's headers and block, or None at the end."""
    if not archive.readline():
        return None
    headers = {}
    while (line := archive.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(": ")
        headers[name] = value
    block = archive.read(int(headers.pop("Content-Length")))
    archive.read(4)
    return headers, block


def page_record(page_id: int | None, url: str | None, payload: bytes) -> bytes:
    """A response record: the page's id and address, and the payload behind its HTTP headers."""
    headers = {"WARC-Type": "response", "WARC-Record-ID": _page_uri(page_id), "WARC-Date": CAPTURED}
    if url:
        headers["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    headers |= {"WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
                "Content-Type": "application/http;msgtype=response"}
    return record_bytes(headers, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
                                 b"Content-Length: %d\r\n\r\n%s" % (len(payload), payload))


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives that are one gzip stream each.

    Returns ``archive``, ``page_id``, ``payload_digest`` and ``payload_bytes`` for every page.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        stream, packer, size, name = None, None, 0, ""

        def close() -> None:
            if stream:
                stream.write(packer.flush())
                stream.close()

        for batch in byte_slices(batches, "html"):
            if not stream or size >= ARCHIVE_BYTES:
                close()
                # A repeated attempt writes files of its own; only named files are ever read.
                name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                stream = files.open_output_stream(f"{root}/{name}", compression=None)
                packer, size = zlib.compressobj(1, wbits=31), 0
            rows = []
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html"))):
                payload = (html or "").encode("utf-8")
                record = page_record(page_id, url, payload)
                stream.write(packer.compress(record))
                size += len(record)
                rows.append((name, page_id, digest_of(payload), len(payload)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                ["archive", "page_id", "payload_digest", "payload_bytes"])
        close()

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        write, "archive string, page_id long, payload_digest string, payload_bytes long")


def _each_archive(work: Callable[[dict], Iterator[tuple]], schema: pa.Schema,
                  batch_records: int = BATCH_RECORDS) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = work(row)
                while held := list(islice(found, batch_records)):
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
    return run


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives record by record, with an index beside each; returns their names.

    ``archives`` has ``archive`` and ``revisits``, a list of ``page_id`` and the page it ``refers_to``.
    """
    def rewrite(row: dict) -> Iterator[tuple]:
        files, root = _files(source)
        out, folder = _files(target)
        revisits = {r["page_id"]: r["refers_to"] for r in row["revisits"] or ()}
        name, offset, index = f"{uuid.uuid4().hex}-{row['archive']}", 0, []
        with (files.open_input_stream(f"{root}/{row['archive']}", compression=None) as packed,
              gzip.GzipFile(fileobj=packed) as stream,
              out.open_output_stream(f"{folder}/{name}", compression=None) as written):
            while record := read_record(stream):
                headers, block = record
                first = revisits.get(_page_of(headers["WARC-Record-ID"]))
                if first is not None:
                    headers |= {"WARC-Type": "revisit", "WARC-Refers-To": _page_uri(first), "WARC-Profile": REVISIT_PROFILE}
                    block = block[:block.index(b"\r\n\r\n") + 4]
                member = gzip.compress(record_bytes(headers, block), 6, mtime=0)
                written.write(member)
                index.append(f"{offset} {len(member)}\n")
                offset += len(member)
        with out.open_output_stream(f"{folder}/{name}{INDEX}") as beside:
            beside.write("".join(index).encode("ascii"))
        yield (name,)

    return archives.mapInArrow(_each_archive(rewrite, pa.schema([("archive", pa.string())])), "archive string")


def read_archives(archives: DataFrame, folder: str, batch_records: int = BATCH_RECORDS) -> DataFrame:
    """Every record of the named archives, each read from its own place by the index.

    A response's size and digest are taken from the payload itself, a revisit's from its headers.
    """
    def read(row: dict) -> Iterator[tuple]:
        files, root = _files(folder)
        with files.open_input_stream(f"{root}/{row['archive']}{INDEX}") as beside:
            places = [tuple(map(int, line.split())) for line in beside.read().splitlines()]
        with files.open_input_file(f"{root}/{row['archive']}") as archive:
            for offset, length in places:
                archive.seek(offset)
                with gzip.GzipFile(fileobj=pa.BufferReader(archive.read(length))) as member:
                    headers, block = read_record(member)
                http, _, payload = block.partition(b"\r\n\r\n")
                page_id, kind = _page_of(headers["WARC-Record-ID"]), headers["WARC-Type"]
                if kind == "revisit":
                    yield (page_id, int(http.rpartition(b"Content-Length: ")[2]),
                           headers["WARC-Payload-Digest"].removeprefix("sha1:"), kind, _page_of(headers["WARC-Refers-To"]))
                else:
                    yield page_id, len(payload), digest_of(payload), kind, None

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    return archives.mapInArrow(_each_archive(read, schema, batch_records), RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Store pages as normalised archives under ``folder`` and return the archives' names.

    Of pages with equal payloads, the one with the smallest id keeps it; the others revisit it.  A
    null payload is an empty one.  Rows that repeat a page's id and payload are all responses.
    """
    streams = f"{folder}/streams"
    _make(streams)
    _make(f"{folder}/records")
    written = saved(write_streams(pages, streams))
    payload = ["payload_digest", "payload_bytes"]
    first = written.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy(*payload).agg(F.min("page_id").alias("refers_to"))
    again = written.join(first, payload).where("page_id != refers_to")
    revisits = again.groupBy("archive").agg(F.collect_list(F.struct("page_id", "refers_to")).alias("revisits"))
    names = saved(written.select("archive").distinct().join(revisits, "archive", "left"))
    archives = saved(spread(names).transform(normalise, streams, f"{folder}/records"))
    files, root = _files(streams)
    files.delete_dir(root)  # made above; every record now stands in the rewritten archives
    return archives


def _make(folder: str) -> None:
    files, root = _files(folder)
    files.create_dir(root)


def spread(archives: DataFrame) -> DataFrame:
    """One task for about each archive: their rows are small, the files are not."""
    return archives.repartitionByRange(max(1, archives.count()), "archive")


def page_archive_job(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    folder = scratch_dir(spark, "web-archives")
    archives = archive_pages(read_table(spark, source, "pages"), folder)
    return read_archives(spread(archives), f"{folder}/records")
