"""Web captures in WARC archives with a two-level index by URL.

Captures are sorted by key: the URL with its host name reversed, so that a
site's pages lie together. An archive is a run of WARC records, each its own
gzip member, which is a valid ``.warc.gz`` file. Beside each archive stands a
compressed block of index lines (key, capture id, offset, length), and the
directory holds only the first key of each block. A look-up searches the
directory, reads the few blocks that can hold the key, searches them in turn,
and cuts single records out of the archives.

A store is a Parquet table with one row per archive (block, first_key,
last_key, n_records, lines, archive). Parquet keeps columns apart, so reading
the directory or the lines doesn't touch the archives. ``export_archive``
gives the bytes of one archive for other tools.
"""

from __future__ import annotations

import gzip
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.llm.common import written
from rillet.session import scratch_path, ship_package
from rillet.sources.tables import read_table

LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 4 << 20
BLOCK_RECORDS = 3000
_LEVEL = 3
_DATE = "2024-01-01T00:00:00Z"
_STORE = "block string, first_key string, last_key string, n_records int, lines binary, archive binary"


def url_key(url: str | None) -> str:
    """The URL without scheme and fragment, host reversed: ``com,example,www)/path?query``."""
    parts = urlsplit((url or "").strip().replace("[", "%5B").replace("]", "%5D"))
    host = parts.netloc.rpartition("@")[2].lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def response_record(capture: int, url: str, payload: bytes, digest: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record("response", capture, url, digest, http.encode() + payload)


def revisit_record(capture: int, url: str, size: int, digest: str, refers_to: int) -> bytes:
    """A record for a payload that another record holds; its HTTP header still names the full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return _record("revisit", capture, url, digest, http.encode(),
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                   f"WARC-Refers-To: <urn:capture:{refers_to}>\r\n")


def _record(kind: str, capture: int | None, url: str, digest: str, block: bytes, more: str = "") -> bytes:
    target = " ".join(url.split())
    head = (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:capture:{'' if capture is None else capture}>\r\n"
            f"WARC-Date: {_DATE}\r\nWARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{more}"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Type, capture id, digest, payload and its full length, and the capture that a revisit refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = rest[:int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length"))
    number = lambda name: int(x) if (x := fields.get(name, b"").strip(b"<>").rpartition(b":")[2]) else None
    return {"capture": number(b"WARC-Record-ID"), "type": fields[b"WARC-Type"].decode(), "size": size,
            "digest": fields[b"WARC-Payload-Digest"].decode().partition(":")[2], "payload": payload,
            "refers_to": number(b"WARC-Refers-To")}


def _captures(pages: DataFrame) -> DataFrame:
    """(page_id, key, digest, size, record): every page as a compressed response record."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha1

        for batch in batches:
            keys, digests, sizes, records = [], [], [], []
            for page_id, url, html in zip(*(batch.column(i) for i in range(3))):
                payload, url = html.as_py() or b"", url.as_py() or ""
                digests.append(sha1(payload).hexdigest())
                sizes.append(len(payload))
                keys.append(url_key(url))
                records.append(gzip.compress(response_record(page_id.as_py(), url, payload, digests[-1]), _LEVEL, mtime=0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.string()), pa.array(digests, pa.string()),
                 pa.array(sizes, pa.int64()), pa.array(records, pa.binary())],
                ["page_id", "url", "key", "digest", "size", "record"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.col("html").cast("binary"))
    return source.mapInArrow(pack, "page_id long, url string, key string, digest string, size long, record binary")


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as a store at ``path``.

    Of the pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, that
    with the largest page_id is stored; the others refer to it. A NULL html is
    an empty payload and a NULL url an empty one. Pages without a page_id are
    always stored and never referred to. Rows that repeat a page_id are stored
    where they hold the largest id. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    ids = pages.where(F.octet_length(payload) >= LEAST_REVISIT_BYTES).select(
        F.col("page_id").cast("long").alias("page_id"), F.sha1(payload).alias("digest"))
    ids = written(ids.where("page_id is not null"), "payload-digests")
    first = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = written(ids.join(first, "digest").where("page_id < refers_to")
                       .select("page_id", "digest", "refers_to").distinct(), "revisits")
    kinds = pa.schema([("block", pa.string()), ("first_key", pa.string()), ("last_key", pa.string()),
                       ("n_records", pa.int32()), ("lines", pa.binary()), ("archive", pa.binary())])

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, lines, records, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            index = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            return pa.RecordBatch.from_pylist([{
                "block": f"{task:08d}-{number:08d}", "first_key": lines[0][0], "last_key": lines[-1][0],
                "n_records": len(lines), "lines": index, "archive": b"".join(records)}], schema=kinds)

        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                page_id, url, key, digest, length, record, refers_to = page
                if refers_to is not None:
                    record = gzip.compress(revisit_record(page_id, url or "", length, digest, refers_to), _LEVEL, mtime=0)
                if lines and (size + len(record) > archive_bytes or len(lines) == BLOCK_RECORDS):
                    yield row()
                    number, lines, records, size = number + 1, [], [], 0
                lines.append((key, page_id, size, len(record)))
                records.append(record)
                size += len(record)
        if lines:
            yield row()

    (_captures(pages).join(revisits, ["page_id", "digest"], "left")
     .select("page_id", "url", "key", "digest", "size", F.when(F.col("refers_to").isNull(), F.col("record")).alias("record"),
             "refers_to")
     .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(archives, _STORE).write.parquet(path))


def _cut(blocks: DataFrame, keys: list[str] | None) -> DataFrame:
    """Records of ``blocks`` (lines, archive), cut out by their index lines; of all keys or the given ones."""
    ship_package(blocks.sparkSession)
    kinds = pa.schema([("page_id", pa.int64()), ("key", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, archive in zip(batch.column("lines"), batch.column("archive")):
                lines = [json.loads(line) for line in zlib.decompress(packed.as_py()).decode().split("\n")]
                if keys is not None:
                    chosen = []
                    for key in keys:
                        at = bisect_left(lines, key, key=lambda line: line[0])
                        while at < len(lines) and lines[at][0] == key:
                            chosen.append(lines[at])
                            at += 1
                    lines = chosen
                data, found = memoryview(archive.as_buffer()), []
                for key, _, offset, length in lines:
                    r = parse_record(gzip.decompress(data[offset:offset + length]))
                    found.append((r["capture"], key, r["size"], r["digest"], r["type"], r["refers_to"], r["payload"]))
                for at in range(0, len(found), 256):
                    columns = zip(*found[at:at + 256])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type) for values, field in zip(columns, kinds)], schema=kinds)

    return blocks.select("lines", "archive").mapInArrow(
        cut, "page_id long, key string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, payload binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a store: page_id, key, payload_bytes, payload_digest, record_type, refers_to, payload.

    A revisit has an empty payload; its length and digest are those of the payload it refers to.
    """
    return _cut(spark.read.schema(_STORE).parquet(path), None)


def look_up(spark: SparkSession, path: str, urls: list[str]) -> DataFrame:
    """The records of some URLs, by a search of the directory and then of the blocks that can hold them."""
    keys = sorted({url_key(url) for url in urls})
    store = spark.read.schema(_STORE).parquet(path)
    wanted = F.array(*map(F.lit, keys)).cast("array<string>")
    holds = F.exists(wanted, lambda key: (F.col("first_key") <= key) & (key <= F.col("last_key")))
    blocks = [row.block for row in store.where(holds).select("block").collect()]
    return _cut(store.where(F.col("block").isin(blocks)), keys)


def export_archive(spark: SparkSession, path: str, block: str) -> bytes:
    """The ``.warc.gz`` file of one archive in a store."""
    return bytes(spark.read.schema(_STORE).parquet(path).where(F.col("block") == block).select("archive").first()[0])


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives and list the records as read back from them."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
