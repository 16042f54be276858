"""Write web archives, and rewrite whole-file gzip archives record by record.

An archive that is one gzip stream can only be read from its start.  The
normaliser inflates such a stream once, compresses every record as a gzip
member of its own, and writes a sidecar index of member offsets, so one
record can be read alone.

Files go through Spark's text writer, so they may lie in any store that Spark
reaches, and a task that runs again replaces its own files.  The writer ends
each row with a separator; a zero byte is used, which gzip readers skip as
padding after a member.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

ARCHIVE_BYTES = 32 << 20
"""Compressed size at which an archive file is closed."""

MIN_REVISIT_BYTES = 100
"""Smaller payloads are always stored again."""

_GZIP = 31


def with_first_copy(pages: DataFrame, key: str = "page_id", html: str = "html",
                    least: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``key``, ``url``, ``payload``, ``payload_bytes``, ``payload_digest`` and ``refers_to`` of each page.

    ``refers_to`` is the smallest key with the same payload of at least
    ``least`` bytes, and null for that page itself, whose repeated rows all
    stay responses.  The payload is null where ``refers_to`` is set.  A null
    html is an empty payload; a null key comes after every other.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.encode(html, "UTF-8"), F.lit(b"")).alias("payload")) \
        .withColumn("payload_bytes", F.octet_length("payload").cast("long")) \
        .withColumn("payload_digest", F.sha2("payload", 256))
    shared = F.when(F.col("payload_bytes") >= least, F.unhex("payload_digest"))
    first = rows.select(shared.alias("digest"), "key").where("digest IS NOT NULL") \
        .groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Payloads without a partner key get one of their own, so that they spread.
    rows = rows.withColumn("digest", F.coalesce(shared, F.encode(F.col("key").cast("string"), "UTF-8"), F.lit(b"")))
    later = (F.col("key") > F.col("first")) | (F.col("key").isNull() & F.col("first").isNotNull())
    return rows.join(first, "digest", "left").withColumn("refers_to", F.when(later, F.col("first"))) \
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))) \
        .select(F.col("key").alias(key), "url", "payload", "payload_bytes", "payload_digest", "refers_to")


def record(key, url: str | None, payload: bytes | None, size: int, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP head alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if key is None else key}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join("%%%02X" % ord(c) if c <= " " else c for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    else:
        block += payload
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def unpadded(data: bytes) -> bytes:
    """``data`` without the zero byte that the writer's separator puts back."""
    return data[:-1] if data.endswith(b"\0") else data


def write_streams(pages: DataFrame, path: str, key: str = "page_id", date: str = "2000-01-01T00:00:00Z",
                  archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write rows of :func:`with_first_copy` as archives that are one gzip stream each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, parts, held = zlib.compressobj(6, zlib.DEFLATED, _GZIP), [], 0
        close = lambda: pa.record_batch({"value": pa.array([unpadded(b"".join([*parts, stream.flush()]))], pa.binary())})
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                parts.append(stream.compress(record(*row, date)))
                held += len(parts[-1])
                if held >= archive_bytes:
                    yield close()
                    stream, parts, held = zlib.compressobj(6, zlib.DEFLATED, _GZIP), [], 0
                elif not parts[-1]:
                    parts.pop()
        if parts:
            yield close()

    rows = pages.select(key, "url", "payload", "payload_bytes", "payload_digest", "refers_to")
    rows.mapInArrow(run, "value binary").select(F.col("value").cast("string")) \
        .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def read_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, block and whole bytes of each record in a stream of inflated bytes."""
    held, ended = bytearray(), False
    chunks = iter(chunks)

    def fill() -> None:
        nonlocal ended
        chunk = next(chunks, None)
        ended = chunk is None
        held.extend(chunk or b"")

    while True:
        while (at := held.find(b"\r\n\r\n")) < 0 and not ended:
            fill()
        if at < 0:
            if held.strip():
                raise ValueError("archive ends inside a record's header")
            return
        fields = dict(line.split(": ", 1) for line in held[:at].decode().split("\r\n")[1:])
        size = at + 4 + int(fields["Content-Length"])
        while len(held) < size + 4 and not ended:
            fill()
        if len(held) < size + 4:
            raise ValueError("archive ends inside a record")
        yield fields, bytes(held[at + 4:size]), bytes(held[:size + 4])
        del held[:size + 4]


def inflate(data: bytes, chunk: int = 16 << 10) -> Iterator[bytes]:
    """The content of all gzip members in ``data``, a piece for every ``chunk`` compressed bytes at most."""
    view, at = memoryview(data), 0
    while at < len(data):
        if not data[at]:  # padding
            at += 1
            continue
        stream = zlib.decompressobj(_GZIP)
        while not stream.eof:
            if at >= len(data):
                raise ValueError("gzip stream is cut short")
            part = view[at:at + chunk]
            yield stream.decompress(part)
            at += len(part) - len(stream.unused_data)


def normalise_archive(data: bytes) -> tuple[bytes, list[str]]:
    """Every record of ``data`` as a gzip member, and an index line ``record-id offset length`` for each."""
    members, index, at = [], [], 0
    for fields, _, whole in read_records(inflate(data)):
        stream = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
        member = stream.compress(whole) + stream.flush()
        members.append(member)
        index.append(f"{fields['WARC-Record-ID']} {at} {len(member)}")
        at += len(member)
    return b"".join(members), index


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path)


def normalise(spark: SparkSession, source: str, path: str) -> None:
    """Rewrite the archives in ``source`` below ``path``.

    Each gives ``file=<name>.warc.gz`` with a member per record, and
    ``file=<name>.idx``, its offset index.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                archive, index = normalise_archive(data.as_py())
                yield pa.record_batch({"file": [f"{name}.warc.gz", f"{name}.idx"],
                                       "value": pa.array([unpadded(archive), "\n".join(index).encode()], pa.binary())})

    name = F.regexp_extract("path", r"([^/]+?)(\.[a-z.]+)?$", 1)
    _files(spark, source).select(name.alias("name"), "content").mapInArrow(run, "file string, value binary") \
        .select("file", F.col("value").cast("string")) \
        .write.partitionBy("file").option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str, key: str = "page_id") -> DataFrame:
    """One row per record of normalised archives.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: they
    are taken from the bytes of a response, and from the headers of a revisit.
    """
    page = lambda urn: int(urn) if (urn := urn[len("<urn:page:"):-1]) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for fields, block, _ in read_records(inflate(data.as_py())):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    if revisit := fields["WARC-Type"] == "revisit":
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                 page(fields["WARC-Refers-To"]) if revisit else None, fields.get("WARC-Target-URI")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 6, kinds)], names=names)

    names = [key, "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return _files(spark, path).where("path LIKE '%.warc.gz/%'").select("content").mapInArrow(
        run, f"{key} long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")
