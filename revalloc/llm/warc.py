"""Write pages as WARC archives, and read archives back whole.

Payloads travel in chunked transfer framing. A record longer than one segment is
cut: the first segment carries the record's type, the others are continuations
that name its id and their number, the last also the total length. A payload
that another record holds already is a revisit and is not stored again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revalloc.session import fresh_dir, materialize

# Content bytes of a segment, and compressed bytes after which a task starts a new archive.
SEGMENT_BYTES = 16 * 1024
ARCHIVE_BYTES = 64 << 20
# Payloads from this length on are stored once.
REVISIT_BYTES = 1000
CHUNK_BYTES = 4096

RECORDS = (
    "record_id string, record_type string, target string, refers_to string, payload_digest string, "
    "segment int, origin_id string, total_length long, content binary"
)
PAYLOADS = (
    "record_id string, record_type string, target string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size
        if len(parts[-1]) != size or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")
        at += 2


def _record(fields: dict[str, object], content: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def _segments(row, segment_bytes: int, date: str) -> Iterator[bytes]:
    """The WARC records of one page."""
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row.payload_digest)).decode()
    shared = {"WARC-Date": date, "WARC-Payload-Digest": digest}
    # A header holds one line; characters that would end it are escaped.
    url = None if row.url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row.url)
    first = {"WARC-Record-ID": f"<{row.record_id}>", "WARC-Target-URI": url, "Content-Type": "application/http; msgtype=response"}
    if row.refers_to is not None:
        content = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % row.payload_bytes
        kind = {"WARC-Type": "revisit", "WARC-Refers-To": f"<{row.refers_to}>",
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record(kind | first | shared, content)
        return
    content = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(row.payload)
    parts = [content[i : i + segment_bytes] for i in range(0, len(content), segment_bytes)]
    if len(parts) == 1:
        yield _record({"WARC-Type": "response"} | first | shared, content)
        return
    for n, part in enumerate(parts, 1):
        if n == 1:
            fields = {"WARC-Type": "response"} | first | shared
        else:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{row.record_id}:{n}>",
                      "WARC-Segment-Origin-ID": f"<{row.record_id}>", "WARC-Date": date}
        last = {"WARC-Segment-Total-Length": len(content)} if n == len(parts) else {}
        yield _record(fields | {"WARC-Segment-Number": n} | last, part)


def _record_id(page: Column, digest: Column, copy: Column) -> Column:
    return F.concat(
        F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.substring(digest, 1, 12), F.lit(":"), copy.cast("string")
    )


def with_revisits(pages: DataFrame) -> DataFrame:
    """Per page: record_id, url, payload, its length and digest, and the record it revisits.

    Of equal payloads from REVISIT_BYTES on, the largest page_id holds the payload.
    A null html is an empty payload. Repeated rows of that page hold it as well,
    as records of their own.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    thin = pages.select("page_id", F.sha1(html.cast("binary")).alias("payload_digest"), F.octet_length(html).alias("n"))
    holders = materialize(
        thin.where(F.col("n") >= REVISIT_BYTES).groupBy("payload_digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
        .select("payload_digest", "holder")
    )
    # Only ids and digests meet the holders, so that a payload with very many copies stays cheap.
    revisits = (
        thin.where(F.col("n") >= REVISIT_BYTES).join(holders, "payload_digest").where("page_id < holder")
        .select("page_id", "payload_digest", "holder").distinct()
    )
    copy = F.row_number().over(Window.partitionBy("page_id", "payload_digest").orderBy("url"))
    return (
        pages.select("page_id", "url", html.cast("binary").alias("payload"), F.sha1(html.cast("binary")).alias("payload_digest"))
        .join(revisits, ["page_id", "payload_digest"], "left")
        .select(
            _record_id(F.col("page_id"), F.col("payload_digest"), copy).alias("record_id"),
            "url",
            F.when(F.col("holder").isNull(), F.col("payload")).alias("payload"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            F.when(F.col("holder").isNotNull(), _record_id(F.col("holder"), F.col("payload_digest"), F.lit(1))).alias("refers_to"),
        )
    )


def write_archives(
    pages: DataFrame, folder: str | None = None, date: str = "2026-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write every page to gzipped archives under ``folder``; returns (path, records).

    The folder must be one that all executors share. An attempt writes files of
    its own name, and only those of attempts that succeeded are in the result.
    """
    folder = folder or fresh_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        fs, base = pafs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        out, done, number = None, [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number:04d}.warc.gz"
                    out, number = fs.open_output_stream(f"{base}/{name}", compression=None), number + 1
                    done.append([f"{folder}/{name}", 0])
                for record in _segments(row, segment_bytes, date):
                    out.write(gzip.compress(record, 5, mtime=0))
                    done[-1][1] += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pd.DataFrame(done, columns=["path", "records"])

    return materialize(with_revisits(pages).mapInPandas(_nulls_as_none(write), "path string, records long"))


def _nulls_as_none(fn):
    """pandas turns missing strings into NaN in places; give them back as None."""
    return lambda batches: fn(b.astype(object).where(b.notna(), None) for b in batches)


def _parsed(stream) -> Iterator[tuple]:
    """The records of an open archive, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name.strip().lower()] = value.strip()
        length = int(head["content-length"])
        content = stream.read(length)
        if len(content) != length:
            raise ValueError("the archive ends within a record")
        record_id, refers_to, origin_id = (
            head[name].strip("<>") if name in head else None
            for name in ("warc-record-id", "warc-refers-to", "warc-segment-origin-id")
        )
        digest = head.get("warc-payload-digest")
        yield (
            record_id, head["warc-type"], head.get("warc-target-uri"), refers_to,
            digest and base64.b32decode(digest.partition(":")[2]).hex(),
            int(head.get("warc-segment-number", 0)), origin_id or record_id,
            int(head["warc-segment-total-length"]) if "warc-segment-total-length" in head else None, content,
        )


def read_records(archives: DataFrame, batch_bytes: int = 8 << 20) -> DataFrame:
    """Every record of the archives in column ``path``, as it is stored."""
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["path"]:
                fs, path = pafs.FileSystem.from_uri(uri)
                rows, size = [], 0
                with fs.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                    for record in _parsed(stream):
                        rows.append(record)
                        size += len(record[-1])
                        if size >= batch_bytes:
                            yield pd.DataFrame(rows, columns=columns).astype({"total_length": "Int64"})
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype({"total_length": "Int64"})

    files = archives.count()
    return archives.select("path").repartition(max(1, files)).mapInPandas(read, RECORDS)


def _payload(content: bytes) -> tuple[bytes | None, int]:
    """Payload and its length, from an HTTP response; a revisit has the length only."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding") == b"chunked":
        body = dechunked(body)
        return body, len(body)
    length = int(fields[b"content-length"])
    return (body, length) if len(body) == length else (None, length)


def read_payloads(archives: DataFrame) -> DataFrame:
    """Responses and revisits with their payloads, continuations put back in place.

    Segments are grouped by the id of the record that they continue and joined in
    the order of their numbers. A gap, a missing end or another total length than
    the last segment states is an error, as is a payload that its digest belies.
    Whole records don't move; only segments are shuffled.
    """
    records = read_records(archives)
    segment = F.struct("segment", "total_length", "content")
    joined = (
        records.where("segment > 0").groupBy("origin_id")
        .agg(F.array_sort(F.collect_list(segment)).alias("parts"),
             *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "target", "refers_to", "payload_digest")))
    )
    whole = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["content"]))
    last = F.element_at("parts", -1)
    sound = (last["segment"] == F.size("parts")) & (last["total_length"] == F.octet_length("content"))
    columns = ["record_id", "record_type", "target", "refers_to", "payload_digest", "content"]
    joined = (
        joined.withColumn("content", whole)
        .withColumn("content", F.when(F.coalesce(sound, F.lit(False)), F.col("content")).otherwise(
            F.raise_error(F.concat(F.lit("incomplete segments of "), F.col("origin_id")))))
        .withColumnRenamed("origin_id", "record_id")
        .select(columns)
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_payload(bytes(c)) for c in batch.pop("content")]
            batch["payload_bytes"] = [n for _, n in found]
            batch["payload"] = [p for p, _ in found]
            for p, digest in zip(batch["payload"], batch["payload_digest"], strict=True):
                if p is not None and digest and hashlib.sha1(p).hexdigest() != digest:
                    raise ValueError("a payload differs from its digest")
            yield batch

    return records.where("segment = 0").select(columns).unionByName(joined).mapInPandas(decode, PAYLOADS)
