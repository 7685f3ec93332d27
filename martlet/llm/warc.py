"""Web archives: writing pages with revisit records, and reading damaged files.

Every record is a gzip member of its own.  The reader checks length and digest
of each record.  Where a check fails it looks for the next gzip member or plain
``WARC/`` version line that opens a valid record, goes on from there, and
reports the bytes in between as a gap.  A member may hold many records, and those
before a damaged part of it are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.store import fresh_folder, open_store, read_columns, slices, write_and_reread

VERSION = b"WARC/1.1"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
OPENING = re.compile(rb"\x1f\x8b\x08|" + VERSION_LINE.pattern)
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, n_records long"
FOUND = ("path string, at long, until long, gap boolean, page_id long, url string, payload_bytes long, "
         "payload_digest string, record_type string, refers_to long, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def matches(told: str, payload: bytes) -> bool:
    """Whether a labelled digest, in base 32 or hexadecimal, is that of the payload; unknown algorithms are not checked."""
    label, _, value = told.rpartition(":")
    algorithm = label.lower().replace("-", "") or "sha1"
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(algorithm, payload).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the page with the same payload.

    ``WARC-Payload-Length`` is an extension field, for the full size of a revisited payload.
    """
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    body = HTTP % len(payload) + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Payload-Length", len(payload)),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    head = VERSION + b"\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


def parse(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at ``at`` of uncompressed bytes and where it ends, or None if a check fails."""
    end = data.find(b"\r\n\r\n", at)
    if not VERSION_LINE.match(data, at) or end < 0:
        return None
    lines = data[at:end].decode(errors="replace").split("\r\n")[1:]
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not size.isdecimal() or data[end + 4 + int(size):end + 8 + int(size)] != b"\r\n\r\n":
        return None
    payload = data[end + 4:end + 4 + int(size)].partition(b"\r\n\r\n")[2]
    whole = fields.get("warc-type") != "revisit"
    told = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    full_size = fields.get("warc-payload-length", "0")
    if not full_size.isdecimal() or (whole and told and not matches(told, payload)):
        return None
    number = lambda key: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(key, ""))) else None
    return {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
            "payload_bytes": len(payload) if whole else int(full_size),
            "payload_digest": told or digest(payload), "record_type": fields.get("warc-type"),
            "refers_to": number("warc-refers-to"), "payload": payload if whole else None}, end + 8 + int(size)


def records_at(data: bytes, at: int) -> tuple[list[dict | None], int] | None:
    """What a byte of a file opens, and where that ends: one plain record, or those of a gzip member.

    None stands for a damaged part between the records of a member.  A member that breaks
    off gives the records before the damage.
    """
    if data[at:at + 2] != b"\x1f\x8b":
        return ([found[0]], found[1]) if (found := parse(data, at)) else None
    unpacker, out, end = zlib.decompressobj(wbits=31), [], at
    try:
        while not unpacker.eof and end < len(data):
            out.append(unpacker.decompress(data[end:end + (1 << 14)]))
            end += 1 << 14
    except zlib.error:
        pass
    records = [r for _, _, r in salvage(b"".join(out))]
    if not any(records):
        return None
    return records, min(end, len(data)) - len(unpacker.unused_data)


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """(first byte, end, record) of all that can be read of a file; the record is None for a gap.

    Records and gaps inside a gzip member have the member's bytes.
    """
    at = 0
    while at < len(data):
        start = at
        while (found := records_at(data, at)) is None:
            following = OPENING.search(data, at + 1)
            at = following.start() if following else len(data)
            if at == len(data):
                break
        if at > start:
            yield start, at, None
        if found:
            for record in found[0]:
                yield at, found[1], record
            at = found[1]


def write_archives(pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns the list of files.

    Of pages with equal payloads, the one with the largest id is stored as a
    response and the others revisit it.  Null html is an empty payload; a page
    without an id is a response.  Rows that repeat the largest id are responses too.
    """
    folder = fresh_folder(pages.sparkSession, "archives")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    latest = pages.groupBy("sha1").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
    pages = pages.join(latest.filter("n > 1"), "sha1", "left").select(
        "page_id", "url", "html", F.expr("CASE WHEN page_id < latest THEN latest END").alias("refers_to"))

    def write(batches):
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, n, out = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in slices(batches, "html"):
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            for r in batch.to_pylist():
                out.write(record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], date))
            n += batch.num_rows
        if out:
            out.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n])], names=["path", "n_records"])

    return write_and_reread(pages.mapInArrow(write, FILES), "archive-list")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records and gaps of archive files (column ``path``), with their first and end byte."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [x.split()[0] for x in FOUND.split(", ")]

    def read(batches):
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, own = open_store(path)
            with store.open_input_stream(own, compression=None) as stream:
                data = stream.read()
            rows, size = [], 0
            for at, until, found in salvage(data):
                rows.append({"path": path, "at": at, "until": until, "gap": found is None} | (found or {}))
                if not with_payload:
                    rows[-1]["payload"] = None
                size += len(rows[-1].get("payload") or b"")
                if size > 8 << 20 or len(rows) == 10_000:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], types[x.split()[1]]) for x in FOUND.split(", ")])
    batch_of = lambda rows: pa.record_batch([pa.array([r.get(n) for r in rows], schema.field(n).type) for n in names],
                                            schema=schema)
    return files.select("path").repartition(tasks, "path").mapInArrow(read, FOUND)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and list the records that are read back."""
    files = write_archives(read_columns(spark, root, "pages", ["page_id", "url", "html"]))
    return read_archives(files, with_payload=False).filter(~F.col("gap")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
