"""WARC archives as tables of chunks.

A record travels as rows of record id and chunk number, never as one large
value: payloads are cut into chunks before they are written and are read back
chunk by chunk, each row carrying the SHA-1 of the payload so far.  A payload
that occurred before is written as a revisit of the record that holds it.

Each task writes its own gzip-compressed archive.  The names of finished
archives are results of the tasks, so what a lost task left behind is ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.session import materialize, workspace

CHUNK = 1 << 20
LEAST_REVISITED = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id long, record_type string, refers_to long, target_uri string, payload_bytes long, "
          "payload_digest string, chunk_no long, chunk binary, sha1_so_far string, is_last boolean")


def payload_chunks(pages: DataFrame, page_id: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """One row per record and chunk, in order, with the record's fields.

    Of records with the same payload of at least 1,000 bytes the one with the
    largest id is a response and the others are revisits of it, which have one
    empty chunk.  A NULL body is an empty payload.
    """
    records = pages.select(F.col(page_id).cast("long").alias("record_id"), F.col(url).alias("target_uri"),
                           F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8").alias("payload"))
    records = records.select("*", F.sha1("payload").alias("payload_digest"),
                             F.octet_length("payload").cast("long").alias("payload_bytes"))
    copies = (records.where(F.col("payload_bytes") >= LEAST_REVISITED)
              .groupBy("payload_digest").agg(F.max("record_id").alias("holder"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisit = F.col("holder").isNotNull() & (F.col("holder") != F.col("record_id"))
    starts = F.sequence(F.lit(0), F.greatest(F.col("payload_bytes").cast("int") - 1, F.lit(0)), F.lit(CHUNK))
    chunks = F.when(revisit, F.array(F.lit(b""))).otherwise(
        F.transform(starts, lambda at: F.substring("payload", at + 1, F.lit(CHUNK))))
    return (records.join(materialize(copies), "payload_digest", "left")
            .select("record_id", F.when(revisit, F.col("holder")).alias("refers_to"), "target_uri",
                    "payload_bytes", "payload_digest", F.posexplode(chunks).alias("chunk_no", "chunk")))


def _header(r: dict) -> bytes:
    """The WARC and HTTP headers in front of a record's payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {r['payload_bytes']}\r\n\r\n")
    revisit = r["refers_to"] is not None
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", r["target_uri"] or "")
    digest = base64.b32encode(bytes.fromhex(r["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{r['record_id']}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
             *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{r['refers_to']}>"] if revisit else []),
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else r['payload_bytes'])}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode("utf-8", "surrogatepass")


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write archives below ``folder`` and return their ``path`` and ``records``.

    ``folder`` is any place that all workers reach.  The chunks of a record
    follow each other within a partition, as :func:`payload_chunks` gives them.
    """
    def write(batches):
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, name = FileSystem.from_uri(path)
        records, packed = 0, None
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for r in batch.to_pylist():
                    if r["chunk_no"] == 0:
                        if packed:
                            out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                        packed = zlib.compressobj(4, zlib.DEFLATED, 31)
                        out.write(packed.compress(_header(r)))
                        records += 1
                    out.write(packed.compress(r["chunk"]))
            if packed:
                out.write(packed.compress(b"\r\n\r\n") + packed.flush())
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    return materialize(chunks.mapInArrow(write, "path string, records long").where("records > 0"))


def _fields(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.decode("utf-8").lower()] = value.strip().decode("utf-8", "replace")
    return fields


def _page(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def _read_archive(path: str):
    """Rows of ``CHUNKS`` from one archive, holding one chunk at a time."""
    store, name = FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
        while (line := stream.readline()):
            if not line.strip():
                continue
            warc = _fields(stream)
            before = stream.tell()
            http = _fields(stream)
            left = int(warc["content-length"]) - (stream.tell() - before)
            revisit = warc["warc-type"] == "revisit"
            sha1, number = hashlib.sha1(), 0
            while True:
                chunk = stream.read(min(left, CHUNK))
                if len(chunk) < min(left, CHUNK):
                    raise EOFError(f"{path} ends within a record")
                left -= len(chunk)
                sha1.update(chunk)
                digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
                if not left and not revisit and sha1.hexdigest() != digest:
                    raise ValueError(f"{path}: a payload does not have its digest")
                yield (_page(warc["warc-record-id"]), warc["warc-type"],
                       _page(warc["warc-refers-to"]) if revisit else None, warc["warc-target-uri"],
                       int(http["content-length"]), digest, number, chunk, sha1.hexdigest(), not left)
                number += 1
                if not left:
                    break


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunks of all records in the archives named by ``path``.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload,
    for revisits too.  Damaged archives fail the job.
    """
    names = [f.split()[0] for f in CHUNKS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(),
             pa.binary(), pa.string(), pa.bool_()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches):
        for paths in batches:
            for path in paths.column("path").to_pylist():
                rows, size = [], 0
                for row in _read_archive(path):
                    rows.append(row)
                    size += len(row[7])
                    if size > 8 * CHUNK or len(rows) >= 5000:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return archives.select("path").mapInArrow(read, CHUNKS)


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write a record for each page to new archives and read them back."""
    return read_archives(write_archives(payload_chunks(pages), workspace(spark, "warc")))
