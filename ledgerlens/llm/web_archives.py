"""Convert ARC archives to WARC, with repeated payloads stored once.

ARC is the older web-archive format. Its first record names the version and the
fields of all header lines; each record is a header line, as many bytes as the
line declares, and a line break. WARC records carry more: an identifier, a type,
an ISO time and digests, which are synthesised here from the ARC fields and the
content. Of captures with equal payloads the latest stays a ``response`` record
and the others become ``revisit`` records that keep their HTTP header and refer
to it.

Archives are gzip-compressed text files whose lines are the WARC records' own.
Spark deals the records into them by record identifier, so they have similar
sizes and no large group of equal payloads meets in one task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_dir

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The records of one batch hold about this many bytes.
BATCH_BYTES = 8 << 20
# Spark reads an archive as one value of at most 2 GiB: 200 kB a record, compressed.
ARCHIVE_RECORDS = 10_000

RECORD = "record_id string, uri string, ip string, captured string, http_header binary, payload binary, payload_digest string"
ENTRY = "record_id string, type string, refers_to string, uri string, captured string, http_header string, payload_bytes long, payload_digest string"


def sha1_base32(data: bytes) -> str:
    """The digest notation of web archives: bare upper-case base32 of SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_arc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, body)`` of every document record of an ARC file.

    The version block's last line names the fields of all header lines, which
    differ between versions. A URL may hold spaces, so fields are cut from the
    right. A record cut short by the file's end gives what is there.
    """
    file = io.BytesIO(content)
    head = file.readline().split()
    if not head:
        return
    block = file.read(int(head[-1])).decode("latin-1").splitlines()
    names = next(line for line in block if line.startswith("URL ")).lower().split()
    while line := file.readline():
        if line.strip():
            fields = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
            record = dict(zip(names, fields))
            yield record, file.read(int(record["archive-length"]))


def _iso_time(digits: str) -> str:
    """A 14-digit ARC time as an ISO time."""
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(x) for x in row if isinstance(x, bytes))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _arc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.binary() if field.endswith("binary") else pa.string() for field in RECORD.split(", ")]

    def rows():
        for batch in batches:
            for content in batch.column(0):
                for fields, body in parse_arc(content.as_py() or b""):
                    header, gap, payload = body.partition(b"\r\n\r\n")
                    if not gap or not header.startswith(b"HTTP/"):
                        header, payload = b"", body
                    digest = sha1_base32(payload)
                    name = "\n".join([fields["url"], fields["archive-date"], digest, sha1_base32(header)])
                    identifier = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}"
                    yield identifier, fields["url"], fields["ip-address"], _iso_time(fields["archive-date"]), header, payload, digest

    return _batches(rows(), names, types)


def read_arc(archives: DataFrame) -> DataFrame:
    """All document records of ARC files given as rows with their bytes in ``content``."""
    return archives.select("content").mapInArrow(_arc_records, RECORD)


def revisits(records: DataFrame, order: Column | None = None) -> DataFrame:
    """``record_id, refers_to, refers_uri, refers_captured`` of records whose payload a later one repeats.

    ``order`` tells which record is later, by default the time of capture. Of equal
    ones the greater identifier counts as later.
    """
    order = F.col("captured") if order is None else order
    narrow = records.select("record_id", "uri", "captured", "payload_digest", order.alias("order"))
    latest = narrow.groupBy("payload_digest").agg(
        F.max(F.struct("order", "record_id", "uri", "captured")).alias("latest"), F.count(F.lit(1)).alias("n")
    )
    repeated = latest.where("n > 1").select("payload_digest", "latest")
    found = narrow.join(repeated, "payload_digest").where(F.col("record_id") != F.col("latest.record_id"))
    return found.select(
        "record_id",
        F.col("latest.record_id").alias("refers_to"),
        F.col("latest.uri").alias("refers_uri"),
        F.col("latest.captured").alias("refers_captured"),
    ).distinct()


def _warc_record(r: dict) -> bytes:
    """One WARC record without its final line feed."""
    revisit = r["refers_to"] is not None
    header = r["http_header"] + b"\r\n\r\n" if r["http_header"] else b""
    block = header + (b"" if revisit else r["payload"])
    http = bool(header)
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
        "WARC-Record-ID": f"<{r['record_id']}>",
        "WARC-Date": r["captured"],
        "WARC-Target-URI": r["uri"],
        "WARC-IP-Address": r["ip"],
        "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response" if http else "application/octet-stream",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{r['refers_to']}>",
            "WARC-Refers-To-Target-URI": r["refers_uri"],
            "WARC-Refers-To-Date": r["refers_captured"],
        }
    lines = [VERSION, *(f"{k}: {v}" for k, v in fields.items())]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r"


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 100):
            rendered = [_warc_record(r) for r in batch.slice(low, 100).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rendered, pa.binary())], names=["record"])


def write_warc(records: DataFrame, folder: str, order: Column | None = None) -> None:
    """Write ARC records as WARC archives of up to ``ARCHIVE_RECORDS`` records under the new ``folder``."""
    known = records.join(revisits(records, order), "record_id", "left")
    # The text writer ends each record with the line feed that it lacks.
    rendered = known.mapInArrow(_rendered, "record binary").select(F.col("record").cast("string"))
    rendered.write.option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields, block)`` of every record of a gzip-compressed WARC file."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in ENTRY.split(", ")]
    types = [pa.int64() if field.endswith("long") else pa.string() for field in ENTRY.split(", ")]

    def rows():
        for batch in batches:
            for content in batch.column(0):
                for fields, block in parse_warc(content.as_py()):
                    header, payload = b"", block
                    if fields["content-type"].startswith("application/http"):
                        header, _, payload = block.partition(b"\r\n\r\n")
                    header = header.decode("latin-1")
                    digest, size = sha1_base32(payload), len(payload)
                    if fields["warc-type"] == "revisit":
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        size = int(http_field(header, "content-length") or -1)
                    refers = fields.get("warc-refers-to", "").strip("<>") or None
                    identifier = fields["warc-record-id"].strip("<>")
                    yield identifier, fields["warc-type"], refers, fields["warc-target-uri"], fields["warc-date"], header, size, digest

    return _batches(rows(), names, types)


def http_field(header: str, name: str) -> str | None:
    """A field of an HTTP header, by its lower-case name."""
    for line in header.split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.strip().lower() == name:
            return value.strip()
    return None


def read_warc(spark, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``.

    A response's length and digest are taken from its payload, a revisit's from
    its HTTP header and its record header (length -1 where the HTTP header lacks it).
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select("content").mapInArrow(_entries, ENTRY)


def convert_archives(archives: DataFrame, order: Column | None = None) -> DataFrame:
    """Convert ARC files to WARC in the session's shared folder and read the result back.

    ``order``, over the columns of :func:`read_arc`, tells which of several records
    with one payload keeps it: the last. By default that is the one captured last.
    """
    spark = archives.sparkSession
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(read_arc(archives), folder, order)
    return read_warc(spark, folder)
