"""Converts legacy ARC archives of web captures to WARC, and reads WARC archives.

An ARC file begins with a description that names its version and the fields of
each record's header line; a record's last field declares its length. From
these the converter derives what WARC wants besides: record identifiers, ISO
timestamps, record types and payload digests. A payload that an earlier capture
holds already becomes a ``revisit`` of that capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.session import checkpoint_root, ship_library

ARC_FIELDS = {
    b"1": b"URL IP-address Archive-date Content-type Archive-length",
    b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
BATCH_BYTES = 8 << 20
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "record_id string, type string, uri string, ip string, date string, mime string, digest string, payload_bytes bigint, head binary, payload binary"


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _take(source: io.BufferedIOBase, length: int, name: str) -> bytes:
    block = source.read(length)
    if len(block) < length:
        raise ValueError(f"{name} ends inside a record that declares {length} bytes")
    return block


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its blank line, and payload; a block without a head is all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The captures of one ARC file, compressed or not, as rows of ``CAPTURE``."""
    source, fields, number = _opened(content), None, 0
    while line := source.readline():
        if not line.strip():
            continue
        values = line.rstrip(b"\r\n").split(b" ")
        block = _take(source, int(values[-1]), name)
        described = values[0].startswith(b"filedesc:")
        if described:
            fields = ARC_FIELDS[block.split(b" ", 1)[0]].split()
        elif fields is None or len(values) != len(fields):
            raise ValueError(f"{name} has a header line that does not fit its version: {line[:200]!r}")
        head, payload = _http_parts(block)
        digest = hashlib.sha256(payload).hexdigest()
        seed = hashlib.sha256(b"\n".join([name.encode(), b"%d" % number, line, digest.encode()])).digest()
        d = values[2].decode()
        yield {
            "record_id": f"<urn:uuid:{uuid.UUID(bytes=seed[:16], version=5)}>", "uri": values[0].decode("utf-8", "replace"), "ip": values[1].decode(),
            "type": "warcinfo" if described else "response" if head else "resource", "mime": values[3].decode("utf-8", "replace"),
            "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            "digest": digest, "payload_bytes": len(payload), "head": head, "payload": payload,
        }
        number += 1


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file, compressed or not, with their header fields in ``fields``."""
    source = _opened(content)
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name} has no record where one is due: {line[:200]!r}")
        fields = {}
        while (line := source.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        head, payload = _http_parts(_take(source, int(fields["content-length"]), name))
        yield {"fields": list(fields.items()), "head": head, "payload": payload}


def _parsed(files: DataFrame, records, schema: str, columns: list[str]) -> DataFrame:
    """Rows of the given columns from ``records`` of every file; long files come in several batches."""
    spark = files.sparkSession
    ship_library(spark)
    wanted = spark.createDataFrame([], schema).select(columns).schema
    arrow = to_arrow_schema(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column(0), b.column(1)):
                rows, size = [], 0
                for record in records(name.as_py(), content.as_py()):
                    rows.append({c: record[c] for c in columns})
                    size += len(record["payload"]) + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return files.select("path", "content").mapInArrow(run, wanted)


def _line(name: str, value: Column | str) -> Column:
    """One header line; nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(CRLF)), F.lit(""))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, min_revisit_bytes: int = 100, broadcast_rows: int = 100_000) -> None:
    """Write the captures of all ARC files under ``arc_path`` as compressed WARC files to the new folder ``warc_path``.

    Of captures with equal payloads of at least ``min_revisit_bytes``, the
    earliest (then the one with the smallest record id) is kept whole and the
    others become revisits, which keep their HTTP head only. Each archive is
    read twice: for the digests, and for the payloads. Up to ``broadcast_rows``
    revisits are sent to all tasks; more are joined by record id.
    """
    checkpoint_root(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(arc_path)
    captures = _parsed(files, arc_records, CAPTURE, ["record_id", "type", "uri", "date", "digest", "payload_bytes"])
    captures = captures.where((F.col("type") != "warcinfo") & (F.col("payload_bytes") >= min_revisit_bytes))
    first = captures.groupBy("digest").agg(F.min(F.struct("date", "record_id", "uri")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = captures.join(first, "digest").where("record_id != first.record_id").select("record_id", "first").checkpoint()
    few = revisits.limit(broadcast_rows + 1).count() <= broadcast_rows
    records = _parsed(files, arc_records, CAPTURE, [c.split()[0] for c in CAPTURE.split(", ")])
    records = records.join(F.broadcast(revisits) if few else revisits, "record_id", "left")
    again = F.col("first").isNotNull()
    info = F.col("type") == "warcinfo"
    block = F.concat("head", F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    mime = F.when(F.length("head") > 0, "application/http;msgtype=response").when(info, "text/plain").otherwise(F.col("mime"))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF), _line("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))), _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.col("date")), _line("WARC-Target-URI", F.when(~info, F.col("uri"))), _line("WARC-IP-Address", F.when(~info, F.col("ip"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), _line("WARC-Profile", F.when(again, PROFILE)),
        _line("WARC-Refers-To", F.col("first.record_id")), _line("WARC-Refers-To-Target-URI", F.col("first.uri")),
        _line("WARC-Refers-To-Date", F.col("first.date")), _line("Content-Type", mime), _line("Content-Length", F.length(block).cast("string")), F.lit(CRLF))
    # a record ends in two line breaks, which is what the writer puts after each row
    written = records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
    written.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(warc_path)


def read_warc(spark: SparkSession, warc_path: str) -> DataFrame:
    """One row per record of all WARC files under a folder: ``fields`` (header fields by lower-case name), ``head`` and ``payload``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(warc_path)
    return _parsed(files, warc_records, "fields map<string,string>, head binary, payload binary", ["fields", "head", "payload"])
