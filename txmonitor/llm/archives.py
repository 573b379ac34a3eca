"""Web archives: conversion of ARC files, the format before WARC, to WARC files without repeated payloads."""

from __future__ import annotations

import base64
import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmonitor.llm.common import saved, stored

FILE_BYTES = 16 << 20  # uncompressed bytes after which a new archive file begins
BATCH_BYTES = 4 << 20  # bytes of records that are passed to Spark together
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Fields of a record's header line by version of the ARC format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"),
}
ARC_SCHEMA = "file string, offset long, url string, ip string, date string, mime string, http binary, payload binary, truncated boolean"
WARC_SCHEMA = (
    "record_id string, warc_type string, warc_date string, target_uri string, content_type string, refers_to string, "
    "payload_digest string, payload_bytes long, http binary, payload binary"
)


def _opened(content: pa.Buffer) -> BinaryIO:
    """The archive as a stream, also where it consists of compressed records."""
    plain = pa.BufferReader(content)
    return gzip.GzipFile(fileobj=plain) if content[:2].to_pybytes() == b"\x1f\x8b" else io.BufferedReader(plain)


def _parted(block: bytes, is_http: bool) -> tuple[bytes | None, bytes]:
    """The header of an HTTP response, with the blank line behind it, and its payload."""
    end = re.search(rb"\r?\n\r?\n", block) if is_http else None
    return (block[: end.end()], block[end.end() :]) if end else (None, block)


def arc_records(archive: BinaryIO) -> Iterator[tuple]:
    """Records of an ARC file as ``offset, url, ip, date, mime, http, payload, truncated``.

    The file begins with a record that names its version; the version tells which fields a header line
    has. A header line ends with the length of the record. A URL may contain spaces. The last record of an
    interrupted file is returned as far as it goes, as ``truncated``.
    """
    version = 0
    while True:
        offset = archive.tell()
        line = archive.readline()
        if not line:
            return
        if not line.strip():
            continue
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        fields = ARC_FIELDS[version or (1 if len(text.split(" ")) == 5 else 2)]
        values = dict(zip(fields, text.rsplit(" ", len(fields) - 1)))
        if not values.get("length", "").isdecimal():
            raise ValueError(f"no ARC record at byte {offset}: {text[:200]!r}")
        length = int(values["length"])
        block = archive.read(length)
        if not version:
            version = int(block.split(b" ", 1)[0])
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown version {version} of the ARC format")
            continue
        http, payload = _parted(block, block.startswith(b"HTTP/"))
        yield offset, values["url"], values["ip"], values["date"], values["mime"], http, payload, len(block) < length


def warc_records(archive: BinaryIO) -> Iterator[tuple]:
    """Records of a WARC file with the fields of ``WARC_SCHEMA``."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record before byte {archive.tell()}: {line[:200]!r}")
        named = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            named[name.lower()] = value.strip()
        length = int(named["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError(f"the WARC file ends within record {named['warc-record-id']}")
        http, payload = _parted(block, named.get("content-type", "").startswith("application/http"))
        digest = named.get("warc-payload-digest", "").removeprefix("sha1:")
        yield (
            named["warc-record-id"],
            named["warc-type"],
            named["warc-date"],
            named.get("warc-target-uri"),
            named.get("content-type"),
            named.get("warc-refers-to"),
            base64.b32decode(digest).hex() if digest else None,
            int(named.get("x-payload-length", len(payload))),
            http,
            payload,
        )


def _read(spark: SparkSession, path: str, schema: str, records: Callable[[BinaryIO], Iterator[tuple]], with_file: bool) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

        rows, size = [], 0
        for files in batches:
            for file, content in zip(files.column(0).to_pylist(), files.column(1)):
                for record in records(_opened(content.as_buffer())):
                    rows.append((file, *record) if with_file else record)
                    size += sum(len(value) for value in record if isinstance(value, bytes)) + 500
                    if size > BATCH_BYTES:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select(F.regexp_extract("path", "[^/]*$", 0).alias("file"), "content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files in a folder, compressed or not; see :func:`arc_records`.

    A file is read by one task as a whole. A file that is no ARC archive ends the job with an error.
    """
    return _read(spark, path, ARC_SCHEMA, arc_records, True)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, compressed or not, with the fields of ``WARC_SCHEMA``."""
    return _read(spark, path, WARC_SCHEMA, warc_records, False)


def write_archives(contents: DataFrame, path: str) -> None:
    """Write each row's ``content``, whole gzip members, to a file of its own in the new folder ``path``.

    Spark's text writer puts the bytes in place, so the files appear only once their tasks have succeeded,
    on any storage that Spark can write. The line end behind the text is an empty gzip member.
    """
    end = gzip.compress(b"", mtime=0).decode("latin-1")
    text = contents.select(F.col("content").cast("string").alias("value"))
    text.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def archive_files(records: Iterator[bytes], begin: Callable[[], bytes]) -> Iterator[pa.RecordBatch]:
    """Contents of archive files for :func:`write_archives`: each record a gzip member, the first one from ``begin``."""

    def member(record: bytes) -> bytes:
        packer = zlib.compressobj(wbits=31)
        return packer.compress(record) + packer.flush()

    held, size = [], 0
    for record in records:
        held = held or [member(begin())]
        held.append(member(record))
        size += len(record)
        if size > FILE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], ["content"])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], ["content"])


def as_warc(records: DataFrame, order: Column | None = None, least_bytes: int = 1000) -> DataFrame:
    """The WARC records that stand for ARC records.

    ``records`` has the columns of :func:`read_arc`. Identifiers are derived from the place of a record in
    its file, so a conversion that runs again gives the same ones. HTTP responses become ``response``
    records, all others ``resource`` records. Of records with equal payloads of ``least_bytes`` or more,
    the one with the greatest ``order`` (else the latest date) keeps its payload; the others become
    ``revisit`` records that refer to it. Truncated records are never compared.

    Returns the columns of ``WARC_SCHEMA`` and ``ip, truncated, refers_to_uri, refers_to_date``.
    """
    place = F.md5(F.concat_ws("\n", "file", F.col("offset").cast("string"), "url", "date"))
    uuid = F.regexp_replace(place, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5")
    date = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    named = records.select(
        F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")).alias("record_id"),
        F.when(F.col("http").isNotNull(), "response").otherwise("resource").alias("warc_type"),
        date.alias("warc_date"),
        F.col("url").alias("target_uri"),
        F.when(F.col("http").isNotNull(), "application/http; msgtype=response").otherwise(F.col("mime")).alias("content_type"),
        F.sha1("payload").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "http",
        "payload",
        "ip",
        "truncated",
        (F.col("date") if order is None else order).alias("order"),
    )
    known = saved(
        named.where(~F.col("truncated") & (F.col("payload_bytes") >= least_bytes)).select(
            "payload_digest", "record_id", "order", F.struct("order", "record_id", "target_uri", "warc_date").alias("place")
        )
    )
    first = known.groupBy("payload_digest").agg(F.max("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    # As a table of known size, so that Spark leaves the payloads in place where the revisits are few enough to be sent.
    revisits = stored(known.join(first, "payload_digest").where("record_id != first.record_id").select("record_id", "first"))
    return named.drop("order").join(revisits, "record_id", "left").select(
        "record_id",
        F.when(F.col("first").isNotNull(), "revisit").otherwise(F.col("warc_type")).alias("warc_type"),
        *("warc_date", "target_uri", "content_type", F.col("first.record_id").alias("refers_to"), "payload_digest", "payload_bytes", "http"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
        *("ip", "truncated", F.col("first.target_uri").alias("refers_to_uri"), F.col("first.warc_date").alias("refers_to_date")),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records of :func:`as_warc` as WARC 1.1 files to the new folder ``path``, each record compressed on its own."""

    def record(fields: dict[str, object], block: bytes) -> bytes:
        lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
        return b"".join([b"WARC/1.1\r\n", *map(str.encode, lines), b"Content-Length: %d\r\n\r\n" % len(block), block, b"\r\n\r\n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest: dict = {}

        def written() -> Iterator[bytes]:
            for batch in batches:
                for row in range(batch.num_rows):
                    values = {name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                    latest.update(values)
                    fields = {
                        "WARC-Type": values["warc_type"],
                        "WARC-Record-ID": values["record_id"],
                        "WARC-Date": values["warc_date"],
                        "WARC-Target-URI": values["target_uri"],
                        "WARC-IP-Address": values["ip"],
                        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(values["payload_digest"])).decode(),
                        "WARC-Truncated": "unspecified" if values["truncated"] else None,
                        "Content-Type": values["content_type"],
                    }
                    if values["warc_type"] == "revisit":
                        fields |= {
                            "WARC-Profile": PROFILE,
                            "WARC-Refers-To": values["refers_to"],
                            "WARC-Refers-To-Target-URI": values["refers_to_uri"],
                            "WARC-Refers-To-Date": values["refers_to_date"],
                            "X-Payload-Length": values["payload_bytes"],
                        }
                    yield record(fields, (values["http"] or b"") + (values["payload"] or b""))

        def information() -> bytes:
            first = latest["record_id"].replace("-3", "-5", 1)  # an identifier of its own, the same in each run
            fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": first, "WARC-Date": latest["warc_date"], "Content-Type": "application/warc-fields"}
            return record(fields, b"format: WARC File Format 1.1\r\ndescription: converted from ARC files\r\n")

        yield from archive_files(written(), information)

    write_archives(records.mapInArrow(run, "content binary"), path)
