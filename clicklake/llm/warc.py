"""A data source for WARC archives of gzipped records: ``spark.read.format("warc")``.

Each record is a gzip member of its own, whose header carries the member's length in an
extra field.  A reader can thus inflate the first bytes of a record, decide by its WARC
headers, and move on to the next record without inflating the payload.  Archives without
that field are read too, by inflating record after record.

A response is stored as an HTTP message, and its payload is what follows the HTTP headers, so
that other readers find what they expect.  Paths without a scheme lie in the cluster's default
file system.
"""

from __future__ import annotations

import json
import posixpath
import struct
import uuid
import zlib
from datetime import datetime, timezone
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "payload_length long, refers_to string, payload binary")
#: The WARC header behind each text column.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length", "refers_to": "WARC-Refers-To",
}
#: Columns whose values stand in angle brackets.
_URIS = ("record_id", "refers_to")
_HTTP = "application/http; msgtype=response"
#: Headers that records of a type have besides.
_FIXED = {
    "response": (f"Content-Type: {_HTTP}",),
    "revisit": (f"Content-Type: {_HTTP}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
}
_MANIFEST = "_archives.json"
_ARROW = pa.schema([(name, pa.int64() if name == "payload_length" else pa.string()) for name in HEADERS] + [("payload", pa.binary())])
#: A gzip header with an extra field "sl" of eight bytes: the member's length.
_MEMBER = struct.Struct("<4sIBBH2sHQ")
_MAGIC = b"\x1f\x8b\x08\x04"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path for Arrow, which knows S3 by one name only."""
    scheme, colon, rest = path.partition("://")
    if scheme in ("s3a", "s3n"):
        path = f"s3{colon}{rest}"
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def member(fields: dict[str, Any], level: int) -> bytes:
    """One record as a gzip member; without a date it gets the present time."""
    payload, kind = fields.get("payload") or b"", fields.get("record_type")
    given = {name: " ".join(str(fields[name]).split()) for name in HEADERS if fields.get(name) is not None}
    given.setdefault("date", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    given |= {name: f"<{given[name]}>" for name in _URIS if name in given}
    lines = [f"{header}: {given[name]}" for name, header in HEADERS.items() if name in given]
    if kind == "response":
        payload = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
    lines += [*_FIXED.get(kind, ("Content-Type: application/octet-stream",)), f"Content-Length: {len(payload)}"]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + payload + b"\r\n\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    trailer = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    length = _MEMBER.size + len(body) + len(trailer)
    return _MEMBER.pack(_MAGIC, 0, 0, 255, 12, b"sl", 8, length) + body + trailer


def _parsed(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(source: BinaryIO, wanted: dict[str, set[str]], payloads: bool) -> Iterator[dict[str, Any]]:
    """The records of an archive whose headers have the wanted values."""
    start = 0
    while True:
        source.seek(start)
        chunk = source.read(4096)
        if not chunk:
            return
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        data = inflater.decompress(chunk)
        while b"\r\n\r\n" not in data and not inflater.eof:
            more = source.read(4096)
            if not more:
                raise ValueError(f"the record at byte {start} is cut short")
            data += inflater.decompress(more)
        head, _, body = data.partition(b"\r\n\r\n")
        found = _parsed(head)
        row: dict[str, Any] = {name: found.get(header.lower()) for name, header in HEADERS.items()}
        row |= {name: row[name].strip("<>") for name in _URIS if row[name]}
        row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
        take = all(row[name] in values for name, values in wanted.items())
        marked = chunk[:4] == _MAGIC and chunk[12:14] == b"sl" and len(chunk) >= _MEMBER.size
        if not marked or (take and payloads):
            parts = [body]
            while not inflater.eof:
                more = source.read(1 << 16)
                if not more:
                    raise ValueError(f"the record at byte {start} is cut short")
                parts.append(inflater.decompress(more))
            body = b"".join(parts)
        if take:
            length = int(found.get("content-length", 0))
            content = body[:length]
            if found.get("content-type", "").startswith("application/http") and content.startswith(b"HTTP/"):
                content = content.partition(b"\r\n\r\n")[2]
            row["payload"] = content if payloads and row["record_type"] != "revisit" else None
            yield row
        start = start + _MEMBER.unpack_from(chunk)[-1] if marked else source.tell() - len(inflater.unused_data)


@dataclass
class Archive(InputPartition):
    """One archive file."""

    path: str


class WarcReader(DataSourceReader):
    """Reads each archive in a task of its own; equality filters on header columns are applied to the headers."""

    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for each in filters:
            column = each.attribute[0] if isinstance(each, (EqualTo, In)) else None
            if column not in HEADERS or column == "payload_length":
                yield each
                continue
            values = {each.value} if isinstance(each, EqualTo) else set(each.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[Archive]:
        files, root = _located(self.path)
        manifest = posixpath.join(root, _MANIFEST)
        if files.get_file_info(manifest).type == fs.FileType.File:
            with files.open_input_stream(manifest) as stored:
                names = [posixpath.join(root, name) for name in json.loads(stored.read())]
        else:
            names = sorted(f.path for f in files.get_file_info(fs.FileSelector(root)) if f.path.endswith(".warc.gz"))
        return [Archive(name) for name in names]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        files, _ = _located(self.path)
        with files.open_input_file(partition.path) as source:
            rows, size = [], 0
            for row in records(source, self.wanted, self.payloads):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)


@dataclass
class Written(WriterCommitMessage):
    """The archives that one task wrote."""

    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes archives of about ``file_bytes``; a manifest lists those of the tasks that succeeded."""

    def __init__(self, options: dict[str, str]):
        self.path, self.level = options["path"], int(options.get("level", "1"))
        self.file_bytes = int(options.get("file_bytes", 256 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = _located(self.path)
        files.create_dir(root, recursive=True)
        names, target, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if target is None or size > self.file_bytes:
                    if target is not None:
                        target.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    target, size = files.open_output_stream(posixpath.join(root, names[-1]), compression=None), 0
                packed = member(row, self.level)
                target.write(packed)
                size += len(packed)
        if target is not None:
            target.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = _located(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(posixpath.join(root, _MANIFEST)) as manifest:
            manifest.write(json.dumps([name for message in messages if message for name in message.names]).encode())


class WarcDataSource(DataSource):
    """WARC archives in a folder; see the module's text for options ``payloads``, ``level`` and ``file_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to a session, with header filters pushed into the reader."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme of the file system that the cluster finds it in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def archive(records_: DataFrame, folder: str) -> None:
    """Write rows of ``SCHEMA`` to a new folder of archives."""
    register(records_.sparkSession)
    records_.write.format("warc").mode("append").save(_qualified(records_.sparkSession, folder))


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of a folder of archives; without ``payloads`` none is inflated."""
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(_qualified(spark, folder))
