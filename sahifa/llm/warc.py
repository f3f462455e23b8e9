"""WARC archives as a Spark data source.

Each record is a gzip member of its own whose header notes the member's length.  A reader takes
the record's headers first; if a pushed filter rejects them, or nobody asks for the payload, it
moves on to the next member without decoding the rest.  Files and long stretches of them are read
in parallel.  Compressed archives of other origin may hold many records in a member, so they are
decoded from start to end.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from sahifa.sources.tables import read_table
from sahifa.sources.workspace import new_workspace

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
STRETCH = 32 << 20  # bytes of an archive for each task
CHUNK = 1 << 20
BATCH = 8 << 20
OWN = "records-"  # how the names of files begin that WarcWriter wrote
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_MEMBER = struct.Struct("<4sIBBH2sHII")  # a gzip header with the extra field "sl": lengths of the member and of its content
_START = b"\x1f\x8b\x08\x04"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _member(content: bytes) -> bytes:
    squeeze = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = squeeze.compress(content) + squeeze.flush()
    length = _MEMBER.size + len(body) + 8
    head = _MEMBER.pack(_START, 0, 0, 255, 12, b"sl", 8, length, len(content) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _record(row: dict) -> bytes:
    """A response with its payload, or without one a revisit of the record that has it."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": "sha1:" + row["payload_digest"],
              "WARC-Refers-To": row["refers_to"], "WARC-Profile": PROFILE if row["record_type"] == "revisit" else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload)}
    lines = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + http + payload + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    file: str
    starts: list[int]  # where stretches of the file begin; the last value is its end


class WarcWriter(DataSourceArrowWriter):
    """Every attempt of a task writes a file of its own; the manifest names those that count."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        name, at, starts = f"{OWN}{uuid.uuid4().hex}.warc.gz", 0, [0]
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    member = _member(_record(row))
                    if at - starts[-1] >= STRETCH:
                        starts.append(at)
                    out.write(member)
                    at += len(member)
        return Written(name, [*starts, at])

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/manifest-{uuid.uuid4().hex}.json", compression=None) as out:
            out.write(json.dumps([[m.file, m.starts] for m in messages if m]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files without a manifest are never read."""


class _Bytes:
    """A stretch of a file, read in chunks; skipping far ahead reads nothing."""

    def __init__(self, file: pa.NativeFile, at: int, end: int | None):
        self.file, self.at, self.end, self.held = file, at, end, b""
        if at:
            file.seek(at)

    def peek(self, n: int) -> bytes:
        while len(self.held) < n and (more := self.file.read(max(CHUNK, n - len(self.held)))):
            self.held += more
        return self.held[:n]

    def skip(self, n: int) -> None:
        left = n - len(self.held)
        if left > 0 and self.file.seekable():
            self.file.seek(self.at + n)
        while left > 0 and not self.file.seekable() and (more := self.file.read(min(left, CHUNK))):
            left -= len(more)
        self.held, self.at = self.held[n:], self.at + n


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for x in filters:
            if isinstance(x, (EqualTo, In)) and len(x.attribute) == 1 and x.attribute[0] in HEADERS:
                self.wanted.append((x.attribute[0], {x.value} if isinstance(x, EqualTo) else set(x.value)))
            else:
                yield x

    def partitions(self) -> list[InputPartition]:
        system, folder = _open(self.path)
        files = system.get_file_info(fs.FileSelector(folder))
        known = {}
        for f in files:
            if f.base_name.startswith("manifest-"):
                with system.open_input_stream(f.path, compression=None) as file:
                    known.update(json.loads(file.read()))
        # Files of the writer's own that no manifest names are left from failed attempts.
        others = [f.path for f in files if f.base_name.endswith((".warc", ".warc.gz")) and f.base_name not in known and not f.base_name.startswith(OWN)]
        return [InputPartition((path, 0, None)) for path in others] + [
            InputPartition((f"{folder}/{name}", a, b)) for name, starts in known.items() for a, b in zip(starts, starts[1:]) if b > a]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's only partition where there are no archives
            return
        path, start, end = partition.value
        system, _ = _open(self.path)
        schema = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        packed = path.endswith(".gz")
        foreign = packed and end is None
        with system.open_input_stream(path, compression="gzip") if foreign else system.open_input_file(path) as file:
            rows, size = [], 0
            for row in self._records(_Bytes(file, start, end), packed and not foreign):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, data: _Bytes, packed: bool) -> Iterator[dict]:
        while (data.end is None or data.at < data.end) and data.peek(1):
            unpack = zlib.decompressobj(31) if packed else None
            content, taken = b"", 0

            def grow() -> bool:
                """Decode a little more of the record; False at its end."""
                nonlocal content, taken
                if unpack is None:
                    content = data.peek(len(content) + CHUNK)
                    return len(content) > taken and bool(taken := len(content))
                if unpack.eof:
                    return False
                source = unpack.unconsumed_tail or data.peek(taken + CHUNK)[taken:]
                if not source:
                    raise ValueError("an archive ends within a record")
                fresh = not unpack.unconsumed_tail
                content += unpack.decompress(source, 4096 if len(content) < 4096 else CHUNK)
                taken += len(source) if fresh else 0
                return True

            while b"\r\n\r\n" not in content and grow():
                pass
            head, _, _ = content.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
            row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
            row["payload_digest"] = row["payload_digest"].removeprefix("sha1:") if row["payload_digest"] else None
            body, length = len(head) + 4, int(fields.get("content-length", 0))
            wanted = all(row[c] in values for c, values in self.wanted)
            if wanted:
                http = "application/http" in fields.get("content-type", "")
                while http and b"\r\n\r\n" not in content[body:body + length] and len(content) < body + length and grow():
                    pass
                inner = content[body:body + length].partition(b"\r\n\r\n")[0] if http else b""
                sizes = [x.split(b":")[1] for x in inner.lower().split(b"\r\n") if x.startswith(b"content-length:")]
                begin = body + (len(inner) + 4 if http else 0)
                row["payload_bytes"] = int(sizes[0]) if sizes else body + length - begin
                row["payload"] = None
                if self.payload and row["record_type"] != "revisit":
                    while len(content) < body + length and grow():
                        pass
                    row["payload"] = content[begin:body + length]
            if packed:
                data.skip(_MEMBER.unpack(data.peek(_MEMBER.size))[7])
            else:
                data.skip(body + length)
                while blank := len(rest := data.peek(64)) - len(rest.lstrip(b"\r\n")):
                    data.skip(blank)
            if wanted:
                yield row


class WarcSource(DataSource):
    """``spark.read.format("warc").option("payload", "true").load(folder)``; the payload is null without the option."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], str(self.options.get("payload", "false")).lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def _base32(digest: Column) -> Column:
    """A hexadecimal digest as archives note it."""
    return F.udf(lambda x: x and base64.b32encode(bytes.fromhex(x)).decode(), "string", useArrow=True)(digest)


def write_archive(pages: DataFrame, path: str, record_id: str = "page_id", uri: str = "url", text: str = "html", least: int = 0) -> None:
    """Add a record for each row to the archive in folder ``path``.

    The payload is ``text`` in UTF-8, empty if null.  Of records with equal payloads of ``least``
    or more bytes, the one with the largest id is a response and the others are revisits of it;
    rows that repeat that id are responses too.  Smaller payloads are always responses.
    """
    rows = pages.select(F.col(record_id).alias("id"), F.col(uri).alias("target_uri"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.max("id").alias("first"))
    revisit = (F.octet_length("payload") >= least) & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:record:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    records = rows.join(first, "digest").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name("id").alias("record_id"), "target_uri",
        F.when(revisit, name("first")).alias("refers_to"), _base32(F.col("digest")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The records of all archives in folder ``path``, written here or elsewhere; filters on headers reach the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def describe_pages(found: DataFrame) -> DataFrame:
    """Ids, sizes and digests of records read with their payloads; a revisit has the digest that its header notes."""
    number = lambda c: F.regexp_extract(c, r"^<urn:record:(-?\d+)>$", 1).try_cast("long")
    same = F.col("payload").isNull() | (F.octet_length("payload") == F.col("payload_bytes"))
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(_base32(F.sha1("payload")))
    return found.select(number("record_id").alias("page_id"), F.when(same, F.col("payload_bytes")).alias("payload_bytes"),
                        digest.alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive and read them back, with digests of what was read."""
    path = new_workspace(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return describe_pages(read_archive(spark, path, payload=True))
