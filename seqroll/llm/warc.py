"""Web archives (WARC 1.1) as a Spark data source.

`spark.read.format("warc")` reads .warc and .warc.gz files, one task for each
group of files.  Filters on record headers are applied before a payload is
touched, and with option `payload` set to false none is decoded.  Compressed
records carry their length in the gzip header (the `sl` field), so records that
are not wanted are skipped without inflating them; archives without that field
are read through.  `df.write.format("warc")` writes one archive per task.

Paths are whatever pyarrow's file systems open: local and shared folders, HDFS, S3.
"""

from __future__ import annotations

import base64
import datetime as dt
import itertools
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringContains, StringStartsWith, WriterCommitMessage)

from seqroll.session import work_root
from seqroll.sources.tables import table_path

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
          "refers_to string, payload binary")
# Header columns and the field each one holds.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
PARTITION_BYTES = 128 << 20
CHUNK = 64 << 10
BATCH_BYTES = 8 << 20
_END = b"\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class _Record:
    """One record at `start`: its header first, its block only when asked for."""

    def __init__(self, file, start: int, zipped: bool):
        self.file, self.start, self.skip = file, start, None
        self.read = 0               # bytes taken from the file
        self.data = b""             # what they hold
        self.inflate = zlib.decompressobj(31) if zipped else None
        file.seek(start)
        while _END not in self.data and self._more():
            pass
        head, found, _ = self.data.partition(_END)
        if not found:
            raise ValueError(f"no record header at byte {start}")
        self.block = len(head) + len(_END)
        lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
        self.fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        self.length = int(self.fields["content-length"])

    def _more(self) -> bool:
        if self.inflate and self.inflate.eof:
            return False
        chunk = self.file.read(CHUNK)
        if self.inflate and not self.read and len(chunk) > 24 and chunk[3] & 4 and chunk[12:14] == b"sl":
            self.skip = struct.unpack("<I", chunk[16:20])[0]
        self.read += len(chunk)
        self.data += self.inflate.decompress(chunk) if self.inflate else chunk
        return bool(chunk)

    def content(self) -> bytes:
        parts = [self.data]
        size = len(self.data)
        while size < self.block + self.length:
            self.data = b""
            if not self._more():
                raise ValueError(f"the record at byte {self.start} ends early")
            parts.append(self.data)
            size += len(self.data)
        self.data = b"".join(parts)
        return self.data[self.block:self.block + self.length]

    def next(self) -> int:
        """Where the next record starts."""
        if not self.inflate:
            return self.start + self.block + self.length + len(_END)
        if self.skip:
            return self.start + self.skip
        while not self.inflate.eof:
            self.data = b""
            if not self._more():
                break
        return self.start + self.read - len(self.inflate.unused_data)


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool, schema: pa.Schema):
        self.path, self.payload, self.schema = path, payload, schema
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        kinds = {EqualTo: "is", In: "in", StringStartsWith: "starts", StringContains: "has"}
        for f in filters:
            if type(f) in kinds and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                self.tests.append((f.attribute[0], kinds[type(f)], f.value))
            else:
                yield f

    def partitions(self) -> list[_Files]:
        system, path = _open(self.path)
        info = system.get_file_info(path)
        found = [info] if info.is_file else system.get_file_info(
            fs.FileSelector(path, recursive=True, allow_not_found=True))
        files = sorted((f.path, f.size) for f in found
                       if f.is_file and f.path.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._")
        groups, room = [], 0
        for name, size in files:
            if not groups or size > room:
                groups.append(_Files([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(name)
            room -= size
        return groups or [_Files([])]

    def _accepts(self, row: dict) -> bool:
        for column, kind, value in self.tests:
            have = row[column]
            if have is None or not (have == value if kind == "is" else have in value if kind == "in" else
                                    have.startswith(value) if kind == "starts" else value in have):
                return False
        return True

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = _open(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                at, end = 0, file.size()
                while at < end:
                    record = _Record(file, at, path.endswith(".gz"))
                    row = {column: record.fields.get(field) for column, field in FIELDS.items()}
                    if self._accepts(row):
                        rows.append(row | self._body(record))
                        size += 500 + len(rows[-1]["payload"] or b"")
                    at = record.next()
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _body(self, record: _Record) -> dict:
        http = record.fields.get("content-type", "").startswith("application/http")
        if not http:
            return {"payload_bytes": record.length, "payload": record.content() if self.payload else None}
        while _END not in record.data[record.block:] and len(record.data) < record.block + record.length and record._more():
            pass
        head = record.data[record.block:].partition(_END)[0]
        named = re.search(rb"(?im)^content-length: *(\d+)", head)
        size = int(named[1]) if named else record.length - len(head) - len(_END)
        revisit = record.fields.get("warc-type") == "revisit"
        payload = record.content()[len(head) + len(_END):] if self.payload and not revisit else None
        return {"payload_bytes": size, "payload": payload}


@dataclass
class _Written(WriterCommitMessage):
    """The hidden and the final name of a task's archive, if it wrote one."""

    draft: str | None = None
    final: str | None = None


class WarcWriter(DataSourceArrowWriter):
    """Archives are written under hidden names; the commit gives them their own, once for each task."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        batches = (batch for batch in batches if batch.num_rows)
        first = next(batches, None)
        if first is None:       # no records, no archive
            return _Written()
        system, folder = _open(self.path)
        system.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{folder}/.{name}", compression=None) as out:
            for batch in itertools.chain([first], batches):
                for k in range(batch.num_rows):
                    out.write(_member(_record({c: batch[c][k].as_py() for c in batch.schema.names})))
        return _Written(f"{folder}/.{name}", f"{folder}/{name}")

    def commit(self, messages: list[_Written | None]) -> None:
        system, _ = _open(self.path)
        for message in messages:
            if message and message.draft:
                system.move(message.draft, message.final)

    def abort(self, messages: list[_Written | None]) -> None:
        system, _ = _open(self.path)
        for message in messages:
            if message and message.draft:
                system.delete_file(message.draft)


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + payload
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = ["WARC/1.1", f"WARC-Date: {now}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    for column, field in FIELDS.items():
        if row.get(column) is not None:
            head.append(f"{field.title().replace('Warc', 'WARC').replace('-Id', '-ID').replace('-Uri', '-URI')}: "
                        + re.sub(r"[\r\n]+", " ", row[column]))
    if row["record_type"] == "revisit":
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + _END + block + _END


def _member(data: bytes) -> bytes:
    """A gzip member whose header tells its own length."""
    deflate = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    length = 24 + len(body) + 8
    sizes = struct.pack("<2sHII", b"sl", 8, length & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(sizes)) + sizes + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        from pyspark.sql.pandas.types import to_arrow_schema
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true",
                          to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def base32_digest(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _digest(sha1: Column | str) -> Column:
    """A hexadecimal SHA-1 as archives write it."""
    @F.pandas_udf("string")
    def base32(digests):
        return digests.map(base32_digest, na_action="ignore")

    return F.concat(F.lit("sha1:"), base32(sha1))


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme that Spark itself would read it by, so that tasks open the same place."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(found).toString()


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record for each row of `pages` (page_id, url, html) to archives in the folder `path`.

    The payload is the html in UTF-8, empty for a null.  Of equal payloads of at
    least `min_revisit_bytes`, the page with the smallest id holds it and the others
    are revisits of that page.  A page without an id is a revisit if one with an id
    has its payload.  Rows that repeat a page_id get a record each: all are responses
    if the id is the smallest with their payload.  An empty table writes no archive.
    Other columns are left out.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("payload"), F.sha1(body).alias("sha1"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first")).withColumnRenamed("sha1", "_sha1")
    joined = rows.join(first, F.col("sha1") == F.col("_sha1"))
    size = F.octet_length("payload").cast("long")
    revisit = (size >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = joined.select(
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        _digest("sha1").alias("payload_digest"), size.alias("payload_bytes"),
        F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">"))).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(_qualified(pages.sparkSession, path))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder (none if it is missing), or of one archive.

    Turns on filter pushdown to Python data sources for the session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(_qualified(spark, path))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives in `path` hold of each page.

    Length and digest are taken from the stored payload itself; a revisit holds
    none and gives those in its header.
    """
    def number(column: str) -> Column:
        return F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")

    digest = F.coalesce(_digest(F.sha1("payload")), "payload_digest")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.regexp_replace(digest, "^sha1:", "").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the `pages` table and list what the archives hold of each page."""
    path = work_root(spark, "page-archives")
    archive_pages(spark.read.parquet(table_path(folder, "pages")), path)
    return archived_pages(spark, path)
