"""Web archives packed in ZIP files, written and read back by ranges.

An archive is a ZIP file with two stored members: gzipped WARC records one
after another, and an index with each record's place. The reader takes the
member list from the ZIP directory at the file's end (also in its 64-bit form),
reads the index, and then fetches single records by offset and length; nothing
is unpacked. Of pages with equal content the one with the largest id holds it,
the others are revisit records that refer to it.

Defined cases: NULL html counts as an empty payload; empty payloads are equal;
rows that repeat the largest id of their content all hold it. Archives of
failed tasks stay unread, as only finished tasks list theirs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm.text import look_up, stored
from corpuskit.operators.sizing import work_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
# A task starts a new archive once the current one has so many bytes.
ARCHIVE_BYTES = 256 * 2**20
# Records within this many bytes of an archive are read by one task.
READ_BYTES = 8 * 2**20
DATE = "1970-01-01T00:00:00Z"


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^(?:file:)?/+", "file:///", path))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that has the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", re.sub(r"\s", "%20", url)),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if refers_to is not None:
        fields += [
            ("WARC-Refers-To", f"<urn:page:{refers_to}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of an unzipped record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of the data of each stored member of a ZIP file."""

    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    # The end record stands before a comment of at most 65,535 bytes.
    tail_at = max(0, size - 22 - 65_535)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", read(end64, 56), 40)
    directory, at, found = read(start, length), 0, {}
    while at < len(directory):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_length].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, field_length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, for those fields that are full
                values = iter(struct.unpack_from(f"<{field_length // 8}Q", extra, 4))
                full, packed, header = [next(values) if v == 0xFFFFFFFF else v for v in (full, packed, header)]
            extra = extra[4 + field_length :]
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", read(header, 30), 26)
            found[name] = header + 30 + own_name + own_extra, packed
        at += 46 + name_length + extra_length + comment_length
    return found


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``(id, url, html, refers_to)`` to archives; returns the path of each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.zip"
            index, at = [], 0
            with files.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as records:
                    while row is not None and at < ARCHIVE_BYTES:
                        page_id, url, source, refers_to = row
                        record = gzip.compress(warc_record(page_id, url or "", (source or "").encode(), refers_to), 1, mtime=0)
                        records.write(record)
                        index.append(f"{at} {len(record)}\n")
                        at += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return pages.select("id", "url", "html", "refers_to").mapInArrow(write, "path string")


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """All records of the archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, name = file_system(path)
            with files.open_input_file(name) as file:
                found = members(file, file.size())
                start, length = found[INDEX]
                file.seek(start)
                lines = [tuple(map(int, line.split())) for line in file.read(length).splitlines()]
            at = [found[RECORDS][0] + offset for offset, _ in lines]
            sizes = [size for _, size in lines]
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(at)), pa.array(at), pa.array(sizes)], ["path", "at", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for of, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                if of != path:
                    if file:
                        file.close()
                    files, name = file_system(of)
                    path, file = of, files.open_input_file(name)
                file.seek(at)
                fields, http, payload = parse_record(gzip.decompress(file.read(size)))
                kind, known = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and digest(payload) != known:
                    raise ValueError(f"damaged record at {at} of {of}")
                ids = [fields[f][10:-1] if f in fields else None for f in ("WARC-Record-ID", "WARC-Refers-To")]
                page_id, refers_to = (int(i) if i not in (None, "None") else None for i in ids)
                rows.append((page_id, fields["WARC-Target-URI"], int(http["Content-Length"]), known, kind, refers_to))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if file:
            file.close()

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = archives.mapInArrow(places, "path string, at bigint, size bigint")
    near = found.repartition("path", F.floor(F.col("at") / READ_BYTES)).sortWithinPartitions("path", "at")
    return near.mapInArrow(
        records, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )


def archived(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write the pages to archives in the shared working folder and read all records back."""
    spark = pages.sparkSession
    pages = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    pages = pages.withColumn("content", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    contents = pages.select("id", "content")
    holders = contents.groupBy("content").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = look_up(contents, holders, "content", "id").where("id < holder")
    revisits = revisits.select("id", "content", F.col("holder").alias("refers_to")).distinct()
    listed = write_archives(pages.join(revisits, ["id", "content"], "left"), work_folder(spark, "web-archives"))
    return read_archives(spark, stored(listed, "web-archive-list"))
