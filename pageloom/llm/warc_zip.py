"""Web archives packed in ZIP files, read by range without extraction.

A package holds a WARC file of separately compressed records and an index of their positions, both stored
without further compression. Readers find them through the package's central directory (ZIP64 included) and
then read only the byte ranges that they need; a package can so be read by many tasks.
"""

from __future__ import annotations

import gzip
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.llm.files import file_system
from pageloom.llm.text import stored
from pageloom.session import new_output_dir, ship_package

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
#: Bytes of records per package, and per range that is read at a time; ranges per task once all cores have work.
PACKAGE_BYTES, RANGE_BYTES, TASK_RANGES = 256 << 20, 4 << 20, 32
#: Payloads shorter than this are always written in full.
LEAST_SHARED = 100


@dataclass(frozen=True)
class Member:
    """A file in a package: where its bytes begin, how many there are, and whether they are stored as they are."""

    name: str
    start: int
    size: int
    plain: bool


def _open(path: str):
    system, inner = file_system(path)
    return system.open_input_file(inner)


def _read(file, start: int, size: int) -> bytes:
    data = file.read_at(size, start)
    if len(data) < size:
        raise ValueError("the package is cut off")
    return data


def members(file) -> dict[str, Member]:
    """The members of an open ZIP file, from its central directory; only the directories are read."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and (len(tail) < end + 22 or end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail)):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = _read(file, tail_at + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        record = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("the ZIP64 end record is missing")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, found = _read(file, start, length), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, of those fields only that are full
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + n :]
        own_name, own_extra = struct.unpack_from("<HH", _read(file, header, 30), 26)
        found[name] = Member(name, header + 30 + own_name + own_extra, packed, method == 0 and not flags & 1)
        at += 46 + n_name + n_extra + n_comment
    return found


def _field(value: str) -> str:
    return value.replace("\r", " ").replace("\n", " ")


def record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed WARC record: a response with its payload, or a revisit that only names the page which has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (b"" if refers_to is not None else payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": None if url is None else _field(url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and payload of each record in a run of whole compressed records."""
    while data:
        unpack = zlib.decompressobj(wbits=31)
        text, data = unpack.decompress(data), unpack.unused_data
        head, _, rest = text.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of pages (page_id, url, html) as a record into packages under folder; returns their paths.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with the smallest page_id is written in full and
    the others refer to it; repeated rows of that page are in full too, and so are pages without a page_id, which are read
    back without one. The payload is the html in UTF-8, empty for null.
    Tasks write files of new names, and only those of finished tasks are listed, so lost or repeated tasks do no harm.
    """
    ship_package(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    told = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long = stored(told.where(F.octet_length("payload") >= LEAST_SHARED).select("page_id", "digest"), "payload-digests")
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # a page_id can occur with several payloads, of which only some are found elsewhere
    again = stored(long.join(first, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct(), "revisits")
    rows = told.join(again, ["page_id", "digest"], "left").select(
        F.col("page_id").cast("string"), "url", "payload", "digest", F.col("first").cast("string")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = file_system(folder)
        system.create_dir(inner, recursive=True)
        items = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        item = next(items, None)
        while item:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(f"{inner}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as archive:
                    while item and at < PACKAGE_BYTES:
                        page_id, url, data, digest, refers_to = item
                        done = record(page_id or "", url, data, digest, refers_to)
                        archive.write(done)
                        index.append(f"{at} {len(done)} {_field(page_id or '')}\n")
                        at, item = at + len(done), next(items, None)
                package.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(index)]})

    return stored(rows.mapInArrow(run, "path string, n_records long"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages whose paths are in the column path: page_id, url, record_type, refers_to, payload,
    and payload_digest and payload_bytes as the record states them. A revisit's payload is null. The number of reading
    tasks follows the bytes of all records."""
    ship_package(packages.sparkSession)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with _open(path) as file:
                found = members(file)
                if not all(name in found and found[name].plain for name in (RECORDS, INDEX)):
                    raise ValueError(f"{path}: archive and index must be stored without compression")
                lines = _read(file, found[INDEX].start, found[INDEX].size).decode().split("\n")[:-1]
                ranges: list[list[int]] = []
                for start, size in (map(int, line.split(" ", 2)[:2]) for line in lines):
                    if not ranges or ranges[-1][1] + size > RANGE_BYTES:
                        ranges.append([found[RECORDS].start + start, 0])
                    ranges[-1][1] += size
            if ranges:
                starts, sizes = zip(*ranges)
                yield pa.RecordBatch.from_pydict({"path": [path] * len(ranges), "start": starts, "size": sizes})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, size in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
            with _open(path) as file:
                data = _read(file, start, size)
            rows = []
            for fields, payload in records(data):
                ids = [fields.get(k) for k in ("WARC-Record-ID", "WARC-Refers-To")]
                page_id, refers_to = (x and x.removeprefix("<urn:page:").removesuffix(">") or None for x in ids)
                kind = fields["WARC-Type"]
                rows.append((page_id, fields.get("WARC-Target-URI"), kind, refers_to, payload if kind == "response" else None,
                             fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["WARC-Payload-Length"])))
                if len(rows) == 500:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    text = [(c, pa.string()) for c in ("page_id", "url", "record_type", "refers_to")]
    schema = pa.schema([*text, ("payload", pa.binary()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
    ranges = stored(packages.select("path").mapInArrow(locate, "path string, start long, size long"), "record-ranges")
    n, cores = ranges.count(), packages.sparkSession.sparkContext.defaultParallelism
    columns = "page_id string, url string, record_type string, refers_to string, payload binary, payload_digest string, payload_bytes long"
    return ranges.repartition(max(1, min(n, 4 * cores), n // TASK_RANGES)).mapInArrow(read, columns)


def archive_round_trip(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write pages into packages and read them back; folder defaults to a new one under the shared folder."""
    return read_packages(write_packages(pages, folder or new_output_dir(spark, "web-archive")))
