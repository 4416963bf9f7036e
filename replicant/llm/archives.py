"""Web archives inside ZIP packages, read in place.

A package stores, uncompressed, a file of WARC records, each compressed by
itself, and an index of their places.  The reader finds both through the
package's central directory, ZIP64 fields included, and then reads single
ranges of the file; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.llm.store import opened
from replicant.plans.scratch import scratch_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# Payloads of at least so many bytes are stored once; others that equal them refer to the stored record.
SHARED_BYTES = 1000
# Neighbouring records are read together up to this size.
RANGE_BYTES = 8 << 20
MANIFEST = "path string, records long"
FIELDS = "record_id long, record_type string, url string, refers_to long, payload_digest string, payload_bytes long, payload binary"


class Member(NamedTuple):
    """Where a stored file lies in a package."""

    start: int
    size: int


def stored_members(package: pa.NativeFile) -> dict[str, Member]:
    """The uncompressed members of a ZIP package, from its central directory."""
    size = package.size()
    tail = package.read_at(min(size, 65557), max(0, size - 65557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    locator = tail.rfind(b"PK\x06\x07", 0, end)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):
        wide = package.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, at = struct.unpack_from("<QQQ", wide, 32)
    directory, members, place = package.read_at(length, at), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, full, name, extra, comment = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        title = directory[place + 46 : place + 46 + name].decode()
        fields, stop = place + 46 + name, place + 46 + name + extra
        while fields + 4 <= stop:
            kind, long = struct.unpack_from("<HH", directory, fields)
            if kind == 1:  # ZIP64: the values that did not fit, in this order
                values = iter(struct.unpack_from(f"<{long // 8}Q", directory, fields + 4))
                full, packed, header = (next(values) if value == 0xFFFFFFFF else value for value in (full, packed, header))
            fields += 4 + long
        if method == 0:
            skipped = struct.unpack("<HH", package.read_at(4, header + 26))
            members[title] = Member(header + 30 + sum(skipped), packed)
        place = stop + comment
    return members


def record(kind: str, number: int | None, url: str, digest: str, size: int, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the HTTP header, which tells the size, and no payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%s" % (size, payload)
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if number is None else number}>", f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z"]
    head += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The FIELDS of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": int(number) if (number := fields["WARC-Record-ID"][10:-1]) else None, "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"],
        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), "payload_bytes": size, "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes a record per page to packages under a new folder; returns one row per package.

    Of pages with equal payloads of SHARED_BYTES or more, the one with the
    largest integer key is stored and the others revisit it; a page without a
    key is always stored, and repeated rows stay repeated.  A null html is
    an empty payload, a null url an empty address; control characters and
    spaces in an address are escaped.  Other columns are not read.
    """
    payload = F.coalesce(F.col(f"`{html}`").cast("binary"), F.lit(b""))
    address = F.regexp_replace(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"[\x00-\x20\x7f]", "%20")
    source = pages.select(F.col(f"`{key}`").cast("long").alias("number"), address.alias("url"), payload.alias("payload"))
    source = source.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    large = source.filter((F.col("size") >= SHARED_BYTES) & F.col("number").isNotNull()).select("number", "digest")
    shared = large.groupBy("digest").agg(F.max("number").alias("refers_to"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    # Pages that revisit another are marked without their payloads; these are then dealt by page, however many are equal.
    revisits = large.join(shared, "digest").filter("refers_to <> number").distinct()
    marked = source.join(revisits, ["number", "digest"], "left")
    columns = ["number", "url", "digest", "size", "payload", "refers_to"]
    # A revisit needs no payload.
    marked = marked.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).select(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, package, index = f"{folder}/{uuid.uuid4().hex}.wacz", None, []
        for batch in batches:
            for number, address, digest, size, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if package is None:
                    system, at = opened(path)
                    system.create_dir(at.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(at)
                    package, place = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED), 0
                    member = package.open(RECORDS, "w", force_zip64=True)
                kind = "response" if refers_to is None else "revisit"
                data = gzip.compress(record(kind, number, address, digest, size, payload or b"", refers_to), 6, mtime=0)
                member.write(data)
                index.append(json.dumps({"id": number, "offset": place, "length": len(data)}))
                place += len(data)
        if package is not None:
            member.close()
            package.writestr(INDEX, "\n".join(index))
            package.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])

    marked.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/packages")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/packages")


def read_package(uri: str) -> Iterator[dict]:
    """All records of a package, through its index."""
    system, path = opened(uri)
    with system.open_input_file(path) as package:
        members = stored_members(package)
        index = package.read_at(members[INDEX].size, members[INDEX].start).decode().splitlines()
        places = [(entry["offset"], entry["length"]) for entry in map(json.loads, index)]
        first = 0
        while first < len(places):
            start, last = places[first][0], first + 1
            while last < len(places) and sum(places[last]) - start <= RANGE_BYTES:
                last += 1
            data = package.read_at(sum(places[last - 1]) - start, members[RECORDS].start + start)
            for offset, length in places[first:last]:
                yield parsed(gzip.decompress(data[offset - start : offset - start + length]))
            first = last


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages of write_archives; a revisit has no payload, but its digest and size."""
    schema = pa.schema({"record_id": pa.int64(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            held, size = [], 0
            for found in read_package(path):
                held.append(found)
                size += len(found["payload"] or b"")
                if size > RANGE_BYTES or len(held) == 5000:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)

    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(run, FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and lists their records."""
    packages = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_dir(spark, "archives"))
    digest, size = F.coalesce(F.sha1("payload"), "payload_digest"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")
    return read_archives(packages).select(F.col("record_id").alias("page_id"), size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to")
