"""Web pages as WARC records in ZIP packages, written and read by Spark tasks.

A package holds two stored members: ``archive/data.warc.gz``, one gzip member per
record, and ``indexes/index.json``, a line per record with its place there.  A
reader finds both through the package's central directory and then reads
records by byte range.  Equal payloads are stored once: the record with the
smallest page id is the response, the others are revisits that point to it.
"""

from __future__ import annotations

import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.shipping import ensure_on_executors
from orderlake.llm import zip_ranges
from orderlake.llm.tables import corpus_table
from orderlake.plans.staging import stage
from orderlake.sources.storage import work_root

DATA, INDEX = "archive/data.warc.gz", "indexes/index.json"
#: Shorter payloads are always stored themselves.
LEAST_REVISITED_BYTES = 100
#: A task starts another package when the records in one reach this size.
PACKAGE_BYTES = 64 << 20
#: Neighbouring records are fetched together up to this size.
READ_BYTES = 4 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!//)", "file:///", uri) if ":" in uri else f"file://{uri}")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzipped WARC record; a revisit holds no payload but its length and digest."""
    body = HTTP + (b"" if refers_to is not None else payload)
    name = "" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{name}")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    press = zlib.compressobj(3, zlib.DEFLATED, 31)
    return press.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + press.flush()


def parse_record(packed: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one gzipped record."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISITED_BYTES) -> DataFrame:
    """(id, url, payload, digest, refers_to) of pages (id, url, html): equal payloads refer to the smallest id that has them."""
    pages = pages.select("id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Combined per task before the shuffle, so a payload on a third of all pages is a few rows here.
    first = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(first, "digest", "left").select("id", "url", "payload", "digest", F.expr("if(id > first, first, null)").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page to packages in ``folder``, a URI that all executors reach; returns (path, records), a row per package.

    Null html is an empty payload.  Only the packages in the result belong to the
    archive: an attempt that was lost may leave others, whose names never recur.
    Repeated rows give a record each; a null id gives a record without one.
    """
    spark = pages.sparkSession
    ensure_on_executors(spark)
    marked = mark_revisits(pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        rows = (row for batch in batches for k in range(0, batch.num_rows, 256) for row in zip(*batch.slice(k, 256).to_pydict().values()))
        row = next(rows, None)
        while row is not None:
            path, index, at = f"{root}/pages-{uuid.uuid4().hex}.zip", [], 0
            with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        page_id, url, payload, digest, refers_to = row
                        packed = record_bytes(page_id, url, payload, digest, refers_to, date)
                        data.write(packed)
                        index.append(json.dumps({"page": page_id, "at": at, "size": len(packed)}))
                        at += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], ["path", "records"])

    # Staged, so that no later step writes the packages again.
    return stage(spark, marked.mapInArrow(write, "path string, records long"))


def read_package(file, size: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of one package, by byte ranges."""
    held = zip_ranges.members(file, size)
    file.seek(zip_ranges.data_start(file, held[INDEX]))
    entries = [json.loads(line) for line in file.read(held[INDEX].size).splitlines()]
    start, k = zip_ranges.data_start(file, held[DATA]), 0
    while k < len(entries):
        end, first = k + 1, entries[k]["at"]
        while end < len(entries) and entries[end]["at"] + entries[end]["size"] - first <= READ_BYTES:
            end += 1
        file.seek(start + first)
        block = memoryview(file.read(entries[end - 1]["at"] + entries[end - 1]["size"] - first))
        for e in entries[k:end]:
            yield parse_record(block[e["at"] - first:e["at"] - first + e["size"]])
        k = end


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages (path): page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to.

    Length and digest are of the full payload, for revisits too, whose ``payload``
    is null.  A response whose payload doesn't match its digest raises an error.
    """
    spark = packages.sparkSession
    ensure_on_executors(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        system, _ = open_folder(folder)
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                           ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        number = lambda name: int(n) if (n := name[10:-1]) else None
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with system.open_input_file(path) as file:
                rows = []
                for fields, payload in read_package(file, file.size()):
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["WARC-Payload-Length"])
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                    rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], None if revisit else payload,
                                 size, digest, number(fields["WARC-Refers-To"]) if revisit else None))
                    if len(rows) == 1024:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)

    # A task for each package: the table of packages itself is a few small files.
    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(
        read, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archive packages, read them back, and list what each record holds."""
    folder = f"{work_root(spark)}/web-archive-{uuid.uuid4().hex}"
    system, path = open_folder(folder)
    system.create_dir(path)
    packages = write_archives(corpus_table(spark, base_dir, "pages"), folder)
    return read_archives(packages, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
