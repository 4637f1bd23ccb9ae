"""Deterministic sharded writer and reader of web archives (WARC 1.1).

Records are sorted by page across shards, whose bounds follow from the sizes of
all pages alone: the same pages always give the same files. A file is closed once
its compressed size reaches a limit, each record being a gzip member of its own.
Files are written under temporary names and moved when they are complete; the
manifest, written last, lists those that count, so that repeated or failed
tasks leave nothing in the archive. Folders may be in any store that
``pyarrow.fs`` opens.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from hashlib import sha1
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "file string, records long, compressed_bytes long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


SPANS = 1 << 16  # of page ids; each is in one shard


def with_shards(rows: DataFrame, pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``rows`` with the number of their ``shard``, and how many shards there are.

    Shards are runs of page ids with about ``shard_bytes`` of html each, cut
    between ``SPANS`` spans of equal width.
    """
    ends = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = ((ends[1] or 0) - (ends[0] or 0)) // SPANS + 1
    span = F.expr(f"page_id DIV {width}L")
    sizes = pages.groupBy(span.alias("span")).agg(F.sum(F.octet_length("html"))).collect()
    shards, size = [], 0
    for number, more in sorted(tuple(row) for row in sizes if row[0] is not None):
        shards.append((number, size // shard_bytes))
        size += more or 0
    table = rows.sparkSession.createDataFrame(shards, "span long, shard long")  # SPANS rows at most
    placed = rows.withColumn("span", span).join(F.broadcast(table), "span", "left").drop("span")
    return placed.fillna(0, ["shard"]), size // shard_bytes + 1


def records_in_order(pages: DataFrame, shard_bytes: int, least_bytes: int = 1000) -> DataFrame:
    """``page_id, url, digest, payload_bytes, html, refers_to, shard`` of all pages, sorted by
    page within each shard and with every shard in one partition.

    Of equal payloads of ``least_bytes`` or more, all but that of the largest
    ``page_id`` refer to it. Such a page has a row without ``html`` right before
    it that says so: pages themselves move only once, for the sort.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.select("page_id", "url", F.sha1(F.encode("html", "utf-8")).alias("digest"),
                       F.octet_length("html").cast("long").alias("payload_bytes"), "html")
    large = rows.where(F.col("payload_bytes") >= least_bytes).drop("html")
    kept = (large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
            .where("copies > 1").select("digest", "refers_to"))
    revisits = large.join(kept, "digest").where(
        "refers_to IS NOT NULL AND NOT page_id <=> refers_to").distinct()
    records, shards = with_shards(
        rows.withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(revisits, allowMissingColumns=True), pages, shard_bytes)
    return (records.repartition(shards, "shard")
            .sortWithinPartitions("shard", "page_id", "url", F.col("html").isNotNull(), "digest"))


def record(page_id: int | None, url: str | None, digest: str, payload_bytes: int,
           html: str | None, refers_to: int | None, date: str) -> bytes:
    """One archive record; without ``html`` it is a revisit of ``refers_to``."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {payload_bytes}\r\n\r\n").encode()
    block = http + (html or "").encode()
    target = quote(url or "", safe=":/?#[]@!$&'()*+,;=%~-._")
    headers = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{sha1(block).hexdigest()}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response",
                f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


class ShardWriter:
    """Writes the records of one task into numbered files of limited size for each shard."""

    def __init__(self, folder: str, attempt: int, most_bytes: int):
        self.store, self.folder = FileSystem.from_uri(folder)
        self.store.create_dir(self.folder)
        self.attempt, self.most_bytes, self.shard, self.number = attempt, most_bytes, None, 0
        self.done: list[tuple[str, int, int]] = []
        self.out = None

    def write(self, data: bytes, shard: int) -> None:
        if shard != self.shard:
            self.close()
            self.shard, self.number = shard, 0
        if self.out is None:
            self.name = f"pages-{shard:06d}-{self.number:04d}.warc.gz"
            self.number += 1
            self.part = f"{self.folder}/_{self.name}.{self.attempt}"
            self.out, self.records, self.size = self.store.open_output_stream(
                self.part, compression=None), 0, 0
        member = gzip.compress(data, 6, mtime=0)
        self.out.write(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        if self.size >= self.most_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.part, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.size))
            self.out = None


def write_archive(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                  file_bytes: int = 256 << 20, shard_bytes: int = 16 << 20) -> None:
    """Write one record for each row of ``pages`` (``page_id, url, html``) below ``folder``.

    A task writes shards of about ``shard_bytes`` of html, one after another.
    Null html is an empty payload; repeated rows are written as often as they
    come; other columns are ignored; an empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard = ShardWriter(folder, task.taskAttemptId(), file_bytes)
        page, targets = None, {}
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, digest, size, html, refers_to, number = (value.as_py() for value in row)
                if (page_id, url) != page:
                    page, targets = (page_id, url), {}
                if html is None:
                    targets[digest] = refers_to
                    continue
                target = targets.get(digest)
                shard.write(record(page_id, url, digest, size, html if target is None else None,
                                   target, date), number)
        shard.close()
        columns = list(zip(*shard.done, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()),
                                            strict=True)],
            ["file", "records", "compressed_bytes"])

    records_in_order(pages, shard_bytes).mapInArrow(write, MANIFEST).write.json(f"{folder}/manifest")


def _page(urn: bytes | None) -> int | None:
    found = re.search(rb"urn:page:(-?\d+)", urn or b"")
    return int(found[1]) if found else None


def read_records(stream) -> Iterator[tuple]:
    """Rows of ``RECORDS`` from one archive file; a wrong digest is an error."""
    while line := stream.readline():
        headers: dict[bytes, bytes] = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b": ")
            headers[name.lower()] = value
        block = stream.read(int(headers[b"content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = headers[b"warc-type"].decode()
        digest = headers[b"warc-payload-digest"].decode().removeprefix("sha1:")
        if kind == "response" and sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload digest of {headers[b'warc-record-id'].decode()} is wrong")
        size = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
        yield (_page(headers[b"warc-record-id"]), headers[b"warc-target-uri"].decode(), size,
               digest, kind, _page(headers.get(b"warc-refers-to")))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the manifest of ``folder``, without their payloads."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        names = [part.split()[0] for part in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with (store.open_input_stream(f"{root}/{name}", compression=None) as file,
                      gzip.open(file) as stream):
                    records = read_records(stream)
                    while rows := list(islice(records, 10_000)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in
                             zip(zip(*rows, strict=True), types, strict=True)], names)

    manifest = spark.read.schema(MANIFEST).json(f"{folder}/manifest")
    # File names are few bytes: without a number, Spark would read all files in one task.
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(read, RECORDS)
