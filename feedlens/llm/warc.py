"""Web archives (WARC) of pages, written the same way every time.

Records are range-sorted by page id into shards; each shard rolls over to a new
file once the compressed size is reached. Headers, record ids and digests are
made anew from the data, so the same pages give the same files. Pages with
equal payloads are stored once: the one with the largest id as a response, the
others as revisits that refer to it.

Tasks write under temporary names and report their files. That manifest is
stored first, then the files it lists are moved to their final names; files of
tasks that did not finish are not listed and stay temporary.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.workspace import write_table
from feedlens.sources.files import open_storage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MOST_SHARDS = 5_000
MANIFEST = "name string, temporary string, records long, bytes long, sha256 string"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{copy}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, copy: int, date: str) -> bytes:
    """One gzip member holding a response, or a revisit when ``refers_to`` is given."""
    digest = base32_sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", _record_id(page_id, digest, copy)), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", quote(url, safe="%:/?#[]@!$&'()*+,;=~")))
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(refers_to, digest, 0)),
                   ("X-Refers-To-Page", str(refers_to))]
    if page_id is not None:
        fields.append(("X-Page", str(page_id)))
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _bounds(pages: DataFrame, shards: int) -> list[int]:
    """Page ids that cut the table into ``shards`` nearly equal ranges, the same on every run.

    Taken from 100 to 200 ids per shard, picked by their hash; ``MOST_SHARDS``
    bounds how many reach the driver.
    """
    step = max(1, pages.count() // (100 * shards))
    picked = (pages.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0))
              .select("page_id").distinct())
    ids = sorted(r[0] for r in picked.collect())
    return sorted({ids[i * len(ids) // shards] for i in range(1, shards)}) if ids else []


def _reached(bounds: list[int], value: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search; 0 for null."""
    if not bounds:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << b) for b in range(len(bounds).bit_length() - 1, -1, -1)))
    table = F.lit(bounds).cast("array<bigint>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= value, at + step).otherwise(at))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
                  shard_bytes: int = 64 << 20, file_bytes: int = 16 << 20) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new archive at ``path``.

    The payload is the html in UTF-8. Payloads of fewer than ``least_bytes``
    bytes are never revisits. Shards hold about ``shard_bytes`` of payload, or
    more where that would make over ``MOST_SHARDS``; files hold at least
    ``file_bytes`` compressed, or what is left of a shard. ``date`` stands in
    every record, as pages carry no capture time. If the driver is lost once the
    manifest is written, ``publish_archive`` finishes the work.

    A null html is an empty payload, a null url leaves out the target. Null page
    ids sort first and are never referred to. Rows that repeat the largest id of
    a payload are all responses. Other columns are ignored.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"))
    digests = pages.where(F.octet_length("payload") >= least_bytes).select(F.sha1("payload").alias("sha1"), "page_id")
    groups = (digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = (digests.join(groups, "sha1").where("page_id IS NULL OR page_id < refers_to").where("refers_to IS NOT NULL")
                .select("sha1", F.col("page_id").alias("page"), "refers_to").distinct())
    total = pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    bounds = _bounds(pages, min(max(1, -(-total // shard_bytes)), MOST_SHARDS))
    # What a revisit refers to travels as a note just before its page, so that payloads are shuffled only once.
    full = pages.select("page_id", "url", F.sha1("payload").alias("sha1"), "payload", F.lit(None).cast("long").alias("refers_to"),
                        F.lit(1).alias("is_page"))
    notes = revisits.select(F.col("page").alias("page_id"), F.lit(None).cast("string").alias("url"), "sha1",
                            F.lit(None).cast("binary").alias("payload"), "refers_to", F.lit(0).alias("is_page"))
    records = (full.unionByName(notes).withColumn("shard", _reached(bounds, F.col("page_id")))
               .repartitionById(len(bounds) + 1, F.col("shard"))
               .sortWithinPartitions("shard", "page_id", "sha1", "is_page", "url"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, folder = open_storage(path)
        attempt = uuid.uuid4().hex
        out, shard, rolled, copy, last, noted, refers_to = None, None, 0, 0, None, None, None

        def finish() -> pd.DataFrame:
            out.close()
            return pd.DataFrame([(name, temporary, n, size, digest.hexdigest())], columns=[c.split()[0] for c in MANIFEST.split(", ")])

        for batch in batches:
            for row in batch.itertuples(index=False):
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                if not row.is_page:
                    noted, refers_to = (page_id, row.sha1), int(row.refers_to)
                    continue
                if out and (size >= file_bytes or row.shard != shard):
                    yield finish()
                    out, rolled = None, rolled + 1
                if row.shard != shard:
                    shard, rolled = row.shard, 0
                if not out:
                    name = f"pages-{shard:06d}-{rolled:04d}.warc.gz"
                    temporary, n, size, digest = f"temporary/{attempt}-{name}", 0, 0, hashlib.sha256()
                    out = storage.open_output_stream(f"{folder}/{temporary}", compression=None)
                copy, last = (copy + 1 if last == (page_id, row.sha1) else 0), (page_id, row.sha1)
                record = make_record(page_id, row.url, bytes(row.payload), refers_to if noted == last else None, copy, date)
                out.write(record)
                digest.update(record)
                n, size = n + 1, size + len(record)
        if out:
            yield finish()

    storage, folder = open_storage(path)
    storage.create_dir(f"{folder}/temporary", recursive=True)
    write_table(records.mapInPandas(run, MANIFEST), f"{path}/manifest")
    publish_archive(pages.sparkSession, path)


def publish_archive(spark: SparkSession, path: str) -> None:
    """Move the files that the manifest lists to their final names; those moved before stay as they are."""
    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, folder = open_storage(path)
        for batch in batches:
            for row in batch.itertuples(index=False):
                if storage.get_file_info(f"{folder}/{row.temporary}").is_file:  # else an earlier attempt moved it
                    storage.move(f"{folder}/{row.temporary}", f"{folder}/{row.name}")
                elif not storage.get_file_info(f"{folder}/{row.name}").is_file:
                    raise FileNotFoundError(f"{path}: {row.name} is in the manifest but not in the archive")
            yield batch[["name"]]

    spark.read.parquet(f"{path}/manifest").mapInPandas(publish, "name string").count()


def _read_file(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive file, one gzip member at a time."""
    rest = b""
    while True:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            rest = rest or source.read(1 << 20)
            if not rest:
                if parts:
                    raise ValueError("the archive file ends within a record")
                return
            parts.append(member.decompress(rest))
            rest = member.unused_data if member.eof else b""
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, body[: int(fields["Content-Length"])]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    Digest and size are those of the full payload, also for revisits, whose
    payload is null. A response that does not match its digest is an error.
    """
    manifest = spark.read.parquet(f"{path}/manifest")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, folder = open_storage(path)
        for batch in batches:
            for name in batch["name"]:
                rows, held = [], 0
                with storage.open_input_stream(f"{folder}/{name}", compression=None) as source:
                    for fields, block in _read_file(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                        if kind == "response" and (len(payload) != size or base32_sha1(payload) != digest):
                            raise ValueError(f"{name}: a payload does not match its digest")
                        rows.append((fields.get("X-Page"), size, digest, kind, fields.get("X-Refers-To-Page"),
                                     payload if kind == "response" else None))
                        held += len(block)
                        if held > 16 << 20:
                            yield _frame(rows)
                            rows, held = [], 0
                yield _frame(rows)

    files = max(1, manifest.count())
    return manifest.select("name").repartition(files, "name").mapInPandas(run, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
    return frame.assign(**{c: pd.to_numeric(frame[c]).astype("Int64") for c in ("page_id", "refers_to")})
