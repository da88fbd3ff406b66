"""WARC archives: write crawls as one gzip stream, normalise them to a member per record with an offset index, read them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.llm.common import read, scratch_path, written
from convene.session import ship_package

PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_head(length: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record; header values must be free of line breaks."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in {"WARC-Type": kind, **headers, "Content-Length": len(block)}.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip()] = value.strip()
        length = int(headers["Content-Length"])
        block = stream.read(length)
        if len(block) < length:
            raise EOFError("archive ends within a record")
        yield headers, block


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = uri.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else uri)


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark takes it to be on."""
    if re.match(r"[a-z][a-z0-9+.-]*:/", path):
        return path
    default = urlsplit(spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///"))
    return f"{default.scheme}://{default.netloc}{path}"


def write_crawl(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 256 << 20) -> DataFrame:
    """Write pages as response records into archives that are one gzip stream each.

    Returns ``archive``, ``number`` (of the record), ``page``, ``digest`` and
    ``length`` of each payload, written out, so archives are not written twice.
    A task that is run again writes new archives; only those of finished
    tasks are named. A new archive begins after ``archive_bytes`` of payloads.
    """
    ship_package(pages.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        out, filled = None, archive_bytes
        try:
            for frame in frames:
                rows = []
                for page, url, html in zip(frame["page"], frame["url"], frame["html"], strict=True):
                    if filled >= archive_bytes:
                        if out:
                            out.close()
                            raw.close()
                        name, number, filled = f"crawl-{uuid.uuid4().hex}.warc.gz", 0, 0
                        raw = store.open_output_stream(f"{root}/{name}", compression=None)
                        out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0)
                    payload = (html or "").encode()
                    digest = payload_digest(payload)
                    out.write(record("response", {
                        "WARC-Record-ID": f"<{PAGE}{'' if page is None else page}>", "WARC-Date": date,
                        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
                        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
                    }, http_head(len(payload)) + payload))
                    rows.append((name, number, page, digest, len(payload)))
                    number, filled = number + 1, filled + len(payload)
                yield pd.DataFrame(rows, columns=["archive", "number", "page", "digest", "length"])
        finally:
            if out:
                out.close()
                raw.close()

    store, root = _store(folder)
    store.create_dir(root)
    rows = pages.select(F.col(id_col).cast("string").alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return written(rows.mapInPandas(run, "archive string, number long, page string, digest string, length long"), "crawl")


def revisits(crawl: DataFrame, least: int = 0) -> DataFrame:
    """Add ``refers_to``: the page whose record holds the payload, null for that record itself.

    Of equal payloads of at least ``least`` bytes the largest page id keeps the
    payload; of repeated ids one record does.
    """
    order = F.struct(F.col("page").cast("long").alias("page"), "archive", "number")
    kept = crawl.where(F.col("length") >= least).groupBy(F.col("digest").alias("_digest")).agg(F.max(order).alias("_kept"))
    other = (F.col("_kept.archive") != F.col("archive")) | (F.col("_kept.number") != F.col("number"))
    long_enough = F.col("length") >= least
    return crawl.join(kept, (F.col("digest") == F.col("_digest")) & long_enough, "left").select(
        "archive", "number", F.coalesce(other, F.lit(False)).alias("revisit"),
        F.when(other, F.col("_kept.page").cast("string")).alias("refers_to"))


def normalise(decisions: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with a gzip member per record and a sidecar index of offsets.

    The archive's single stream is inflated once, record by record. Records
    marked ``revisit`` lose their payload and name the page in ``refers_to``.
    Beside ``x.warc.gz`` lies ``x.index.jsonl`` with each record's id, offset and
    length. Returns the ``archive`` names and their number of ``records``.
    """
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        store, root = _store(folder)
        archive = frame["archive"].iloc[0]
        refers = {n: to or "" for n, again, to in zip(frame["number"], frame["revisit"], frame["refers_to"], strict=True) if again}
        name, offset, n = f"records-{uuid.uuid4().hex}", 0, 0
        with store.open_input_stream(f"{root}/{archive}", compression=None, buffer_size=1 << 20) as raw, \
                store.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out, \
                store.open_output_stream(f"{root}/{name}.index.jsonl", compression=None) as index:
            for n, (headers, block) in enumerate(records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)), 1):
                kind = headers.pop("WARC-Type")
                headers.pop("Content-Length")
                if n - 1 in refers:
                    kind, block = "revisit", block[:block.index(b"\r\n\r\n") + 4]
                    headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE}{refers[n - 1]}>"}
                packer = zlib.compressobj(3, wbits=31)
                member = packer.compress(record(kind, headers, block)) + packer.flush()
                out.write(member)
                entry = {"id": headers["WARC-Record-ID"], "offset": offset, "length": len(member)}
                index.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
        return pd.DataFrame({"archive": [name], "records": [n]})

    ship_package(decisions.sparkSession)
    # As many tasks as archives: the rows are few, the work behind them is not.
    archives = decisions.select("archive").distinct().count()
    return written(decisions.repartition(max(1, archives), "archive").groupBy("archive").applyInPandas(run, "archive string, records long"), "normalised")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the normalised archives, found through their indexes.

    Returns ``page``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` and ``payload`` (null for revisits). A payload
    that doesn't match its digest raises an error.
    """
    def page(value: str | None) -> str | None:
        return value[len(PAGE) + 1:-1] or None if value else None

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        for name in (x for frame in frames for x in frame["archive"]):
            with store.open_input_stream(f"{root}/{name}.index.jsonl", compression=None) as f:
                index = [json.loads(x) for x in f.read().splitlines()]
            rows = []
            with store.open_input_file(f"{root}/{name}.warc.gz") as f:
                for entry in index:
                    f.seek(entry["offset"])
                    (headers, block), = records(io.BytesIO(gzip.decompress(f.read(entry["length"]))))
                    head, _, payload = block.partition(b"\r\n\r\n")
                    length = int(head.rsplit(b"Content-Length: ", 1)[1])
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and (len(payload) != length or payload_digest(payload) != digest):
                        raise ValueError(f"{name}: payload of {entry['id']} is damaged")
                    rows.append((page(headers["WARC-Record-ID"]), length, digest, kind, page(headers.get("WARC-Refers-To")),
                                 payload if kind == "response" else None))
                    if len(rows) >= 256:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)

    ship_package(archives.sparkSession)
    columns = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    schema = "page string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInPandas(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold.

    Null pages have an empty payload; repeated rows have a record each; an
    empty table gives no archives and no rows.
    """
    # Tasks open the archives without Spark, so they need the address in full.
    pages, out = read(spark, folder, "pages"), full_address(spark, scratch_path(spark, "archives"))
    held = read_archives(normalise(revisits(write_crawl(pages, out)), out), out)
    kind = pages.schema["page_id"].dataType
    return held.select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast(kind).alias("refers_to"))
