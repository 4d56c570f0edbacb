"""Writing pages as WARC archives, reading them back, and merging their indexes into capture histories.

Pages with equal payloads are stored once: the one with the largest ``page_id``
is a ``response`` record, the others are ``revisit`` records that refer to it.
Records are written by Spark's text writer, whose line separator is the blank
lines that end a WARC record, so a lost task is simply written again and any
storage that Spark writes to will do. Archives are gzipped as a whole, since
plain ones take about twice the room of their pages in Parquet.

Reading follows each record's Content-Length and unpacks an archive as it goes;
plain archives are read too. Offsets count unpacked bytes. Every archive yields a run of
index entries sorted by URL key and capture time. The runs are dealt over
ranges of URL key and time, and each range merges its part of all runs with a
loser tree. The result is in global order, and a URL with very many captures
simply spans several ranges.

Edge cases: a NULL page is an empty payload; empty payloads are equal payloads
like others. A NULL URL has an empty key. Rows without ``page_id`` are written
with an empty id; repeated rows yield a record each. Payloads may hold anything,
also text that looks like a record. Other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plant_analytics.llm.storage import read_table, shared_folder

END = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}{END}"
ENTRY = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
         "url_key string, captured_at string, archive string, offset long")
#: The years 1 to 9999 in seconds from the start of the year 2000, less a day at either end for time zones.
FIRST_SECOND, LAST_SECOND = -63_082_195_200, 252_455_529_600


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32, as WARC headers carry it."""
    digits = F.sha1(payload)
    # 160 bits are four times eight digits of five bits.
    parts = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every page as a WARC record in gzipped archives below ``folder``, which must not exist yet.

    The pages table has no capture time, so a page counts as captured ``page_id`` seconds after the year 2000 began,
    but within the years 1 to 9999, which WARC dates can express. Ids beyond them share the last date and stay in order by id.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
                        F.octet_length(payload).alias("size"), base32_sha1(payload).alias("digest"))
    originals = rows.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = rows.join(originals.select("digest", "original"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.col("page_id").isNull() & F.col("original").isNotNull())
    seconds = F.greatest(F.lit(FIRST_SECOND), F.least(F.lit(LAST_SECOND), F.coalesce("page_id", F.lit(0))))
    date = F.date_format(F.timestamp_seconds(F.lit(946684800) + seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))

    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    block_size = F.lit(len(_HTTP)) + F.when(revisit, 0).otherwise(F.col("size"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), number, F.lit(">"))), header("WARC-Date", date),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Payload-Length", F.col("size").cast("string")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")))),
        header("Content-Type", F.lit("application/http; msgtype=response")), header("Content-Length", block_size.cast("string")),
        F.lit(END + _HTTP), F.when(revisit, "").otherwise(F.col("html")),
    )
    # The fastest level saves most of the room for a fraction of the default level's time.
    packed = known.select(record.alias("value")).write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
    packed.option("lineSep", END * 2).text(folder)


def url_key(url: str) -> str:
    """A sort key that keeps a site's pages together: the host's parts reversed, then the path and query."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    host = ",".join(reversed((parts.hostname or "").split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def unpacked(content: pa.Buffer) -> BinaryIO:
    """An archive's bytes as a stream, whether it is gzipped or plain."""
    stream = pa.BufferReader(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream) if content[:2].to_pybytes() == b"\x1f\x8b" else stream)


def records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record of an archive."""
    at = 0
    while line := archive.readline():
        head = [line]
        while line not in (b"\r\n", b""):
            line = archive.readline()
            head.append(line)
        if not line or not head[0].startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(h.decode("utf-8").removesuffix(END).split(": ", 1) for h in head[1:-1])
        size = int(headers["Content-Length"])
        yield at, headers, archive.read(size)
        archive.read(len(END * 2))
        at += sum(map(len, head)) + size + len(END * 2)


def _page(urn: str | None) -> int | None:
    number = urn[len("<urn:page:"):-1] if urn else ""
    return int(number) if number else None


def index_runs(archives: DataFrame) -> DataFrame:
    """The sorted index entries of each archive. A response's digest and length come from the payload as read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in ENTRY.split(", ")]
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                entries = []
                for offset, h, block in records(unpacked(content.as_buffer())):
                    size, digest = int(h["WARC-Payload-Length"]), h["WARC-Payload-Digest"][len("sha1:"):]
                    if h["WARC-Type"] == "response":
                        payload = block[block.index(b"\r\n\r\n") + 4:]
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    entries.append((_page(h["WARC-Record-ID"]), size, digest, h["WARC-Type"], _page(h.get("WARC-Refers-To")),
                                    url_key(h.get("WARC-Target-URI", "")), h["WARC-Date"], path.as_py(), offset))
                entries.sort(key=_order)
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in entries], kind) for k, kind in enumerate(kinds)], names)

    return archives.select("path", "content").mapInArrow(read, ENTRY)


def _order(entry: tuple) -> tuple:
    """Index order: URL key, capture time, page, then archive and offset to settle ties."""
    return *entry[5:7], entry[0] is not None, entry[0] or 0, *entry[7:9]


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: after each output only the winner's path to the root is replayed."""
    count = len(runs)
    heads = [0] * count

    def wins(a: int, b: int) -> bool:
        """Whether run ``a`` goes before run ``b``. Run -1 stands for none; an exhausted run goes last."""
        if a < 0 or b < 0:
            return b < 0
        if heads[b] >= len(runs[b]):
            return True
        return heads[a] < len(runs[a]) and _order(runs[a][heads[a]]) <= _order(runs[b][heads[b]])

    losers = [-1] * max(count, 1)

    def first(node: int) -> int:
        """Play all matches below a node, keep the losers and return the winner."""
        if node >= count:
            return node - count
        a, b = first(2 * node), first(2 * node + 1)
        if not wins(a, b):
            a, b = b, a
        losers[node] = b
        return a

    winner = first(1) if count > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield runs[winner][heads[winner]]
        heads[winner] += 1
        node = (winner + count) // 2
        while node:
            if not wins(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_histories(runs: DataFrame) -> DataFrame:
    """All index entries in the order of URL key and capture time, over all partitions."""
    dealt = runs.repartitionByRange("url_key", "captured_at", "page_id", "archive", "offset")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_archive: dict[str, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for entry in zip(*[c.to_pylist() for c in batch.columns]):
                by_archive.setdefault(entry[7], []).append(entry)
        # The exchange keeps a run's order, unless the run was read as several pieces; sorting a sorted run is cheap.
        parts = [sorted(run, key=_order) for run in by_archive.values()]
        rows = list(merged(parts)) if parts else []
        for k in range(0, len(rows), 10_000):
            part = rows[k:k + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in part], f.type) for i, f in enumerate(schema)], schema=schema)

    return dealt.mapInArrow(merge, ENTRY)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to new WARC archives in the shared folder, and list what the archives hold."""
    archives = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(read_table(spark, folder, "pages"), archives)
    return capture_histories(index_runs(spark.read.format("binaryFile").load(archives)))
