"""Web archives with a two-level capture index.

Pages are sorted by their address with the host reversed, so that a site's pages lie
together. Each task writes its range as archives of separately compressed records, and next to each the sorted captures in compressed blocks. The directory keeps one row a
block: its first capture, and where it lies. To read a capture, binary search finds the
block in the directory and the line in the block, and two range reads fetch the block
and the record.

Files go where the URI of the folder says, through a file system client that executors
open themselves. A task that runs twice writes files of another name; only those of the
attempt that counted are in the directory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.llm.storage import saved

#: Captures in a block of the index, and bytes after which a task starts another archive.
BLOCK, ARCHIVE = 1000, 1 << 28
#: Characters of payload that are returned at once.
RETURNED = 1 << 22
#: In place of a null page_id in keys; sorts before all others.
NO_ID = -(1 << 63)

_DIRECTORY = "part string, first_key string, first_id bigint, offset bigint, length bigint"
_CAPTURES = ("page_id bigint, url string, record_type string, refers_to bigint, "
             "payload_bytes bigint, payload_digest string, payload string")


def sort_key(url: Column) -> Column:
    """com,example,www)/path for https://www.example.com/path; "" for null."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.regexp_replace(F.coalesce(key, F.lit("")), r"[\t\r\n]", " ")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page, refers_to: int, captured_at: str) -> bytes:
    payload = page.html.encode()
    revisit = refers_to != page.id
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{page.id}>", f"WARC-Date: {captured_at}",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if page.url:
        head.append("WARC-Target-URI: " + " ".join(page.url.splitlines()))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """One row of _CAPTURES. A response's size and digest are those of the payload read."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = int(fields["WARC-Record-ID"][len("<urn:page:"):-1])
    page_id, url = None if number == NO_ID else number, fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        return (page_id, url, "revisit", int(fields["WARC-Refers-To"][len("<urn:page:"):-1]),
                int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"][len("sha1:"):], None)
    return page_id, url, "response", None, len(payload), _digest(payload), payload.decode()


def write(pages: DataFrame, folder: str, least_bytes: int = 0,
          captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive rows (page_id, url, html) under the URI `folder`; returns the block directory.

    Of the pages with one payload, that with the largest page_id is a response and the
    others revisit it; payloads below `least_bytes` are always responses. Null html is an
    empty payload. The directory is stored and has a row for each block.
    """
    spark = pages.sparkSession
    pages = pages.select(
        sort_key(F.col("url")).alias("key"), F.coalesce("page_id", F.lit(NO_ID)).alias("id"), "url",
        F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary")))
    latest = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max("id").alias("refers_to"))
    # Payloads are shuffled once, by address. A note on each revisit, without its
    # payload, travels to the same place and sorts just before its page.
    notes = pages.select("key", "id", "digest").join(latest, "digest").where(
        "id <> refers_to").withColumn("is_page", F.lit(False))
    ordered = pages.withColumns({"refers_to": F.col("id"), "is_page": F.lit(True)}).unionByName(
        notes, allowMissingColumns=True).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "key", "id").sortWithinPartitions(
        "key", "id", "digest", "is_page")

    def archived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open(folder)
        part = archive = index = noted = refers_to = None
        blocks, lines, at, index_at = [], [], 0, 0

        def open_archive():
            nonlocal part, archive, index, at, index_at
            store.create_dir(path, recursive=True)
            part, at, index_at = uuid.uuid4().hex, 0, 0
            archive = store.open_output_stream(f"{path}/{part}.warc.gz", compression=None)
            index = store.open_output_stream(f"{path}/{part}.cdx.gz", compression=None)

        def close_block():
            nonlocal index_at, lines
            data = gzip.compress("\n".join(lines).encode(), mtime=0)
            index.write(data)
            key, number = lines[0].split("\t")[:2]
            blocks.append((part, key, int(number), index_at, len(data)))
            index_at, lines = index_at + len(data), []

        def close_archive():
            nonlocal archive
            if lines:
                close_block()
            archive.close()
            index.close()
            archive = None

        for batch in batches:
            for page in batch.itertuples():
                this = page.key, page.id, page.digest
                if not page.is_page:
                    noted, refers_to = this, page.refers_to
                    continue
                if archive is None:
                    open_archive()
                data = gzip.compress(_record(
                    page, refers_to if this == noted else page.id, captured_at), mtime=0)
                archive.write(data)
                lines.append(f"{page.key}\t{page.id}\t{at}\t{len(data)}")
                at += len(data)
                if len(lines) == BLOCK:
                    close_block()
                if at >= ARCHIVE:
                    close_archive()
        if archive is not None:
            close_archive()
        yield pd.DataFrame(blocks, columns=["part", "first_key", "first_id", "offset", "length"])

    return saved(ordered.mapInPandas(archived, _DIRECTORY), "capture-directory")


def read(directory: DataFrame, folder: str, wanted: DataFrame) -> DataFrame:
    """The captures of `wanted`, rows (key, id) with key as by `sort_key`, as _CAPTURES.

    Every capture of a key and id is returned once. The driver learns where each
    archive begins, one row a file; the directory itself stays distributed.
    """
    begins = directory.groupBy("part").agg(
        F.min(F.struct("first_key", "first_id")).alias("first")).orderBy("first").collect()
    firsts = [(r["first"]["first_key"], r["first"]["first_id"]) for r in begins]
    parts = [r["part"] for r in begins]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            last = [bisect_right(firsts, pair) - 1 for pair in zip(batch["key"], batch["id"])]
            # Captures that are equal in key and id may lie in the archives before, too.
            rows = [(parts[i], key, number) for at, key, number in zip(last, batch["key"], batch["id"])
                    for i in _spread(firsts, at, (key, number))]
            yield pd.DataFrame(rows, columns=["part", "key", "id"])

    def searched(blocks: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The blocks of one archive that may hold its wanted captures."""
        blocks = blocks.sort_values("offset")
        starts = list(zip(blocks["first_key"], blocks["first_id"]))
        places = list(zip(blocks["part"], blocks["offset"], blocks["length"]))
        return pd.DataFrame([
            (*places[b], *pair) for pair in (set(zip(queries["key"], queries["id"])) if starts else ())
            for b in _spread(starts, bisect_right(starts, pair) - 1, pair)],
            columns=["part", "offset", "length", "key", "id"])

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Read captures, sorted by block, and pass them on as soon as they are RETURNED long."""
        store, path = _open(folder)
        opened = archive = None
        lines, found, size = [], [], 0

        def captures() -> pd.DataFrame:
            return pd.DataFrame(found, columns=[c.split()[0] for c in _CAPTURES.split(", ")]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})

        for part, offset, length, *pair in (r for b in batches for r in b.itertuples(index=False)):
            if opened != (part, offset):
                if archive is None or opened[0] != part:
                    archive = store.open_input_file(f"{path}/{part}.warc.gz")
                with store.open_input_file(f"{path}/{part}.cdx.gz") as index:
                    text = gzip.decompress(index.read_at(length, offset)).decode()
                lines = [(k, int(i), int(o), int(n)) for k, i, o, n in (
                    line.split("\t") for line in text.split("\n"))]
                opened = part, offset
            at = bisect_right(lines, (*pair, -1))
            while at < len(lines) and lines[at][:2] == tuple(pair):
                found.append(_parse(gzip.decompress(archive.read_at(lines[at][3], lines[at][2]))))
                size, at = size + len(found[-1][-1] or ""), at + 1
                if size >= RETURNED:
                    yield captures()
                    found, size = [], 0
        yield captures()

    located = wanted.select("key", "id").distinct().mapInPandas(
        placed, "part string, key string, id bigint")
    asked = directory.groupBy("part").cogroup(located.groupBy("part")).applyInPandas(
        searched, "part string, offset bigint, length bigint, key string, id bigint")
    # The rows are few bytes but stand for many pages, so there are as many tasks as archives.
    return asked.repartition(max(1, len(parts)), "part", "offset").sortWithinPartitions(
        "part", "offset", "key", "id").mapInPandas(fetched, _CAPTURES)


def _spread(firsts: list[tuple], last: int, pair: tuple) -> range:
    """The ranges that may hold `pair`: the last that begins at or before it, and those
    before that one while it begins with `pair` itself."""
    first = last
    while first > 0 and firsts[first] == pair:
        first -= 1
    return range(max(first, 0), last + 1)
