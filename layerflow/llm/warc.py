"""Web archives with one gzip member for each record, and an index of their offsets.

``write_streams`` writes pages as WARC records, each file one gzip stream from start to
end.  Such a file can only be read from its beginning, so ``split_records`` inflates each
stream once, in blocks, writes every record again as a gzip member of its own and notes
where it starts, both in a sidecar file (``.idx``) and in the rows it returns.  With these
offsets ``read_records`` reads single records.

A payload that several pages share is stored once, as the response of the largest page id;
the other pages are revisit records that refer to it.  Pages that repeat that id are
responses too.  NULL payloads are empty; URLs may be NULL.
"""

from __future__ import annotations

import gzip
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, new_run_folder, ship_library

RECORD_END = "\r\n\r\n"
BLOCK = 1 << 20
INDEX = "archive string, offset bigint, length bigint, record_id string"
RECORD = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as web archives write it."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_streams(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html)."""
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", base32_sha1(F.col("html").cast("binary"))
    )
    shared = SavedTable(
        page.groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "shared"
    ).df
    # Only ids and digests are joined; the pages that refer to others come back as a short list of ids.
    revisits = SavedTable(
        page.select("page_id", "digest").join(shared, "digest").where("page_id < first OR page_id IS NULL AND first IS NOT NULL")
        .select(F.col("page_id").alias("id"), F.col("digest").alias("same"), "first").distinct(), "revisits"
    ).df
    joined = page.join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")), "left")
    revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")), F.lit(f"\r\nWARC-Date: {captured_at}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit("\r\nWARC-Refers-To: "), record_id(F.col("first")),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    joined.select(F.concat(header, block)).write.option("lineSep", RECORD_END).text(path, compression="gzip")


def inflated(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a gzip file, which may hold several members, from its blocks."""
    stream = zlib.decompressobj(31)
    for block in blocks:
        while block:
            yield stream.decompress(block)
            block = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(31)


def headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records(content: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an inflated archive: its headers and all its bytes."""
    held, more = bytearray(), True
    while more or held:
        head = held.find(b"\r\n\r\n")
        if head >= 0:
            named = headers(bytes(held[:head]))
            end = head + 4 + int(named["content-length"]) + len(RECORD_END)
            if len(held) >= end:
                yield named, bytes(held[:end])
                del held[:end]
                continue
        elif not more:
            raise ValueError("the archive ends within a record")
        part = next(content, None)
        if part is None and head >= 0 and not more:
            raise ValueError("the archive ends within a record")
        more = part is not None
        held += part or b""


def opened(uri: str):
    """The file system of a URI and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def split_file(source: str, folder: str) -> list[tuple[str, int, int, str]]:
    """Writes one archive again, a gzip member for each record, and its sidecar index.  The files
    get their names when they are complete, so a task that is lost leaves none that is cut short."""
    store, at = opened(source)
    target, to = opened(f"{folder}/{posixpath.basename(source)}")
    part, rows, offset = f"{to}.{uuid.uuid4().hex}", [], 0
    with store.open_input_stream(at, compression=None) as read, target.open_output_stream(part, compression=None) as out:
        for named, record in records(inflated(iter(lambda: read.read(BLOCK), b""))):
            member = gzip.compress(record, 6, mtime=0)
            out.write(member)
            rows.append((f"{folder}/{posixpath.basename(source)}", offset, len(member), named["warc-record-id"]))
            offset += len(member)
    with target.open_output_stream(f"{part}.idx", compression=None) as out:
        out.write("".join(f"{o}\t{n}\t{name}\n" for _, o, n, name in rows).encode())
    target.move(part, to)
    target.move(f"{part}.idx", f"{to}.idx")
    return rows


def split_records(spark: SparkSession, streams: str, folder: str) -> DataFrame:
    """Writes the gzip files in ``streams`` again to ``folder`` and returns the index: archive,
    offset, length and record id."""
    ship_library(spark)
    target, to = opened(folder)
    target.create_dir(to)

    def each(batches):
        for rows in batches:
            for path in rows["path"]:
                yield pd.DataFrame(split_file(path, folder), columns=["archive", "offset", "length", "record_id"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(streams).select("path")
    return SavedTable(files.mapInPandas(each, INDEX), "archive-index").df


def parse(record: bytes) -> tuple:
    """A record as a row of ``RECORD``.  A revisit has the length and digest of the payload it
    refers to, but no payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    named = headers(head)
    http, _, payload = block[: int(named["content-length"])].partition(b"\r\n\r\n")
    revisit = named["warc-type"] == "revisit"
    return (
        named["warc-record-id"], named["warc-type"], named.get("warc-refers-to"), named.get("warc-target-uri"),
        named.get("warc-payload-digest", "").removeprefix("sha1:"),
        int(headers(http).get("content-length", 0)) if revisit else len(payload), None if revisit else payload,
    )


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index point to, each read by its offset."""
    ship_library(index.sparkSession)
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def each(batches):
        for batch in batches:
            for archive, rows in batch.groupby("archive"):
                store, at = opened(archive)
                with store.open_input_file(at) as f:
                    for i in range(0, len(rows), 256):
                        some = rows[i : i + 256]
                        made = [parse(gzip.decompress(f.read_at(n, o))) for o, n in zip(some["offset"], some["length"])]
                        yield pd.DataFrame(made, columns=columns)

    return index.select("archive", "offset", "length").mapInPandas(each, RECORD)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all ``pages`` to archives, gives every record its own member, reads all records back
    by their offsets and reports length and digest of each page's payload."""
    folder = new_run_folder(spark, "archives")
    write_streams(read_table(spark, tables_dir, "pages"), f"{folder}/streams")
    found = read_records(split_records(spark, f"{folder}/streams", f"{folder}/records"))
    page = lambda c: F.regexp_extract(c, r"page:(-?\d+)>", 1).cast("bigint")
    return found.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri",
    )
