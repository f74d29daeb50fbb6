"""Web archives (WARC 1.1) in which repeated payloads are stored once.

The headers of all pages are grouped by payload digest. The page with the least
page_id of a digest keeps its response record; every other one becomes a
revisit record that refers to it and carries no payload. Payloads too small to
be worth it all stay responses. All record headers are written anew.

Archives are gzip files of records, one after another, as Spark's text writer
lays them down: a record ends with two line breaks, which is the writer's line
separator.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catload.session import run_dir
from catload.sources.tables import read_table

MIN_REVISIT_BYTES = 100
WARC_DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
RECORD_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _lines(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with payload_bytes, payload_digest and
    first_id, the page whose response the record revisits (NULL: none). Rows
    that repeat the least page_id of a payload are all responses."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("payload_bytes"), F.sha2(html, 256).alias("payload_digest"))
    headers = rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
    # Only payloads that occur more than once need a response to refer to.
    first = headers.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = rows.join(first, "payload_digest", "left")
    return joined.withColumn("first_id", F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("first_id")), F.col("first_id")))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record for every row of ``pages`` under ``folder``. NULL html
    is an empty payload; other columns are ignored."""
    rows = revisits(pages, min_bytes)
    visit, size = F.col("first_id").isNotNull(), F.col("payload_bytes").cast("string")
    http = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", size, "\r\n\r\n")
    block = F.when(visit, http).otherwise(F.concat(http, "html"))
    refers = _lines("WARC-Profile: ", REVISIT_PROFILE, "\r\nWARC-Refers-To: <", RECORD_ID, F.col("first_id").cast("string"), ">\r\n")
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    record = _lines(
        "WARC/1.1\r\nWARC-Type: ", F.when(visit, "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: <", RECORD_ID, F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">\r\nWARC-Date: ", WARC_DATE,
        "\r\nWARC-Target-URI: ", url, "\r\nWARC-Payload-Digest: sha256:", F.col("payload_digest"), "\r\n", F.when(visit, refers).otherwise(""),
        "Content-Type: application/http;msgtype=response\r\nContent-Length: ", F.octet_length("block").cast("string"), "\r\n\r\n", F.col("block"),
    )
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _page_id(uri: str) -> int | None:
    return int(uri.strip("<>").removeprefix(RECORD_ID) or 0) if uri.strip("<>") != RECORD_ID else None


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive, in the order of RECORD_SCHEMA."""
    while line := archive.readline():
        if not line.strip():
            continue
        head = {}
        while line := archive.readline().strip():
            name, _, value = line.decode("utf-8").partition(":")
            head[name.lower()] = value.strip()
        http, _, payload = archive.read(int(head["content-length"])).partition(b"\r\n\r\n")
        size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        refers = _page_id(head["warc-refers-to"]) if "warc-refers-to" in head else None
        yield _page_id(head["warc-record-id"]), head["warc-target-uri"], size, head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"], refers, payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records under ``folder``. Revisits have an empty payload; their
    payload_bytes and payload_digest are those of the full one."""
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.removesuffix(", payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_records(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                    rows.append(record[: len(names)])
                    size += len(record[-1]) * payloads + 200
                    if size > 1 << 22:
                        yield made(rows)
                        rows, size = [], 0
                if rows:
                    yield made(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and read the archives back, payloads aside."""
    folder = run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
