"""WARC archives without repeated payloads.

Headers (id, digest, address), never payloads, are grouped by payload digest to
find the original response of every repeated payload. Repeats become revisit
records that name it. Records are written as text rows whose separator is the
blank line pair that ends a WARC record, so Spark's writer makes valid archives on
any file system and a lost task is simply written again.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadpulse.llm.common import read_table
from leadpulse.session import job_dir

END = "\r\n"
RECORD_END = END + END
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"
# Payload bytes that a reader hands on at a time.
BATCH_BYTES = 32 << 20
RECORDS = ("page_id string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to string, url string, payload binary, intact boolean")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32: 40 hex digits become 32 letters."""
    digest = F.sha1(payload)
    eights = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*eights), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Repeats among headers ``id, digest, bytes, url``: one row per id and digest with its original.

    The original is the smallest id with that digest. Payloads under ``min_bytes``
    have no revisits, nor have rows without id.
    """
    usable = headers.where(F.col("id").isNotNull() & (F.col("bytes") >= min_bytes))
    originals = (usable.groupBy("digest")
                 .agg(F.min(F.struct("id", "url")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select("digest", "first"))
    return (usable.select("id", "digest").join(originals, "digest").where(F.col("id") != F.col("first.id"))
            .groupBy("id", "digest").agg(F.first("first").alias("first")))


def write_archives(pages: DataFrame, path: str, written_at: dt.datetime, min_bytes: int = 0,
                   records_per_file: int = 5_000, compression: str = "gzip", typical_bytes: int = 32_768) -> None:
    """Write one record per row of ``page_id, url, html`` to WARC files below ``path``.

    Repeated payloads of at least ``min_bytes`` become revisit records. A null page
    has an empty payload; repeated rows get a record each. White space and control
    characters of an address are written as %20. Each file is one gzip member unless
    ``compression`` is "none".

    A reader takes a file whole, so files are bounded in bytes: they hold at most
    ``records_per_file`` payloads of up to ``typical_bytes``, and a quarter as many for
    each fourfold size. Every such size class is written on its own.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").alias("id"), payload.alias("html"), F.octet_length(payload).alias("bytes"),
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
        base32_sha1(payload.cast("binary")).alias("digest"))
    size_class = F.greatest(F.lit(0), F.ceil(F.log(4.0, F.col("bytes") / typical_bytes))).cast("int")
    classes = sorted(row[0] for row in rows.select(F.coalesce(size_class, F.lit(0))).distinct().collect())
    repeats = resolve_revisits(rows.drop("html"), min_bytes)
    rows = rows.join(repeats, ["id", "digest"], "left")
    revisit, date = F.col("first").isNotNull(), written_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def line(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *(F.lit(v) if isinstance(v, str) else v for v in value), F.lit(END))

    http = F.concat(F.lit("HTTP/1.1 200 OK" + END), line("Content-Type", "text/html; charset=utf-8"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    head = [
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", f"<{RECORD_ID}", F.coalesce(F.col("id").cast("string"), F.lit("")), ">"),
        line("WARC-Date", date),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", SAME_PAYLOAD),
            line("WARC-Refers-To", f"<{RECORD_ID}", F.col("first.id").cast("string"), ">"),
            F.coalesce(line("WARC-Refers-To-Target-URI", F.col("first.url")), F.lit("")),
            line("WARC-Refers-To-Date", date))).otherwise(F.lit("")),
        line("Content-Type", "application/http;msgtype=response"),
        line("Content-Length", F.octet_length("block").cast("string")),
    ]
    records = rows.withColumn("block", block)
    for number, own in enumerate(classes or [0]):
        (records.where(F.coalesce(size_class, F.lit(0)) == own)
         .select(F.concat(F.lit("WARC/1.1" + END), *head, F.lit(END), F.col("block")).alias("record"))
         .write.mode("append" if number else "errorifexists")
         .options(lineSep=RECORD_END, compression=compression, maxRecordsPerFile=max(1, records_per_file >> 2 * own))
         .text(path))


def fields_of(head: bytes) -> dict[str, str]:
    """Named fields of a header block, names in lower case."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split(END)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_archive(data: bytes) -> Iterator[tuple]:
    """RECORDS rows of one archive, found by the lengths that its headers state."""
    at, blank = 0, RECORD_END.encode()
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    while at < len(data):
        body = data.index(blank, at) + len(blank)
        head = fields_of(data[at:body])
        end = body + int(head["content-length"])
        payload_at = data.index(blank, body, end) + len(blank)
        http, payload = fields_of(data[body:payload_at]), data[payload_at:end]
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        revisit = head["warc-type"] == "revisit"
        intact = revisit or base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
        page, original = (head.get(name, "").strip("<>").removeprefix(RECORD_ID) or None
                          for name in ("warc-record-id", "warc-refers-to"))
        yield (page, int(http["content-length"]), digest, head["warc-type"], original,
               head.get("warc-target-uri"), None if revisit else payload, intact)
        at = end + len(blank)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files below ``path``.

    ``intact`` says whether a response's payload still has its digest. Without
    ``payloads`` that column is null and the rows stay small.
    """
    schema = pa.schema([("page_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                        ("payload", pa.binary()), ("intact", pa.bool_())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_archive(content.as_py()):
                    rows.append(row if payloads else (*row[:6], None, row[7]))
                    size += len(rows[-1][6] or b"")
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to deduplicated archives in the shared folder and read the records back."""
    path = job_dir(spark, "llm", "warc", unique=True)
    write_archives(read_table(spark, tables_dir, "pages"), path, dt.datetime.now(dt.timezone.utc))
    return read_archives(spark, path, payloads=False).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"), "intact")
