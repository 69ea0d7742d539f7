"""Web archives: write captures as WARC files and assemble their records again.

Every page becomes a transaction of three records: a response, or a revisit if
an equal payload is already stored; the request; and metadata with the page's
number. Request and metadata name the response in WARC-Concurrent-To, by which
the reader joins them into one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
# Records are read whole from one file in one task; a file holds at most so many pages.
PAGES_PER_FILE = 10_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, payload_bytes long, fields string, payload binary"
)


def base32_sha1(text: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    hexed = F.sha1(text)
    # Ten hexadecimal digits are eight base-32 digits.
    parts = [F.lpad(F.conv(F.substring(hexed, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, alphabet)


def _record_id(kind: str, page_id: str = "page_id") -> Column:
    h = F.md5(F.concat(F.lit(kind + ":"), F.col(page_id).cast("string")))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(kind: Column, record_id: Column, block: Column, content_type: str, *more: Column) -> Column:
    """A record without its closing blank lines; ``more`` are further header lines, left out where null."""
    head = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.concat(F.lit("WARC-Date: "), F.col("date")), F.concat(F.lit("WARC-Target-URI: "), F.col("uri")), *more,
        F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(LINE, *head), F.lit(LINE * 2), block)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write the pages (page_id, url, html) as gzipped WARC files in a new folder.

    Of equal payloads of at least ``least_bytes``, that with the largest
    page_id is stored and the others revisit it. A null html is an empty
    payload; a null url is left out; line breaks in a url are escaped.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    digests = own.select("page_id", base32_sha1(F.col("html")).alias("digest"), F.octet_length("html").alias("bytes"))
    digests = digests.where(F.col("bytes") >= least_bytes).drop("bytes")
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored, "digest").where("page_id <> stored_id").select("page_id", "stored_id")
    rows = own.join(revisits, "page_id", "left").select(
        "*",
        base32_sha1(F.col("html")).alias("digest"),
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    seen = F.col("stored_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE * 2}"),
                    F.when(seen, "").otherwise(F.col("html")))
    response = _record(
        F.when(seen, "revisit").otherwise("response"), _record_id("response"), http, "application/http;msgtype=response",
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(seen, F.concat(F.lit("WARC-Refers-To: "), _record_id("response", "stored_id"))),
        F.when(seen, F.lit(f"WARC-Profile: {REVISIT}")),
    )
    together = F.concat(F.lit("WARC-Concurrent-To: "), _record_id("response"))
    asked = F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{LINE * 2}"))
    request = _record(F.lit("request"), _record_id("request"), asked, "application/http;msgtype=request", together)
    noted = F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE))
    metadata = _record(F.lit("metadata"), _record_id("metadata"), noted, "application/warc-fields", together)
    # The writer's line separator closes the last record of each row.
    lines = rows.select(F.concat_ws(LINE * 2, request, response, metadata).alias("value"))
    (lines.write.option("lineSep", LINE * 2).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase, with_payload: bool) -> Iterator[tuple]:
    """The records of an open WARC file, as the fields of RECORD."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            head[name.strip().lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        kind = head.get("warc-type")
        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if payload is not None:
            found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if digest not in (None, found):
                raise ValueError(f"the payload of {head.get('warc-record-id')} doesn't match its digest")
            digest = found
        yield (
            head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"),
            head.get("warc-target-uri"), head.get("warc-date"), digest, None if payload is None else len(payload),
            block.decode(errors="replace") if kind == "metadata" else None, payload if with_payload else None,
        )


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the gzipped WARC files in a folder."""
    names = [x.strip().split()[0] for x in RECORD.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for row in parse_records(stream, with_payload):
                        rows.append(row)
                        size += len(row[-1] or b"") + 500
                        if size > 8 << 20:
                            yield packed(rows)
                            rows, size = [], 0
                if rows:
                    yield packed(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join requests and metadata to the response or revisit they are concurrent to: one nested row per capture.

    Columns: capture_id, response, request, metadata. Parts that an archive
    lacks are null; of repeated parts the one with the smallest record id stays.
    """
    part = F.struct(*(c for c in records.columns))
    of = lambda *kinds: F.min_by(F.when(F.col("type").isin(*kinds), part), F.when(F.col("type").isin(*kinds), F.col("record_id")))
    return (
        records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
        .agg(of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"))
        .where("response is not null")
    )


def stored_pages(captures: DataFrame) -> DataFrame:
    """What each capture of an archive by ``write_archive`` holds: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest of a revisit are those of the response it refers to.
    """
    own = captures.select(
        "capture_id", F.regexp_extract("metadata.fields", r"page-id: (-?\d+)", 1).cast("long").alias("page_id"),
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("target"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
        F.col("request.target_uri").alias("url"),
    )
    full = own.where("record_type = 'response'").select(
        F.col("capture_id").alias("target"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    )
    return own.join(full, "target", "left").select(
        "page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to", "url",
    )
