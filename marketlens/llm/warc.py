"""Web archives in WARC 1.1: writing captures, and putting their records together again.

A capture is a transaction of several records: the request, the response (or a revisit,
when an earlier response had the same payload) and metadata. They name each other in
``WARC-Concurrent-To``, and reading joins them by it into one nested row per capture.

Archives are gzip files that Spark writes and reads, in any store it can reach. Their
records end with two line ends, as the format asks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

LEAST_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 4000
END = "\r\n\r\n"

RECORDS = ("record_id string, type string, uri string, concurrent_to array<string>, refers_to string, date string, "
           "page_id long, payload binary, payload_bytes long, payload_digest string")


def _record_id(kind: str, page: Column, url: Column, digest: Column) -> Column:
    """A name-based UUID of the kind of record and of all that makes up a page, so that only equal records share one."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), page.cast("string"), F.lit(":"), digest, F.lit(":"), url))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def _record(kind: Column | str, fields: list[tuple[str, Column]], block: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1\r\nWARC-Type: "), kind]
    for name, value in fields:
        lines.append(F.when(value.isNotNull(), F.concat(F.lit(f"\r\n{name}: "), value)).otherwise(""))
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def write_captures(pages: DataFrame, path: str, captured_at: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with
    the largest id (then url) is a response and the others are revisits that refer to it.
    Repeated rows are captures of their own with the same records. A NULL html is an
    empty payload, a NULL url an empty one. Rows without an id are left out.
    """
    pages = pages.where("page_id IS NOT NULL").select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    # Only payloads that repeat matter here, so this table is small beside the pages.
    again = stored(
        pages.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest", "bytes")
        .agg(F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    known = pages.join(again, ["digest", "bytes"], "left")
    revisit = F.col("first").isNotNull() & ((F.col("first.page_id") != F.col("page_id")) | (F.col("first.url") != F.col("url")))

    page, date = (F.col("page_id"), F.col("url"), F.col("digest")), F.lit(captured_at)
    response_id, digest = _record_id("response", *page), F.concat(F.lit("sha1:"), "digest")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END), F.when(revisit, "").otherwise(F.col("html")))
    common = [("WARC-Target-URI", F.col("url")), ("WARC-Date", date)]
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        [("WARC-Record-ID", response_id), *common, ("WARC-Payload-Digest", digest), ("Content-Type", F.lit("application/http;msgtype=response")),
         ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("first.page_id"), F.col("first.url"), F.col("digest"))))], http)
    request = _record(
        "request", [("WARC-Record-ID", _record_id("request", *page)), *common, ("WARC-Concurrent-To", response_id),
                    ("Content-Type", F.lit("application/http;msgtype=request"))], F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1" + END)))
    metadata = _record(
        "metadata", [("WARC-Record-ID", _record_id("metadata", *page)), *common, ("WARC-Concurrent-To", _record_id("request", *page)),
                     ("Content-Type", F.lit("application/warc-fields"))], F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")))
    known.select(F.concat_ws(END, request, response, metadata).alias("value")).write.option("lineSep", END).option(
        "maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Header fields (lower-case names) and block of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields: dict[str, list[str]] = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        yield fields, stream.read(int(fields.get("content-length", ["0"])[0]))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, with the payload and its real size and SHA-1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("concurrent_to", pa.list_(pa.string())),
                            ("refers_to", pa.string()), ("date", pa.string()), ("page_id", pa.int64()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for batch in batches:
            for content in batch.column(0):
                rows = []
                stream = io.BytesIO(content.as_buffer())
                packed = stream.getbuffer()[:2] == b"\x1f\x8b"
                for fields, block in parse_records(gzip.GzipFile(fileobj=stream) if packed else stream):
                    one = lambda name, fields=fields: fields.get(name, [None])[0]
                    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in (one("content-type") or "") else block
                    page = re.search(rb"(?m)^page-id: (-?\d+)", block) if one("warc-type") == "metadata" else None
                    rows.append((one("warc-record-id"), one("warc-type"), one("warc-target-uri"), fields.get("warc-concurrent-to", []), one("warc-refers-to"),
                                 one("warc-date"), int(page[1]) if page else None, payload, len(payload), hashlib.sha1(payload).hexdigest()))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture with its records nested: ``capture_id``, ``type``, ``response``, ``requests``, ``metadata``, ``original``.

    A capture is a response or a revisit. Requests and metadata belong to it if they
    name it, it names them, or they name a record that does. ``original`` is what a
    revisit refers to: its id, pages, size and digest, NULL when that isn't in the
    archives. Records that belong to no capture are left out. A response or revisit that
    is repeated gives as many rows, each with one of every request and metadata record.
    """
    # Archives are unpacked twice: for all fields but the payloads, which stay small, and for the payloads of the result.
    fields = stored(records.drop("payload"), "record-fields")
    captures = fields.where("type IN ('response', 'revisit')")
    others = fields.where("type IN ('request', 'metadata')")
    links = fields.select("record_id", F.explode("concurrent_to").alias("other")).where("record_id != other")
    links = links.union(links.select("other", "record_id"))
    heads = captures.select(F.col("record_id").alias("other"))
    near = links.join(heads, "other", "left_semi").select("record_id", F.col("other").alias("capture_id")).distinct()
    far = links.join(near.toDF("other", "capture_id"), "other").select("record_id", "capture_id")
    members = near.union(far).distinct()
    parts = (
        others.select("record_id", "type", "uri", "date", "page_id").join(members, "record_id")
        .groupBy("capture_id").agg(
            F.sort_array(F.collect_set(F.when(F.col("type") == "request", F.struct("record_id", "uri", "date")))).alias("requests"),
            F.sort_array(F.collect_set(F.when(F.col("type") == "metadata", F.struct("record_id", "page_id", "date")))).alias("metadata"))
    )
    whole = records.where("type IN ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"), "type", "refers_to",
        F.struct("uri", "date", "payload", "payload_bytes", "payload_digest").alias("response")).join(parts, "capture_id", "left")
    page_of = parts.select("capture_id", F.get("metadata", F.lit(0))["page_id"].alias("page_id"))
    # One row per record id, however often the record is repeated.
    originals = (
        captures.where("type = 'response'").groupBy(F.col("record_id").alias("capture_id"))
        .agg(F.max(F.struct("payload_bytes", "payload_digest")).alias("full")).select("capture_id", "full.*").join(page_of, "capture_id", "left"))
    original = F.struct("capture_id", "page_id", "payload_bytes", "payload_digest").alias("original")
    # Only revisits have an original. The others get keys that match none and differ, so that they don't meet under one NULL key.
    key = F.when((F.col("type") == "revisit") & F.col("refers_to").isNotNull(), F.col("refers_to")).otherwise(F.concat(F.lit("none of "), "capture_id"))
    return whole.withColumn("refers_to", key).join(originals.select(F.col("capture_id").alias("refers_to"), original), "refers_to", "left").drop("refers_to")
