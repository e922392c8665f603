"""Web archives: writing pages as WARC records, and reading archives back."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import new_work_dir

CHUNK_BYTES = 16 << 10      # of a payload in chunked transfer framing
SEGMENT_BYTES = 64 << 10    # of a record's block; longer blocks continue in further records
ARCHIVE_RECORDS = 1000      # records of one archive file, at most; so it holds some 65 MB unpacked
REVISIT_BYTES = 1000        # payloads from this size on are stored once

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def _pieces(data: Column, size: int) -> Column:
    """Binary data cut into pieces of ``size`` bytes; one empty piece for no data."""
    last = F.greatest(F.lit(0), F.ceil(F.octet_length(data) / size).cast("int") - 1)
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _chunked(payload: Column) -> Column:
    """A payload in chunked transfer framing."""
    chunks = F.filter(_pieces(payload, CHUNK_BYTES), lambda c: F.octet_length(c) > 0)
    framed = F.transform(chunks, lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(END), c.cast("string"), F.lit(END)))
    return F.concat(F.array_join(framed, ""), F.lit(f"0{END}{END}"))


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit(""))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``page_id, url, html`` as WARC files below ``path``.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest
    ``page_id`` is stored as a response; the others are revisits of it without a payload. Responses
    use chunked transfer framing, and blocks over ``SEGMENT_BYTES`` bytes continue in further
    records. A null html is an empty payload; a null url has no target line.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    stored = (pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least")).where("original > least").drop("least"))
    # Few payloads repeat as a rule: with their table written, its size decides how it is joined,
    # and the pages themselves need no shuffle while it is small.
    spark, repeated = pages.sparkSession, new_work_dir(pages.sparkSession, "repeated-payloads")
    stored.write.parquet(repeated)
    stored = spark.read.schema(stored.schema).parquet(repeated)
    rows = pages.join(stored, "digest", "left").withColumn("revisit", F.coalesce(F.col("original") > F.col("page_id"), F.lit(False)))

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    F.when(F.col("revisit"), F.lit(END)).otherwise(F.concat(F.lit(f"Transfer-Encoding: chunked{END}{END}"), _chunked(F.col("payload")))))
    blocks = rows.select("*", F.posexplode(_pieces(http.cast("binary"), SEGMENT_BYTES)).alias("before", "block"),
                         F.octet_length(http).alias("total"))
    first, parts = F.col("before") == 0, F.col("total") > SEGMENT_BYTES
    last = (F.col("before") + 1) * SEGMENT_BYTES >= F.col("total")
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _header("WARC-Type", F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(first, name(F.col("page_id"))).otherwise(F.concat(F.lit("<urn:segment:"), F.col("before").cast("string"), F.lit(":"), F.col("page_id").cast("string"), F.lit(":"), F.col("digest"), F.lit(">")))),
        _header("WARC-Date", F.lit("2026-01-01T00:00:00Z")),
        _header("WARC-Target-URI", F.when(first, F.regexp_replace("url", r"[\r\n]", ""))),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        _header("Payload-Length", F.when(first, F.col("size"))),
        _header("WARC-Refers-To", F.when(first & F.col("revisit"), name(F.col("original")))),
        _header("WARC-Profile", F.when(first & F.col("revisit"), F.lit(SAME_PAYLOAD))),
        _header("WARC-Segment-Number", F.when(parts, F.col("before") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, name(F.col("page_id")))),
        _header("WARC-Segment-Total-Length", F.when(parts & last, F.col("total"))),
        _header("Content-Type", F.when(first, F.lit("application/http;msgtype=response"))),
        _header("Content-Length", F.octet_length("block")),
        F.lit(END), F.col("block").cast("string"))
    # Every record ends in two line ends, which the text writer puts between its rows.
    (blocks.select(record.alias("record")).write.option("lineSep", END * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each whole record of an archive."""
    at = 0
    while (body := data.find(b"\r\n\r\n", at)) >= 0:
        fields = {k.decode("utf-8", "replace").strip().lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(data, at, body + 2)}
        length = fields.get("content-length", "")
        if not data.startswith(b"WARC/", at) or not length.isdecimal() or body + 4 + int(length) > len(data):
            return
        yield fields, data[body + 4:body + 4 + int(length)]
        at = body + 8 + int(length)


def dechunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing, or None if the framing is broken."""
    out, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
        if size < 0 or len(out[-1]) < size or body[at - 2:at] != b"\r\n":
            return None
    return None


_RECORD = "origin string, number int, total long, type string, digest string, size long, refers_to string, block binary"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record of each archive file."""
    kinds = (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
    names = [part.split()[0] for part in _RECORD.split(", ")]
    number = lambda text: int(text) if text and text.isdecimal() else None
    for batch in batches:
        for content in batch.column(0):
            raw = content.as_py()
            rows = ((f.get("warc-segment-origin-id", f.get("warc-record-id")), number(f.get("warc-segment-number")) or 1, number(f.get("warc-segment-total-length")),
                     f.get("warc-type"), f.get("warc-payload-digest", "").removeprefix("sha1:"), number(f.get("payload-length")), f.get("warc-refers-to"), block)
                    for f, block in parse_records(gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw))
            while part := list(islice(rows, 100)):
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), kinds)], names)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each record's segments, check their length and undo the transfer framing."""
    for batch in batches:
        payloads = []
        for segments, total in zip(batch.column("segments").to_pylist(), batch.column("total").to_pylist()):
            whole = b"".join(s["block"] for s in segments)
            complete = [s["number"] for s in segments] == list(range(1, len(segments) + 1)) and (len(segments) == 1 if total is None else total == len(whole))
            head, _, body = whole.partition(b"\r\n\r\n")
            payloads.append(None if not complete else dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
        kept = [c for c in batch.schema.names if c not in ("segments", "total")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(payloads, pa.binary())], [*kept, "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of all archives below ``path``, continued records reassembled.

    Returns ``record_id, type, digest, size, refers_to, payload``. Segments are grouped by the record
    they continue and ordered by number; the payload is null when a segment is missing, the
    total length does not agree or the chunked framing is broken, and empty for revisits. Copies of
    one record count once. Reading an archive ends at the first record that is cut off.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segment = F.struct("number", "block")
    first = lambda name: F.max(F.when(F.col("type") != "continuation", F.col(name))).alias(name)
    whole = (files.mapInArrow(_records, _RECORD).groupBy("origin")
             .agg(first("type"), first("digest"), first("size"), first("refers_to"), F.max("total").alias("total"),
                  F.array_sort(F.array_distinct(F.collect_list(segment))).alias("segments"))
             .where(F.col("type").isin("response", "revisit")))
    return whole.withColumnRenamed("origin", "record_id").mapInArrow(
        _payloads, "record_id string, type string, digest string, size long, refers_to string, payload binary")


def page_of(record_id: Column) -> Column:
    """The page a record id of ``write_archives`` names."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d*):", 1).try_cast("long")
