r"""Write pages as WARC archives and assemble captures from archives.

A capture is three records: the request, the response, and metadata. Request
and metadata name the response in WARC-Concurrent-To. A payload that several
pages share is stored once; the other pages get revisit records that refer to it.

A WARC record ends with two line breaks, so Spark's text writer, with those as
its separator, writes archives in parallel to any file system it knows.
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

from recoflow.operators.tables import materialize
from recoflow.session import work_dir

RECORDS_PER_FILE = 15_000
_CRLF = "\r\n"
_RECORD_END = _CRLF + _CRLF
_RECORD_FIELDS = ("record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
                  "payload_digest string, payload_bytes long, intact boolean, fields map<string,string>, payload binary")


def _base32(hex_digest: Column) -> Column:
    """The 40 hex digits of a SHA-1 as 32 digits of base 32."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(role: str, *parts: str) -> Column:
    """A record's identifier: a UUID from a hash of what the capture is."""
    digest = F.md5(F.concat_ws("|", F.lit(role), *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _record(kind: Column, identifier: Column, block: Column, content_type: str, **headers: Column) -> Column:
    """A record as text; headers that are null are left out."""
    lines = [F.concat(F.lit(f"WARC-{name.replace('_', '-')}: "), value) for name, value in headers.items()]
    head = F.concat_ws(
        _CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), identifier),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), *lines,
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(_RECORD_END), block)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write three records per row of (page_id, url, html) to gzipped WARC files in ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the largest page_id is the response; the others revisit it. Null
    html is an empty payload; a null page_id comes before all others. Each of
    several rows with one page_id is a capture of its own.
    """
    html = F.coalesce("html", F.lit(""))
    captures = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"),
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"), html.alias("html"),
        F.octet_length(html).alias("n"), _base32(F.sha1(html)).alias("digest"))
    captures = materialize(captures)
    responses = materialize(
        captures.where(F.col("n") >= least_revisit_bytes).groupBy("digest")
        .agg(F.max(F.struct("page_id", "row")).alias("r")).select("digest", F.col("r.page_id").alias("first_page"),
                                                                    F.col("r.row").alias("first_row")))
    rows = captures.join(responses.hint("merge"), "digest", "left")
    revisits = F.coalesce(F.col("row") != F.col("first_row"), F.lit(False))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    own = _record_id("response", "row", "digest")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
                    F.col("n").cast("string"), F.lit(_RECORD_END))
    records = F.array(
        _record(F.lit("request"), _record_id("request", "row", "digest"),
                F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{_RECORD_END}")),
                "application/http; msgtype=request", Target_URI=F.col("url"), Concurrent_To=own),
        _record(F.when(revisits, "revisit").otherwise("response"), own,
                F.when(revisits, http).otherwise(F.concat(http, "html")),
                "application/http; msgtype=response", Target_URI=F.col("url"), Payload_Digest=digest,
                Refers_To=F.when(revisits, _record_id("response", "first_row", "digest")),
                Profile=F.when(revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _record(F.lit("metadata"), _record_id("metadata", "row", "digest"),
                F.concat_ws(_CRLF, F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                            F.when(revisits, F.concat(F.lit("refers-to-page-id: "), F.col("first_page").cast("string"))),
                            F.lit("")),
                "application/warc-fields", Target_URI=F.col("url"), Concurrent_To=own))
    (rows.select(F.explode(records).alias("value")).write
     .option("lineSep", _RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of a WARC file, gzipped or not, one at a time."""
    stream = io.BytesIO(archive)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream)) if archive[:2] == b"\x1f\x8b" else stream
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        kind, fields, payload, size = head.get("warc-type"), {}, None, None
        if kind in ("response", "revisit"):
            block.readline()
            declared = _headers(block).get("content-length", "")
            payload = block.read() if kind == "response" else None
            # Many servers name no length; a response then holds all that follows its headers.
            size = int(declared) if declared.isdecimal() else None if payload is None else len(payload)
        elif kind == "metadata":
            fields = _headers(block)
        digest = head.get("warc-payload-digest", "").rpartition(":")[2] or None
        yield {"record_id": head.get("warc-record-id"), "type": kind, "target_uri": head.get("warc-target-uri"),
               "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
               "payload_digest": digest, "payload_bytes": size, "fields": list(fields.items()), "payload": payload,
               "intact": None if payload is None else
               len(payload) == size and base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder; ``intact`` tells whether a payload fits its length and digest."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(_RECORD_FIELDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for archive in batch.column("content"):
                for record in parse_records(archive.as_py()):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _RECORD_FIELDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: request, response (or revisit) and metadata.

    All three records share the response's identifier, so one shuffle on it
    joins them. A record that is missing gives a null.
    """
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    one = {"request": F.col("type") == "request", "response": F.col("type").isin("response", "revisit"),
           "metadata": F.col("type") == "metadata"}
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[F.first(F.when(is_kind, whole), ignorenulls=True).alias(name) for name, is_kind in one.items()])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what they hold of each page.

    ``refers_to`` is the page with the response that a revisit stands for.
    """
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    captures = assemble_captures(read_records(spark, path).drop("payload"))
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", F.col("response.type").alias("record_type"),
        F.col("metadata.fields")["refers-to-page-id"].cast("long").alias("refers_to"), "response.intact")
