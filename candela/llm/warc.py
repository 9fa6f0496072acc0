"""WARC archives written and read with Spark, and their records assembled into captures.

A capture is three records: the request, the response (or a revisit of an
equal payload seen elsewhere) and a metadata record. Request and metadata name
the response in ``WARC-Concurrent-To``; assembly follows these identifiers and
gives one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import new_work_dir
from candela.sources.tables import read_table

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
    "payload_digest string, payload_bytes long, fields map<string, string>, payload binary"
)
READ_BLOCK = 1 << 20


def sha1_base32(payload: Column) -> Column:
    """SHA-1 digest in upper-case base32: five hexadecimal digits are four base32 digits."""
    digest = F.sha1(payload)
    digits = []
    for i in range(8):
        number = F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            digits.append(F.substring(F.lit(BASE32), F.shiftright(number, shift).bitwiseAND(31) + 1, F.lit(1)))
    return F.concat(*digits)


def _record(headers: list[tuple[str, Column | str]], block: Column) -> Column:
    lines = [F.lit("WARC/1.1" + CRLF)]
    for name, value in headers:
        lines += [F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(CRLF)]
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF + CRLF), block)


def write_archives(captures: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write gzipped WARC files for ``captures`` (``capture_id, url, payload``).

    Of captures with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the smallest id is stored as a response and the others as
    revisits of it, which hold the HTTP headers only. A null payload is empty.
    Spark's text writer ends each record with the two line breaks the format
    asks for, so files are complete or absent, on any storage.
    """
    own = captures.select(
        F.col("capture_id").cast("long").alias("capture_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"),
    )
    digests = own.select("capture_id", F.octet_length("payload").alias("n"), sha1_base32(F.col("payload")).alias("digest"))
    first = digests.where(F.col("n") >= min_revisit_bytes).groupBy("digest").agg(F.min("capture_id").alias("first_id"))
    roles = digests.join(first, "digest", "left").groupBy("capture_id").agg(F.min_by(F.struct("digest", "first_id"), "digest").alias("r"))
    told = own.join(roles, "capture_id").select("*", "r.digest", "r.first_id")

    record_id = lambda key, part: F.concat(F.lit("<urn:x-capture:"), key.cast("string"), F.lit(f":{part}>"))
    main = record_id(F.col("capture_id"), "response")
    common = [("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", F.col("url"))]
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(CRLF + CRLF),
    )
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http_type = lambda kind: ("Content-Type", f"application/http; msgtype={kind}")
    response = _record([("WARC-Type", "response"), ("WARC-Record-ID", main), *common, digest, http_type("response")], F.concat(http, "payload"))
    revisit = _record(
        [("WARC-Type", "revisit"), ("WARC-Record-ID", main), *common, digest, ("WARC-Profile", REVISIT_PROFILE),
         ("WARC-Refers-To", record_id(F.col("first_id"), "response")), http_type("response")], http,
    )
    request = _record(
        [("WARC-Type", "request"), ("WARC-Record-ID", record_id(F.col("capture_id"), "request")), *common,
         ("WARC-Concurrent-To", main), http_type("request")],
        F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{CRLF}{CRLF}")),
    )
    metadata = _record(
        [("WARC-Type", "metadata"), ("WARC-Record-ID", record_id(F.col("capture_id"), "metadata")), *common,
         ("WARC-Concurrent-To", main), ("Content-Type", "application/warc-fields")],
        F.concat(F.lit("capture-id: "), F.col("capture_id").cast("string"), F.lit(CRLF)),
    )
    answer = F.when(F.col("capture_id") > F.col("first_id"), revisit).otherwise(response)
    records = told.select(F.explode(F.array(request, answer, metadata)).alias("record"))
    records.write.option("lineSep", CRLF + CRLF).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


class _Stream:
    """Reads a gzipped or plain archive piece by piece, holding no more than a record."""

    def __init__(self, content: bytes):
        self.content, self.at, self.buffer = memoryview(content), 0, bytearray()
        self.gzipped = content[:2] == b"\x1f\x8b"
        self.inflater = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.gzipped and self.inflater.eof:
            rest = len(self.inflater.unused_data)
            self.at -= rest
            self.inflater = zlib.decompressobj(31)
        piece = bytes(self.content[self.at : self.at + READ_BLOCK])
        self.at += len(piece)
        self.buffer += self.inflater.decompress(piece) if self.gzipped else piece
        return bool(piece)

    def until(self, mark: bytes) -> bytes | None:
        start = 0
        while (end := self.buffer.find(mark, start)) < 0:
            start = max(0, len(self.buffer) - len(mark))
            if not self._more():
                return None
        found = bytes(self.buffer[:end])
        del self.buffer[: end + len(mark)]
        return found

    def take(self, n: int) -> bytes:
        while len(self.buffer) < n and self._more():
            pass
        found = bytes(self.buffer[:n])
        del self.buffer[:n]
        return found


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split(CRLF))
    return {name.strip().lower(): value.strip() for name, sign, value in pairs if sign}


def parse_archive(content: bytes, with_payload: bool) -> Iterator[tuple]:
    """Records of one archive, in the columns of ``RECORD_SCHEMA``; a cut-off last record is left out."""
    stream = _Stream(content)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        fields = _fields(head)
        if "warc-type" not in fields:
            continue  # line breaks between records
        length = int(fields["content-length"])
        block = stream.take(length)
        if len(block) < length:
            return
        kind = fields["warc-type"]
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload, size, inner = block, length, {}
        if fields.get("content-type", "").startswith("application/http"):
            top, _, payload = block.partition(b"\r\n\r\n")
            inner = _fields(top)
            size = int(inner.get("content-length", len(payload))) if kind == "revisit" else len(payload)
        elif kind == "metadata":
            inner = _fields(block)
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (
            fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
            fields.get("warc-target-uri"), fields.get("warc-date"), digest, size, inner, payload if with_payload else None,
        )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the WARC files under ``path``. A response's digest and size are those of the payload as read."""
    names = [f.split()[0] for f in RECORD_SCHEMA.replace("map<string, string>", "map").split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in parse_archive(content, with_payload):
                    rows.append(record)
                    held += len(record[-1] or b"") + 500
                    if held > 16 * READ_BLOCK:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response_id``, ``response``, ``request`` and ``metadata``.

    Records are brought together by the response they are concurrent to. A
    capture without request or metadata has null there, and records that name
    an absent response are left out. Of several with one role, that with the
    smallest record id is taken.
    """
    own = F.struct(*[c for c in records.columns if c != "type"])
    pick = lambda kinds: F.min_by(F.when(F.col("type").isin(kinds), own), F.when(F.col("type").isin(kinds), F.col("record_id")))
    captures = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("response_id")).agg(
        pick(["response", "revisit"]).alias("response"),
        F.min(F.when(F.col("type").isin("response", "revisit"), F.col("type"))).alias("response_type"),
        pick(["request"]).alias("request"),
        pick(["metadata"]).alias("metadata"),
    )
    return captures.where(F.col("response").isNotNull())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each capture.

    Columns: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``. Rows that repeat a page id are one capture, that with the
    smallest digest. Pages without html have an empty payload.
    """
    path = new_work_dir(spark, "archives")
    pages = read_table(spark, tables_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload")), path)
    captures = assemble_captures(read_archives(spark, path, with_payload=False))
    target = F.regexp_extract("response.refers_to", r":(-?\d+):response>", 1)
    return captures.select(
        F.element_at("metadata.fields", "capture-id").cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response_type").alias("record_type"),
        target.try_cast("long").alias("refers_to"),
    )
