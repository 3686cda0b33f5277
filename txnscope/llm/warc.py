"""Web captures as WARC archives: written from pages, read back and assembled.

A capture is three records: the request, the response (or a revisit, where an
earlier capture had the same payload) and metadata. Request and metadata name
the response they belong to as concurrent to them, and that is how the records
of a capture find each other again, however the archives were shuffled.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records of this many pages at most stand in one archive file, since one task reads a file from its start.
PAGES_PER_FILE = 10_000

#: Records leave a task in batches of so many, or fewer once their payloads exceed this many bytes.
_ROWS, _HELD_BYTES = 5000, 16 << 20

_END = "\r\n\r\n"
_RECORDS = "capture string, kind string, uri string, payload_bytes long, payload_digest string, page_id string, original string, payload binary"


def base32_sha1(value: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32: four characters for every five of its hexadecimal form."""
    digest = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record_id: Column, headers: list[Column], content_type: str, block: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")), F.lit("WARC-Date: 1970-01-01T00:00:00Z"), *headers, F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0) -> None:
    """Write the pages (page_id, url, html) as gzipped WARC archives into the new folder ``path``.

    Payloads are the html in UTF-8, null as an empty one. Of pages with equal
    payloads of at least ``least_revisit`` bytes, the one with the smallest
    page_id is a response and the others are revisits, which store no payload;
    repeated rows of that page are all responses. Pages without id come last.
    Line ends in urls are written as spaces. Other columns are not read.
    """
    page = pages.select(
        F.col("page_id").cast("string").alias("page"),
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", " ").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumns({"digest": base32_sha1(F.col("html").cast("binary")), "size": F.octet_length("html").cast("long")})
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    firsts = page.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    known = page.join(firsts, "digest", "left").withColumns({"id": F.expr("uuid()"), "asked": F.expr("uuid()"), "described": F.expr("uuid()")})
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
    uri = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), F.col("id"), F.lit(">"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    origin = F.when(again, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To-Target-URI: "), F.col("first.url")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(_END))
    fields = F.concat_ws("\r\n", F.concat(F.lit("payload-bytes: "), F.col("size").cast("string")), F.concat(F.lit("page: "), F.col("page")), F.when(again, F.concat(F.lit("original-page: "), F.col("first.page_id").cast("string"))))
    records = F.concat_ws(
        _END,
        _record("request", F.col("asked"), [uri, concurrent], "application/http;msgtype=request", F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(F.when(again, "revisit").otherwise("response"), F.col("id"), [uri, digest, origin], "application/http;msgtype=response", F.when(again, http).otherwise(F.concat(http, F.col("html")))),
        _record("metadata", F.col("described"), [uri, concurrent], "application/warc-fields", fields),
    )
    known.select(records.alias("value")).write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def _headers(lines: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")) if v}


def parse_archive(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of uncompressed archives that arrive piece by piece.

    No more than one record and the piece it ends in are held at a time. Archives may follow one another.
    """
    pieces, have = iter(pieces), b""
    while True:
        have = have.lstrip(b"\r\n")
        while (end := have.find(_END.encode())) < 0:
            piece = next(pieces, None)
            if piece is None and not have:
                return
            have = (have + _whole(piece)).lstrip(b"\r\n")
        headers = _headers(have[have.index(b"\r\n") + 2 : end])
        stop = end + 4 + int(headers["content-length"])
        parts, size = [have], len(have)
        while size < stop:
            parts.append(_whole(next(pieces, None)))
            size += len(parts[-1])
        have = b"".join(parts)
        yield headers, have[end + 4 : stop]
        have = have[stop:]


def _whole(piece: bytes | None) -> bytes:
    if piece is None:
        raise ValueError("an archive ends inside a record")
    return piece


def _parse(with_payload: bool):
    names = [c.split()[0] for c in _RECORDS.split(", ")]
    kinds = [pa.int64() if " long" in c else pa.binary() if " binary" in c else pa.string() for c in _RECORDS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for headers, block in parse_archive(line.as_py() + _END.encode() for batch in batches for line in batch["value"]):
            kind = headers["warc-type"]
            row = dict.fromkeys(names) | {"kind": kind, "uri": headers.get("warc-target-uri", ""), "capture": headers.get("warc-concurrent-to", headers["warc-record-id"])}
            if kind == "metadata":
                fields = _headers(block)
                row |= {"payload_bytes": int(fields["payload-bytes"]), "page_id": fields.get("page"), "original": fields.get("original-page")}
            elif kind == "revisit":
                row["payload_digest"] = headers["warc-payload-digest"].removeprefix("sha1:")
            elif kind == "response":
                payload = memoryview(block)[block.index(_END.encode()) + 4 :]
                row |= {"payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
                if with_payload:
                    row["payload"] = bytes(payload)
                    held += len(payload)
            rows.append(row)
            if len(rows) == _ROWS or held > _HELD_BYTES:
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))

    return parse


def read_captures(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One nested row per capture of the archives under ``path``.

    Columns: request (uri), response (kind, payload_bytes, payload_digest and, if
    wanted, payload, which revisits lack) and metadata (page_id, original,
    payload_bytes), where original is the page whose payload a revisit repeats.
    Sizes and digests of responses are those of the payloads as read.
    """
    # Compressed text files aren't split, so the parts of an archive arrive in order and are put together again.
    parts = spark.read.option("lineSep", _END).text(path).select(F.col("value").cast("binary").alias("value"))
    records = parts.mapInArrow(_parse(with_payload), _RECORDS)

    def part(condition: str, *columns: str) -> Column:
        return F.max(F.when(F.expr(condition), F.struct(*columns)))

    return records.groupBy("capture").agg(
        part("kind = 'request'", "uri").alias("request"),
        part("kind in ('response', 'revisit')", "kind", "payload_bytes", "payload_digest", *["payload"] * with_payload).alias("response"),
        part("kind = 'metadata'", "page_id", "original", "payload_bytes").alias("metadata"),
    )
