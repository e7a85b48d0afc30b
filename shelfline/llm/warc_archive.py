"""Web archives: writing pages as WARC records and reading them back, segments included.

Pages go out as HTTP responses in chunked transfer framing. Equal payloads are stored once; other
pages with the same payload become revisit records. A payload beyond SEGMENT_BYTES is split over
continuation records. Reading groups these by the record they continue, orders them by segment
number, checks the total length and undoes the framing.

Archives are read in parallel as text separated by the line that opens a record. The writer ends a
chunk in the middle of any such line inside a payload, so it only ever opens records; the reader
joins pieces again until a record has its stated length, for archives of other writers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
#: What opens a record of any version 1 archive.
MARK = "WARC/1."
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 16 << 10
PAGE_URI = "urn:page:"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in base 32, as WARC headers give it."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.lower(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32)), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789abcdefghijklmnopqrstuv", _BASE32)


def _chunked(payload: bytes) -> bytes:
    mark, out, at = MARK.encode(), [], 0
    while at < len(payload):
        end = min(at + CHUNK_BYTES, len(payload))
        inside = payload.find(mark, at, min(end + len(mark), len(payload)))
        if inside >= 0:
            end = min(end, inside + len(mark) // 2)
        out += [b"%x\r\n" % (end - at), payload[at:end], b"\r\n"]
        at = end
    return b"".join([*out, b"0\r\n\r\n"])


def _dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def _segments(block: bytes, segment: int) -> list[bytes]:
    """Parts of about `segment` bytes; none ends inside a line that could be taken for a record's first."""
    mark, parts, at = VERSION.encode(), [], 0
    while at < len(block) or not parts:
        end = min(at + segment, len(block))
        while end < len(block) and block[end - 1 : end] in b"WARC/1.\r":
            end += 1
        parts.append(block[at:end])
        at = end
    assert not any(mark in p for p in parts)
    return parts


def _records(batches: Iterable[pa.RecordBatch], segment: int, written_at: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, url, payload, digest, size, origin in zip(*(c.to_pylist() for c in batch.columns)):
            revisit = origin is not None
            uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "")
            common = f"WARC-Target-URI: {uri}\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
            if revisit:
                common += f"WARC-Refers-To: <{PAGE_URI}{origin}>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                block = _HTTP + b"Content-Length: %d\r\n\r\n" % size
            else:
                block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
            parts = _segments(block, segment)
            out = []
            for k, part in enumerate(parts, 1):
                name = f"<{PAGE_URI}{page}>" if k == 1 else f"<{PAGE_URI}{page}#{k}>"
                head = f"WARC-Type: {'continuation' if k > 1 else 'revisit' if revisit else 'response'}\r\nWARC-Record-ID: {name}\r\nWARC-Date: {written_at}\r\n"
                head += common if k == 1 else f"WARC-Segment-Origin-ID: <{PAGE_URI}{page}>\r\n"
                if len(parts) > 1:
                    head += f"WARC-Segment-Number: {k}\r\n"
                    head += f"WARC-Segment-Total-Length: {len(block)}\r\n" if k == len(parts) else ""
                out.append(f"{VERSION}{head}Content-Length: {len(part)}\r\n\r\n".encode() + part)
            yield pa.record_batch([pa.array(out, pa.binary())], ["value"])


def write_archive(pages: DataFrame, path: str, segment: int = SEGMENT_BYTES) -> None:
    """Write `pages` (page_id, url, html) as gzipped WARC files below `path`.

    Every row becomes a record. Of equal payloads that of the largest page_id is stored, and the others
    refer to it; so do repeated rows of that page, and pages without an id refer to one of their own
    where no other page has the payload. A null html is an empty payload. A record is named by page id,
    digest and a number that tells repeated rows apart.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    # A digest that cannot be null needs no null filter before the joins, which would compute it again.
    digest = F.coalesce(base32_sha1(payload), F.lit(""))
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    own = pages.select("page_id", "url", "html").select(named("page_id").alias("page"), "page_id", "url", "html", digest.alias("digest"), F.octet_length(payload).alias("size"))
    pages_by_digest = own.select("page", "page_id", "digest").distinct()
    stays = pages_by_digest.groupBy("digest").agg(F.max("page_id").alias("stays"))
    origins = pages_by_digest.join(stays, "digest").select("page", "digest", named("stays").alias("stays"))
    place = F.row_number().over(Window.partitionBy("page", "digest").orderBy("page"))
    joined = own.join(origins, ["page", "digest"]).withColumn("place", place)
    is_stored = (F.col("stays") == F.col("page")) & (F.col("place") == 1)
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = joined.select(
        F.concat_ws(":", "page", "digest", "place").alias("name"),
        "url",
        F.when(is_stored, payload).alias("payload"),
        "digest",
        "size",
        F.when(~is_stored, F.concat_ws(":", "stays", "digest", F.lit(1))).alias("origin"),
    )
    texts = records.mapInArrow(lambda batches: _records(batches, segment, written_at), "value binary").select(F.col("value").cast("string").alias("value"))
    texts.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Headers and content of each record; a record may come in several pieces."""
    names = ["record_id", "type", "headers", "content"]
    head, content, missing, begun = None, [], 0, b""

    def row():
        return (head.get("warc-record-id"), head.get("warc-type"), list(head.items()), b"".join(content))

    mark = MARK.encode()
    for batch in batches:
        out = []
        for piece in batch.column(0).to_pylist():
            if missing > 0:
                more = mark + piece
            elif not (begun + piece).strip():
                continue
            else:
                lines, end, more = (begun + piece).partition(b"\r\n\r\n")
                begun = b"" if end else begun + piece + mark
                if not end:
                    continue  # The mark stood in a header, as part of an address.
                head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n"))}
                content, missing = [], int(head["content-length"])
            content.append(more[:missing])
            missing -= len(more)
            if missing <= 0:
                out.append(row())
        columns = list(zip(*out)) or [[]] * 4
        kinds = [pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
        yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)
    if missing > 0:
        raise ValueError(f"record {head.get('warc-record-id')} ends {missing} bytes early")


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole responses from records with their segments in order."""
    for batch in batches:
        out = []
        for name, kind, headers, parts in zip(*(c.to_pylist() for c in batch.columns)):
            parts, headers = sorted(parts, key=lambda p: p["number"]), dict(headers)
            if [p["number"] for p in parts] != list(range(1, len(parts) + 1)):
                raise ValueError(f"record {name} lacks a segment")
            block, total = b"".join(p["content"] for p in parts), parts[-1]["total"]
            if (len(parts) > 1 or "warc-segment-number" in headers) and total != len(block):
                raise ValueError(f"record {name} has {len(block)} bytes, not the stated {total}")
            head, _, body = block.partition(b"\r\n\r\n")
            if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
                body = _dechunked(body)
            stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            out.append((name, kind, headers.get("warc-target-uri"), headers.get("warc-refers-to"), headers.get("warc-payload-digest"), int(stated[1]) if stated else len(body), None if kind == "revisit" else body))
        columns = list(zip(*out)) or [[]] * 7
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        yield pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["record_id", "type", "uri", "refers_to", "digest", "size", "payload"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the archives below `path`, put together from their segments.

    Columns: record_id, type, uri, refers_to, digest, size (of the whole payload), payload (null for
    a revisit). A record cut short, a missing segment or a wrong total length is an error.
    """
    pieces = spark.read.option("lineSep", MARK).text(path).select(F.col("value").cast("binary").alias("value"))
    parse = lambda p: p.mapInArrow(_parsed, "record_id string, type string, headers map<string,string>, content binary")
    records = parse(pieces).where(F.col("type").isin("response", "revisit", "continuation"))
    number = F.coalesce(F.col("headers")["warc-segment-number"].cast("int"), F.lit(1))
    total = F.col("headers")["warc-segment-total-length"].cast("long")
    part = F.struct(number.alias("number"), total.alias("total"), "content").alias("part")
    origin = F.coalesce(F.col("headers")["warc-segment-origin-id"], F.col("record_id"))
    each = records.select(origin.alias("origin"), "type", "headers", part)
    split = F.col("headers").getItem("warc-segment-number").isNotNull()
    whole = each.where(~split).select("origin", "type", "headers", F.array("part").alias("parts"))
    first = F.when(F.col("type") != "continuation", F.struct("type", F.map_entries("headers").alias("headers")))
    groups = each.where(split).groupBy("origin").agg(F.max(first).alias("first"), F.collect_list("part").alias("parts"))
    joined = whole.unionByName(groups.select("origin", F.col("first.type").alias("type"), F.map_from_entries("first.headers").alias("headers"), "parts"))
    return joined.mapInArrow(_joined, "record_id string, type string, uri string, refers_to string, digest string, size long, payload binary")


def page_report(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of each archived page.

    A stored payload's length and digest are computed from what was read; a revisit's are the ones
    its record states. A record that names no page has a null page_id.
    """
    page = lambda c: F.regexp_extract(c, f"{PAGE_URI}(-?[0-9]+)", 1).try_cast("long")
    stored_payload = F.col("payload").isNotNull()
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(stored_payload, F.octet_length("payload")).otherwise(F.col("size")).cast("long").alias("payload_bytes"),
        F.when(stored_payload, base32_sha1(F.col("payload"))).otherwise(F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
