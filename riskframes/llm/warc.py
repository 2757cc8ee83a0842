"""Web archives: write pages as WARC 1.1 records, read records back and reassemble segments.

Archives are written and read with Spark's text source, so any storage that
Spark reaches will do. Bodies are sent in chunks, and a chunk always ends inside
the record signature where a page happens to contain it. So a signature after an
empty line always starts a record, and files can be parted there.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
SIGNATURE = b"WARC/1."  # of all versions that are read
END = "\r\n\r\n"
SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 16 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "record_id string, type string, uri string, segment int, origin_id string, total_length long, digest string, refers_to string, block binary"
PAGE = "record_id string, type string, uri string, refers_to string, payload_bytes long, payload_digest string, intact boolean, payload binary"


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing of a payload, without the record signature in one piece."""
    cuts = sorted({*range(0, len(payload), CHUNK_BYTES), len(payload), *(m.start() + 2 for m in re.finditer(re.escape(SIGNATURE), payload))})
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunk(body: bytes) -> bytes | None:
    """Undo chunked framing; None if it is broken or does not end."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        part = body[line + 2 : line + 2 + size]
        if len(part) < size:
            return None
        parts.append(part)
        at = line + 2 + size + 2
    return None


def _record(kind: str, name: str, date: str, block: bytes, **more: object) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date, **{k.replace("_", "-"): v for k, v in more.items() if v is not None}, "Content-Length": len(block)}
    return b"".join([VERSION, b"\r\n", *(f"{k}: {v}\r\n".encode() for k, v in fields.items()), b"\r\n", block])


def page_records(name: str, uri: str | None, payload: bytes, refers_to: str | None, date: str, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page: a revisit, a response, or a response with continuations."""
    uri = quote(uri, safe="%/:?#[]@!$&'()*+,;=-._~") if uri else None
    about = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{digest(payload)}"}
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = f"{http}Content-Length: {len(payload)}\r\n\r\n".encode()
        return [_record("revisit", name, date, block, **about, WARC_Refers_To=f"<{refers_to}>", WARC_Profile=REVISIT_PROFILE)]
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record("response", name, date, block, **about)]
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    out = [_record("response", name, date, parts[0], **about, WARC_Segment_Number=1)]
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        out.append(_record("continuation", f"{name}:{n}", date, part, WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Number=n, WARC_Segment_Total_Length=total))
    return out


def _runs(batch: pa.RecordBatch, rows: int = 64) -> Iterator[list[tuple]]:
    """The rows of a batch as Python values, a few at a time, since each may hold a whole page."""
    for start in range(0, len(batch), rows):
        yield list(zip(*(c.to_pylist() for c in batch.slice(start, rows).columns), strict=True))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one page per row to gzip-compressed archive files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id is stored and the others become revisits of it. A null page
    is an empty one; a null URL leaves out the target. Rows that repeat an id
    with the same payload are all stored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload"))
    sums = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", F.sha1("payload").alias("sha1"))
    first = sums.groupBy("sha1").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = sums.join(first, "sha1").where("page_id > first").select("page_id", "sha1", "first").distinct()
    placed = rows.withColumn("sha1", F.sha1("payload")).join(revisits, ["page_id", "sha1"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch):
                found = [page_records(f"urn:page:{key}", uri, payload, first if first is None else f"urn:page:{first}", date, segment_bytes) for key, uri, payload, first in part]
                yield pa.RecordBatch.from_arrays([pa.array([r for records in found for r in records], pa.binary())], ["record"])

    records = placed.select("page_id", "url", "payload", "first").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _parse(lines: Iterable[bytes]) -> Iterator[tuple]:
    """Fields of each record, in the order of RECORD, from a file split at record signatures.

    A record's length is always taken from its header. So records that the file's
    reader has left together still come apart, and one that was split, because a
    page holds a signature itself, is put together again.
    """
    held: list[bytes] = []
    for line in lines:
        held.append(line)
        raw = (END.encode() + SIGNATURE).join(held)
        while raw := raw.lstrip(b"\r\n"):
            head, _, rest = raw.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
            size = int(fields.get("content-length", -1))
            if len(rest) < size:
                break
            if size < 0 or rest[size:].strip(b"\r\n") and not rest[size:].startswith(END.encode() + SIGNATURE):
                raise ValueError(f"record {fields.get('warc-record-id')} has {len(rest)} bytes where its header says {size}")
            yield _fields(fields, rest[:size])
            raw = rest[size:]
        held = [raw] if raw else []
    if held:
        raise ValueError(f"the last record ends early: {held[0][:200]!r}")


def _fields(fields: dict[str, str], block: bytes) -> tuple:
    name = fields["warc-record-id"].strip("<>")
    segment, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
    return (
        name,
        fields.get("warc-type"),
        fields.get("warc-target-uri"),
        segment and int(segment),
        fields.get("warc-segment-origin-id", name).strip("<>"),
        total and int(total),
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        fields.get("warc-refers-to", "").strip("<>") or None,
        block,
    )


def _payload(kind: str, block: bytes, total: int | None, stated: str | None) -> tuple:
    """``payload_bytes, payload_digest, intact, payload`` of a whole record."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n"))}
    if kind == "revisit":
        size = fields.get(b"content-length")
        return size and int(size), stated, True, None
    payload = dechunk(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    if payload is None or total not in (None, len(block)):
        return None, stated, False, None
    found = digest(payload)
    return len(payload), found, stated in (None, found), payload


def _arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


RECORD_ARROW = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("segment", pa.int32()), ("origin_id", pa.string()), ("total_length", pa.int64()), ("digest", pa.string()), ("refers_to", pa.string()), ("block", pa.binary())])
PAGE_ARROW = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files under ``path``, segments still apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _parse(line.as_py() for batch in batches for line in batch.column(0))
        while rows := list(islice(records, 64)):
            yield _arrow(rows, RECORD_ARROW)

    lines = spark.read.option("lineSep", END + SIGNATURE.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records with their decoded payloads, one row per response or revisit.

    Only segmented records are shuffled: they are grouped by the identifier of
    their first segment and put in the order of their numbers. ``intact`` is
    false, and the payload null, where a segment is missing, the total length
    differs or the chunked framing is broken; it is false too where the payload
    does not have the digest that its header states.
    """
    single = records.where(F.col("segment").isNull() & F.col("type").isin("response", "revisit")).select("record_id", "type", "uri", "refers_to", "digest", F.lit(None).cast("long").alias("total"), F.array("block").alias("blocks"))
    parts = records.where(F.col("segment").isNotNull()).groupBy("origin_id")
    of_first = {c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "uri", "refers_to", "digest")}
    grouped = parts.agg(
        *of_first.values(),
        # Without the last segment, which alone states the total, no length is right.
        F.coalesce(F.max("total_length"), F.lit(-1)).alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block")))["block"].alias("blocks"),
    ).withColumnRenamed("origin_id", "record_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch):
                yield _arrow([(*about, *_payload(about[1], b"".join(blocks), total, stated)) for *about, stated, total, blocks in part], PAGE_ARROW)

    return single.unionByName(grouped).mapInArrow(run, PAGE)
