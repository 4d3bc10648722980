"""Web pages to WARC archives and back, with segmented records put together again.

Writing: every page becomes a record in gzipped archives that Spark's tasks write
side by side. Its HTTP response uses chunked transfer framing; a response longer
than a segment is continued in further records. A page whose payload another page
has already is a revisit record, which holds that response's HTTP header only.

Reading: the archives stream through the tasks record by record. Continuation
records are grouped by their origin's identifier, ordered by segment number and
checked against the total length, and the chunked framing is decoded.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.common import mark_possible

VERSION = b"WARC/1.1\r\n"
BETWEEN = b"\r\n\r\n"
PAGE = "urn:page:"
_RECORDS = ("record_id string, record_type string, page_id long, refers_to long, stated string, origin string, segment int, "
            "total_length long, complete boolean, block binary")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return VERSION + "".join(lines).encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block


def _chunked(payload: bytes, size: int) -> bytes:
    chunks = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> tuple[bytes, bool]:
    """The payload of a chunked body, and whether the framing was whole."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size <= 0:
            return b"".join(parts), size == 0
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) < size:
            return b"".join(parts), False
        at = end + 2 + size + 2


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, segment_bytes: int = 16384, chunk_bytes: int = 4096) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with
    the smallest page_id is a response and the others are revisits of it. A
    null html is an empty payload; a row without page_id is always a response.
    """
    text = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", text.alias("payload")).withColumn("_sha1", F.sha1("payload"))
    equal = rows.where(F.octet_length("payload") >= revisit_from).groupBy("_sha1").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").withColumn("_hash", F.xxhash64("_sha1"))
    marked = mark_possible(rows.withColumn("_hash", F.xxhash64("_sha1")), "_hash", equal, "_hash", "_repeated")
    again = marked.where("_repeated").join(equal.select("_sha1", "first"), "_sha1", "left").withColumn(
        "refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
    columns = ["page_id", "url", "payload", "refers_to"]
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            out = []
            for page_id, url, payload, refers_to in zip(*(batch.column(c).to_pylist() for c in columns)):
                row += 1
                record_id = f"<{PAGE}{'' if page_id is None else page_id}:{task}.{row}>"
                headers = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date,
                           "WARC-Target-URI": url and quote(url, safe=":/?#[]@!$&'()*+,;=%"),
                           "WARC-Payload-Digest": f"sha1:{digest_of(payload)}", "Content-Type": "application/http;msgtype=response"}
                answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                if refers_to is not None:
                    headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{PAGE}{refers_to}>",
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    out.append(_record(headers, answer + b"Content-Length: %d\r\n\r\n" % len(payload)))
                    continue
                block = answer + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload, chunk_bytes)
                parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                if len(parts) > 1:
                    headers["WARC-Segment-Number"] = 1
                out.append(_record(headers, parts[0]))
                for k, part in enumerate(parts[1:], 2):
                    out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"{record_id[:-1]}.{k}>", "WARC-Date": date,
                                        "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": k,
                                        "WARC-Segment-Total-Length": len(block) if k == len(parts) else None}, part))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    every = marked.where("not _repeated").withColumn("refers_to", F.lit(None).cast("long")).select(*columns).union(again.select(*columns))
    every.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", BETWEEN.decode()).option("compression", "gzip").text(path)


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(PAGE).split(":")[0]
    return int(number) if number.lstrip("-").isdigit() else None


def _parsed(record: bytes) -> tuple[dict[str, str], bytes, int]:
    head, _, block = record.removeprefix(VERSION).partition(BETWEEN)
    headers = dict(line.split(": ", 1) for line in head.decode(errors="replace").split("\r\n") if ": " in line)
    size = headers.get("Content-Length", "")
    return headers, block, int(size) if size.isdigit() else 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped archives. Content lengths decide where a record
    ends, so a payload may itself contain what stands between records;
    ``complete`` is false for one that its file cuts off."""
    between = BETWEEN + VERSION

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []  # a record whose end hasn't come yet, and how many bytes it lacks
        short = 0

        def row(headers: dict[str, str], block: bytes, size: int) -> dict:
            segment, total = headers.get("WARC-Segment-Number"), headers.get("WARC-Segment-Total-Length")
            own = headers.get("WARC-Record-ID")
            return {"record_id": own, "record_type": headers.get("WARC-Type"), "page_id": _page(own),
                    "refers_to": _page(headers.get("WARC-Refers-To")),
                    "stated": headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, "origin": headers.get("WARC-Segment-Origin-ID", own),
                    "segment": segment and int(segment), "total_length": total and int(total),
                    "complete": len(block) >= size, "block": block[:size]}

        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                            ("stated", pa.string()), ("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
                            ("complete", pa.bool_()), ("block", pa.binary())])
        for batch in batches:
            out = []
            for piece in batch.column(0).to_pylist():
                if held and piece.startswith(VERSION):  # the next file's first record
                    out.append(row(*_parsed(between.join(held))))
                    held, short = [], 0
                short -= len(piece) + len(between) if held else 0
                held.append(piece)
                while held and short <= 0:
                    headers, block, size = _parsed(between.join(held))
                    if len(block) < size:
                        short = size - len(block)
                        break
                    out.append(row(headers, block, size))
                    rest = block[size:]  # Hadoop's line reader can miss a separator
                    held = [rest[len(BETWEEN) :]] if rest.startswith(between) else []
            yield pa.RecordBatch.from_pylist(out, schema)
        if held:
            yield pa.RecordBatch.from_pylist([row(*_parsed(between.join(held)))], schema)

    pieces = spark.read.option("lineSep", between.decode()).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(run, _RECORDS)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the archives in ``path``, put together from
    their segments: page_id, payload_bytes, payload_digest, record_type,
    refers_to, and ``complete``, which is false where a segment is missing, the
    total length or the digest differs, or the chunked framing is broken."""
    records = read_records(spark, path)
    whole = records.where("segment is null").select("record_type", "page_id", "refers_to", "stated", "complete", F.array("block").alias("blocks"))
    parts = records.where("segment is not null").groupBy("origin").agg(
        F.min_by(F.struct("record_type", "page_id", "refers_to", "stated"), "segment").alias("first"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total"), F.sum(F.octet_length("block")).alias("length"),
        F.max("segment").alias("last"), F.count(F.lit(1)).alias("segments"), F.min("complete").alias("complete"))
    joined = parts.select("first.*", (F.col("complete") & F.coalesce(F.col("total") == F.col("length"), F.lit(False))
                                      & (F.col("last") == F.col("segments"))).alias("complete"), F.col("parts.block").alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, complete = [], [], []
            for kind, blocks, stated, fine in zip(*(batch.column(c).to_pylist() for c in ("record_type", "blocks", "stated", "complete"))):
                head, _, body = b"".join(blocks).partition(BETWEEN)
                names = dict(x.lower().split(b": ", 1) for x in head.split(b"\r\n")[1:] if b": " in x)
                if names.get(b"transfer-encoding") == b"chunked":
                    body, framed = unchunked(body)
                    fine = fine and framed
                digest = stated if kind == "revisit" else digest_of(body)
                sizes.append(int(names.get(b"content-length", len(body))) if kind == "revisit" else len(body))
                digests.append(digest)
                complete.append(fine and stated in (None, digest))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), batch.column("record_type"),
                 batch.column("refers_to"), pa.array(complete, pa.bool_())],
                names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"])

    return whole.unionByName(joined).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, complete boolean")
