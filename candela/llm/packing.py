"""Best-fit packing of tokenised documents into training sequences.

Only a piece's length matters for packing, so the plan is made from the number
of pieces of each length: at most one counter for each possible length, however
large the corpus. Pieces longer than a third of a sequence are matched first,
greedily and at most two to a sequence; shorter ones then go, longest first,
where they leave the smallest gap. The plan places runs of equal pieces at
once, and Spark looks up each piece's place by its length and number.

The order of the documents is kept as far as packing allows: pieces of equal length
are placed in that order, and sequences follow each other by their earliest piece.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import number_rows
from candela.plans.workspace import Workspace

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the pattern can't match in one go.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{4096,}")
_encoders: dict[tuple, Callable[[str], list[int]]] = {}
#: The byte-level vocabulary's one special token.
END_OF_TEXT = {"<|endoftext|>": 50256}
#: Rows of a file that are numbered together.
STRETCH_BITS = 13


def read_ranks(path: str) -> bytes:
    """A file of byte-pair ranks (a base64 token and its rank in each line)."""
    with open(path, "rb") as file:
        return file.read()


def token_encoder(ranks: bytes, special: dict[str, int] | None = None) -> Callable[[str], list[int]]:
    """A function giving a text's token ids. The strings in ``special`` stand
    for one token each wherever a text holds them."""
    import tiktoken

    special = special or {}
    key = zlib.crc32(ranks), *sorted(special.items())
    if key in _encoders:  # one for each worker process
        return _encoders[key]
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    words, spaces = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=table, special_tokens={}).encode_ordinary for p in (PATTERN, r"\s+"))
    markers = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        for k, part in enumerate(markers.split(text)):
            if k % 2:
                ids.append(special[part])
                continue
            at = 0
            for run in LONG_SPACE.finditer(part):
                end = run.end() - (run.end() < len(part))  # the last space belongs to the word that follows
                ids += words(part[at : run.start()]) + spaces(part[run.start() : end])
                at = end
            ids += words(part[at:])
        return ids

    _encoders[key] = encode
    return encode


def _with_rows(documents: DataFrame, work: Workspace) -> DataFrame:
    """doc_id and text with the file and row where each document stands; rows
    that don't come straight from Parquet files are written first."""
    columns = ["doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return documents.select(*columns)
    except AnalysisException:
        return work.land(documents.select("doc_id", "text"), "documents").select(*columns)


def cut_documents(documents: DataFrame, ranks: bytes, end_id: int, capacity: int, special: dict[str, int] | None = None) -> DataFrame:
    """(file, row, doc_id, piece, start, length, ids_crc32): the token ids of each text
    plus ``end_id``, cut into pieces of ``capacity`` from the end, so that only the
    first piece may be shorter. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(ranks, special)
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for at, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    for column, value in zip(out, (at, piece, start, end - start, zlib.crc32(ids[start:end]))):
                        column.append(value)
            of = pa.array(out[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(of) for c in ("file", "row", "doc_id")],
                 *[pa.array(c, t) for c, t in zip(out[1:], (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]],
                names=["file", "row", "doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.mapInArrow(run, "file string, row long, doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: rows (length,
    first, end, sequence, offset) put the pieces numbered first to end - 1 into
    as many sequences from ``sequence`` on, each at ``offset``."""
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs (first sequence, how many)
    sequences = 0

    def put(length: int, sequence: int, n: int, offset: int) -> None:
        plan.append((length, used[length], used[length] + n, sequence, offset))
        used[length] += n
        left[length] -= n

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            fits = next((x for x in large if x <= capacity - length and left[x] - (x == length) > 0), 0)
            n = left[length] if not fits else left[length] // 2 if fits == length else min(left[length], left[fits])
            put(length, sequences, n, 0)
            if fits:
                put(fits, sequences, n, length)
            if length + fits < capacity:
                gaps.setdefault(capacity - length - fits, []).append((sequences, n))
            sequences += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=0)
            if not gap:
                gap, n = capacity, -(-left[length] // (capacity // length))
                gaps[gap] = [(sequences, n)]
                sequences += n
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
            each = min(gap // length, left[length])  # the tightest gap stays the tightest as it fills
            full = min(n, left[length] // each)
            for k in range(each):
                put(length, first, full, capacity - gap + k * length)
            if gap > each * length:
                gaps.setdefault(gap - each * length, []).append((first, full))
            if full < n:
                gaps.setdefault(gap, []).append((first + full, n - full))
    return plan


def pack_documents(documents: DataFrame, ranks: bytes, end_id: int = 2, capacity: int = 1024, special: dict[str, int] | None = None) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset. Sequences are filled without gaps
    from offset 0. Documents are taken in the order of their files' names and the rows
    in them. ``special`` gives the ids of strings that are one token each. Rows with equal or null ids are packed like any others; an
    empty text is a piece of one token."""
    work = Workspace(documents.sparkSession, "packing")
    pieces = work.land(cut_documents(_with_rows(documents, work), ranks, end_id, capacity, special), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = documents.sparkSession.createDataFrame(
        plan_packing(counts, capacity), "of long, first long, end long, sequence long, offset long")
    files = pieces.groupBy("file").count().agg(F.array_sort(F.collect_list("file")).alias("files")).select(F.posexplode("files").alias("_file", "file"))
    at = F.shiftleft(F.col("_file").cast("long"), 40) + F.col("row")
    ordered = pieces.join(F.broadcast(files), "file").withColumn("at", at).drop("file", "_file", "row")
    order, stretch = [F.col("at"), F.col("piece")], F.shiftright("at", STRETCH_BITS)
    numbered = number_rows(ordered, ["length"], order, "number", stretch=stretch)
    here = (F.col("length") == F.col("of")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
    placed = work.land(numbered.join(F.broadcast(plan), here).select(
        "at", "doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence"), "offset"), "placed")
    earliest = work.land(placed.groupBy("sequence").agg(F.min(F.struct("at", "piece")).alias("earliest")).select("sequence", "earliest.*"), "earliest")
    sequences = number_rows(earliest, [], order, "sequence_id", stretch=stretch).select("sequence", "sequence_id")
    return placed.join(sequences, "sequence").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
