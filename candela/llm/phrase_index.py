"""Finding the passages of test sets in a corpus, through a positional inverted index.

``build_index`` stores where every word of the corpus stands. The index is
divided by documents: a segment holds the postings of some of them, about
``SEGMENT_WORDS`` words, so segments are built and searched without a shuffle
and a frequent word's postings never meet in one task.

``find_passages`` looks for every window of ten consecutive words of the test
items. In a segment it starts from the postings of the window's rarest word
there, moved back by the word's place in the window, and keeps the starts that
the next rarest words confirm. Most windows end at once, as the segment lacks one
of their words. The test items are sent to the segments in blocks of
bounded size, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import mix64, text_slices, word_spans
from candela.plans.workspace import Workspace, setting

WINDOW = 10
SEGMENT_WORDS = 1 << 20
#: Test words that are sent to the segments at once, and words of an item that stay together.
BLOCK_WORDS, PIECE_WORDS = 1 << 18, 1 << 12
#: Parquet looks at the size of a row group only after 100 rows, which would be 100 segments in memory.
_ROW_GROUPS = {"parquet.page.size.row.check.min": 1, "parquet.block.size": 16 << 20}
#: Places left free between documents, so that no window reaches into the next one.
_GAP = 64
#: Starts that are checked at once.
_STARTS = 1 << 17

#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_ORDER = np.random.default_rng(11).integers(0, 1 << 63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)

_SEGMENT = "segment long, doc_ids array<long>, n_words array<int>, terms array<long>, stops array<int>, places array<int>"
_FOUND = "segment long, row int, items array<string>, near_items array<string>, starts array<int>, stops array<int>"


def _lists(rows: list[np.ndarray], kind) -> pa.ListArray:
    lengths = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([*rows, np.zeros(0, kind)]).astype(kind)))


def build_index(documents: DataFrame) -> DataFrame:
    """The index of ``documents`` (doc_id, text), stored in the checkpoint folder.

    One row for each segment: the documents with their numbers of words, the
    distinct words (as 64-bit hashes, A-Z in lower case), and where each stands. A
    null text has no words. A document is never divided.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, counts, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            n = np.concatenate(counts)
            words = np.concatenate(held)
            places = np.arange(len(words)) + np.repeat(np.arange(len(n)) * _GAP, n)
            order = np.argsort(words, kind="stable")
            words = words[order]
            stops = np.flatnonzero(np.append(words[1:] != words[:-1], [True] * (len(words) > 0))) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), pa.concat_arrays(ids)), _lists([n], np.int32),
                 _lists([words[stops - 1]], np.int64), _lists([stops], np.int32), _lists([places[order]], np.int32)],
                names=["segment", "doc_ids", "n_words", "terms", "stops", "places"])

        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column("text")):
                words, _, _, first = word_spans(data, offsets, _BETWEEN)
                ids.append(batch.column("doc_id").slice(start, end - start).cast(pa.int64()))
                counts.append(np.diff(first))
                held.append(words.view(np.int64))
                size += len(words) + _GAP * (end - start)
                if size >= SEGMENT_WORDS:
                    yield segment()
                    number, ids, counts, held, size = number + 1, [], [], [], 0
        if ids:
            yield segment()

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return Workspace(documents.sparkSession, "phrase-index").land(texts.mapInArrow(run, _SEGMENT), "segments", **_ROW_GROUPS)


def _pieces(items: DataFrame) -> DataFrame:
    """(item, words) of all ``items`` (item_id, text): up to PIECE_WORDS windows
    of an item in a row. An item with fewer words than a window is one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows = [], []
            ids = batch.column("item").to_pylist()
            for start, end, data, offsets in text_slices(batch.column("text")):
                words, _, _, first = word_spans(data, offsets, _BETWEEN)
                for row in range(end - start):
                    own = words[first[row] : first[row + 1]].view(np.int64)
                    for at in range(0, max(len(own) - WINDOW + 1, min(len(own), 1)), PIECE_WORDS):
                        names.append(ids[start + row])
                        rows.append(own[at : at + PIECE_WORDS + WINDOW - 1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), _lists(rows, np.int64)], names=["item", "words"])

    texts = items.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "item string, words array<long>").distinct()


class _Windows:
    """The distinct windows of a block of test items, and the items that hold each."""

    def __init__(self, pieces: pa.Table):
        rows = [np.asarray(r, np.int64) for r in pieces["words"].to_pylist()]
        self.terms, where = np.unique(np.concatenate(rows), return_inverse=True)
        windows, items = [], []
        first = 0
        for item, row in enumerate(rows):
            own = where[first : first + len(row)]
            first += len(row)
            # a short item's only window is filled up with -1
            cut = np.lib.stride_tricks.sliding_window_view(own, WINDOW) if len(own) >= WINDOW else np.pad(own, (0, WINDOW - len(own)), constant_values=-1)[None]
            windows.append(cut)
            items.append(np.full(len(cut), item))
        windows, items = np.concatenate(windows).astype(np.int32), np.concatenate(items)
        key = mix64((windows.astype(np.uint64) + np.uint64(2)) * _ORDER).sum(1, dtype=np.uint64)
        _, chosen, of = np.unique(key, return_index=True, return_inverse=True)
        order = np.argsort(of, kind="stable")
        self.windows = windows[chosen]
        self.length = (self.windows >= 0).sum(1)
        self.names = np.array(pieces["item"].to_pylist(), object)
        self.items, self.item_stops = items[order], np.cumsum(np.bincount(of, minlength=len(chosen)))

    def items_of(self, rows: np.ndarray, windows: np.ndarray, n: int) -> list[list[str]]:
        """For each of ``n`` rows, the names of the items that its ``windows`` belong to."""
        begin = np.where(windows > 0, self.item_stops[windows - 1], 0)
        size = self.item_stops[windows] - begin
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        found = [set() for _ in range(n)]
        for row, item in np.unique(np.stack([np.repeat(rows, size), self.items[at]], 1), axis=0):
            if self.names[item] is not None:
                found[row].add(self.names[item])
        return [sorted(names) for names in found]


def _starts(windows: _Windows, terms: np.ndarray, stops: np.ndarray, places: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(window, start, place of its rarest word, exact) of the windows that occur
    in a segment: all words stand within ``slack`` words of their place."""
    if not len(terms):
        return
    begin = np.append(0, stops[:-1])
    postings = np.repeat(np.arange(len(terms)), stops - begin) << 32 | places
    at = np.searchsorted(terms, windows.terms).clip(max=len(terms) - 1)
    known = terms[at] == windows.terms
    often = np.append(np.where(known, stops[at] - begin[at], 0), np.iinfo(np.int64).max)  # the last one fills up short windows
    alive = np.flatnonzero((often[windows.windows] > 0).all(1))
    order = np.argsort(often[windows.windows[alive]], axis=1, kind="stable")
    chosen = np.take_along_axis(windows.windows[alive], order, 1)
    rarest = often[chosen[:, 0]]

    def near(key: np.ndarray, reach: int) -> np.ndarray:
        found = np.searchsorted(postings, key - reach).clip(max=len(postings) - 1)
        return (postings[found] >= key - reach) & (postings[found] <= key + reach)

    shifts = np.arange(-slack, slack + 1)
    todo, total = 0, np.cumsum(rarest)
    while todo < len(alive):
        end = max(int(np.searchsorted(total, (total[todo - 1] if todo else 0) + _STARTS, "right")), todo + 1)
        count = rarest[todo:end]
        row = np.repeat(np.arange(todo, end), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        anchor = places[begin[at[chosen[row, 0]]] + within].astype(np.int64)
        row, anchor, shift = np.repeat(row, len(shifts)), np.repeat(anchor, len(shifts)), np.tile(shifts, len(row))
        start, exact = anchor - order[row, 0] + shift, shift == 0
        for k in range(1, WINDOW):
            word = chosen[row, k]
            key = (at[word] << 32) + start + order[row, k]
            kept = (word < 0) | near(key, slack)
            row, anchor, start, exact, key, word = (x[kept] for x in (row, anchor, start, exact, key, word))
            exact &= (word < 0) | near(key, 0)
        yield alive[row], start, anchor, exact
        todo = end


def _search(index: DataFrame, windows: _Windows, slack: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words, terms, stops, places = (batch.column(c)[i].values.to_numpy() for c in ("n_words", "terms", "stops", "places"))
                parts = list(_starts(windows, terms, stops, places, slack))
                if not sum(len(p[0]) for p in parts):
                    continue
                window, start, anchor, exact = (np.concatenate(x) for x in zip(*parts))
                first = np.cumsum(words) - words + np.arange(len(words)) * _GAP
                rows, row = np.unique(np.searchsorted(first, anchor, "right") - 1, return_inverse=True)
                near_items = windows.items_of(row, window, len(rows))
                row, window, start = row[exact], window[exact], start[exact]
                spans = np.unique(np.stack([row, start, start + windows.length[window]], 1), axis=0)
                # spans that touch become one
                reach = np.maximum.accumulate(spans[:, 2]) if len(spans) else spans[:, 2]
                opens, closes = np.ones(len(spans), bool), np.ones(len(spans), bool)
                opens[1:] = closes[:-1] = (spans[1:, 1] > reach[:-1]) | (spans[1:, 0] != spans[:-1, 0])
                size = np.bincount(spans[opens, 0], minlength=len(rows))
                cut = np.cumsum(size)[:-1]
                shift = first[rows[spans[opens, 0]]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("segment")[i].as_py()] * len(rows)), pa.array(rows, pa.int32()),
                     pa.array(windows.items_of(row, window, len(rows)), pa.list_(pa.string())), pa.array(near_items, pa.list_(pa.string())),
                     _lists(np.split(spans[opens, 1] - shift, cut), np.int32), _lists(np.split(reach[closes] - shift, cut), np.int32)],
                    names=["segment", "row", "items", "near_items", "starts", "stops"])

    return index.select("segment", "n_words", "terms", "stops", "places").mapInArrow(run, _FOUND)


def find_passages(index: DataFrame, items: DataFrame, slack: int = 2) -> DataFrame:
    """What every indexed document shares with the test ``items`` (item_id, text).

    One row for each document: doc_id, n_words, n_hit (words inside an
    occurrence of ten consecutive words of an item), passages (where they are:
    first word, and the word after the last), items (their item_ids, as strings), and near_items: those with ten
    words that all stand within ``slack`` words of their place. An item of fewer than ten words has to occur
    whole; one without words (or null) never does. An item without an id marks passages and isn't listed.
    """
    if not 0 <= slack <= (_GAP - WINDOW) // 4:
        raise ValueError("slack is out of range")
    work = Workspace(index.sparkSession, "passages")
    pieces = work.land(_pieces(items), "pieces")
    blocks = -(-(pieces.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS)
    found = index.sparkSession.createDataFrame([], _FOUND)
    for block in range(blocks):
        rows = pieces.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            found = found.union(_search(index, _Windows(rows), slack))
    with setting(work.spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):  # a task holds one segment at a time
        found = work.land(found, "found")
    found = found.groupBy("segment", "row").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")],
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "stops")))).alias("passages"))
    hit = F.expr("""aggregate(passages, named_struct('reach', 0, 'n', 0L), (s, p) -> named_struct(
        'reach', greatest(s.reach, p.stops), 'n', s.n + greatest(p.stops - greatest(s.reach, p.starts), 0)), s -> s.n)""")
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "of"))
    none = F.array().cast("array<string>")
    return every.join(found.withColumn("n_hit", hit), ["segment", "row"], "left").select(
        F.col("of.doc_ids").alias("doc_id"), F.col("of.n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        "passages", F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
