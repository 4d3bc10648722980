"""Benchmark passages against a plain search of every window in every text."""

import re

import pyarrow.parquet as pq
import pytest

from candela.llm import phrase_index
from candela.llm.phrase_index import build_index, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, items):
    out = []
    for doc_id, text in documents:
        own, hit, found = words(text), set(), set()
        for item, question in items:
            asked = words(question)
            for window in {tuple(asked[i : i + 10]) for i in range(max(len(asked) - 9, 1))} - {()}:
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(item)} - {"None"}
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


LONG = " ".join(f"w{i * i % 97}" for i in range(300))
ITEMS = [(1, LONG[200:420]), (10, "Three short words"), (2, LONG[200:420].upper()), (3, None), (4, "  ...  "), (None, "nobody asked for this"),
         (5, "the " * 12), (6, "Größe 東京 ist, wie man\tsagt, nicht alles; aber viel mehr als nichts"), (7, LONG)]
DOCUMENTS = [(1, LONG), (2, "a " * 50 + LONG[150:300] + " b"), (3, None), (4, ""), (5, "x three-short\nWORDS y three short words"), (6, "the " * 500),
             (7, "größe 東京 ist wie man sagt nicht alles aber viel mehr als nichts"), (7, "größe 東京 ist wie man sagt nicht ALLES, aber viel"), (8, "nobody asked for this"),
             (9, "three short"), (10, "words"), (11, LONG[200:260] + " new " + LONG[260:330])]


@pytest.mark.parametrize("segment,block,piece", [(1 << 20, 1 << 18, 1 << 12), (64, 40, 7)])
def test_equals_a_plain_search(spark, monkeypatch, segment, block, piece):
    for name, value in (("SEGMENT_WORDS", segment), ("BLOCK_WORDS", block), ("PIECE_WORDS", piece)):
        monkeypatch.setattr(phrase_index, name, value)
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    found = find_passages(build_index(documents), spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found], key=str) == plain(DOCUMENTS, ITEMS)
    assert sum(p.stops - p.starts for r in found if r.doc_id == 5 for p in r.passages) == 6


def test_near_passages_allow_a_word_more_or_less(spark):
    asked = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(1, asked), (2, asked.replace("four", "four and")), (3, asked.replace("four", "four and so on")), (4, asked.replace("six", "6"))], "doc_id long, text string")
    found = find_passages(build_index(documents), spark.createDataFrame([(1, asked)], "item_id long, text string"))
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: (["1"], ["1"]), 2: ([], ["1"]), 3: ([], ["1"]), 4: ([], [])}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(build_index(none), items).collect() == []
    one = find_passages(build_index(spark.createDataFrame([(1, "a b")], "doc_id long, text string")), items).first()
    assert (one.n_words, one.n_hit, one["items"]) == (2, 0, [])


def test_segments_are_stored_so_that_few_are_in_memory_at_once(spark):
    texts = spark.range(10, numPartitions=1).selectExpr("id AS doc_id", "repeat('some more words ', 400000) AS text")
    index = build_index(texts)
    groups = []
    for file in index.inputFiles():
        stored = pq.ParquetFile(file.replace("file://", "")).metadata
        groups += [stored.row_group(n) for n in range(stored.num_row_groups)]
    assert index.count() == 10 and max(group.total_byte_size for group in groups) < 32 << 20
