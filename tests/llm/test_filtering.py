"""Language, quality and exact copies, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from candela.llm import exact_dedup, language, quality

SCHEMA = "doc_id long, text string, lang string, score string"
WORDS = {"aa": ["taka", "mota", "kala", "tamo"], "bb": ["wirz", "zirf", "fliw", "rwil"]}


def prose(kind: str, seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[kind]) for _ in range(n))


def test_language_of_unseen_texts_and_odd_rows(spark):
    known = [(i, prose(k, i), k, None) for i in range(8) for k in WORDS]
    model = language.fit_languages(spark.createDataFrame(known, SCHEMA))
    rows = [(100 + i, prose(k, 50 + i, 5 + 400 * i), k, "x") for i in range(6) for k in WORDS]
    rows += [(1, None, None, None), (2, "", None, None), (3, "12 + 34 !", None, None), (None, prose("aa", 9), "aa", None), (100, rows[0][1], "aa", "x")]
    out = language.identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(out) == len(rows)
    assert all(r["lang_pred"] == (r["lang"] or "und") and 0 <= r["score"] <= 1 for r in out)


def test_without_known_languages_nothing_is_determined(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = language.fit_languages(none)
    rows = spark.createDataFrame([(1, "abc", None, None)], SCHEMA)
    assert [r["lang_pred"] for r in language.identify_languages(rows, model).collect()] == ["und"]
    assert language.identify_languages(none, model).count() == 0


def test_labelled_texts_reach_the_driver_in_parts(spark):
    docs = spark.createDataFrame([(i, prose("aa", i), None, None) for i in range(160)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id long, quality int")
    parts = quality.labelled_features(docs, labels, sample_rows=150).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 150 and max(r["count"] for r in parts) <= 20


def test_quality_of_held_out_texts(spark):
    text = lambda i: prose("aa", i) if i % 3 else prose("aa", i).upper().replace(" ", "!! ")
    docs = spark.createDataFrame([(i, text(i), None, "old") for i in range(300)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None), (6, 7)], "doc_id long, quality int")
    out = quality.score_quality(docs, quality.fit_quality(docs, labels)).where("doc_id >= 200").collect()
    assert sum(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in out) >= 95


def test_quality_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None, "old"), (2, "", None, None), (3, "a", None, None), (4, "a b " * 400_000, None, None)], SCHEMA)
    model = quality.train(quality.features(["good text", "BAD!!"]), [1, 0])
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(rows, model).collect()}
    assert scores[1] == scores[2] == 0.5 and all(0 <= s <= 1 for s in scores.values())
    assert quality.score_quality(rows, quality.train(quality.features(["one class"]), [1])).where("score = 0.5").count() == 4


@pytest.mark.parametrize("digest", [exact_dedup.sha256_of, lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)])
def test_copies_are_equal_texts_whatever_the_digest(spark, digest):
    texts = ["a", "A", "a ", "", None, "a", "b" * 100_000, "b" * 100_000, *map(str, range(40)), "a"]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], SCHEMA)
    for r in exact_dedup.find_copies(docs, digest).collect():
        group = [i for i, t in enumerate(texts) if (t or "") == (texts[r["doc_id"]] or "")]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))


def test_one_of_fully_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "x", "aa", None)] * 5 + [(None, "x", "aa", None), (2, "y", None, None)], SCHEMA)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(tuple(r)[:2] for r in left.collect()) == [(1, "x"), (2, "y")]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0
