"""Near copies and fingerprints against brute force, on made-up texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from candela.llm import fingerprints, similarity_join

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def classes(rows):
    sets, root = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}
    for a, x in sets:
        for b, y in sets:
            if a < b and x & y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(s), root[i]) for i, s in sets}


def corpus():
    pick = random.Random(3)
    fresh = lambda n: [f"w{pick.randrange(10_000)}" for _ in range(n)]
    passage, rows = fresh(40), []
    for size, copies in ((12, 5), (60, 30), (200, 12), (45, 100)):
        base = fresh(size)
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randrange(1 + size // 25)):
                text[pick.randrange(size)] = fresh(1)[0]
            rows.append(" ".join(text))
    rows += [" ".join(fresh(50) + passage + fresh(50)) for _ in range(90)]
    rows += ["", None, "one", "One", "two words", " \n", "a b c d e", "A b c d e", "é b", "É b"]
    pick.shuffle(rows)
    return list(enumerate(rows))


def test_classes_are_exact_whatever_the_limits(spark):
    rows = corpus()
    docs, expected = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA), classes(rows)
    for options in ({}, {"small": 2, "block": 8, "frequent": 10}):
        found = similarity_join.find_similar(docs, **options).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected and len(found) == len(rows)
    assert similarity_join.drop_similar(docs).count() == len({c for _, c in expected.values()})


def test_pairs_that_share_too_few_regions_are_left_out(spark):
    # sets of 70 shingles that are linked have 60 in common, so they share 8 of their 18 regions
    def pairs(shared, elsewhere=0, weight=1, size=70):
        rows = [(region, weight, node, node, size, size, 18, elsewhere) for region in range(shared) for node in (1, 2)]
        members = spark.createDataFrame(rows, "region long, weight int, node long, label long, low int, high int, total long, elsewhere long")
        return [tuple(r) for r in similarity_join._pairs_within(members, 75).collect()]

    assert pairs(7) == [] and pairs(8) == [(2, 1)]
    assert pairs(2, elsewhere=5) == [] and pairs(2, elsewhere=6) == [(2, 1)]
    assert pairs(2, weight=3) == [] and pairs(2, weight=4) == [(2, 1)]


def test_a_region_that_many_share_makes_few_pairs(spark):
    # 40 made-up sets share 10 regions, and each has 20 smaller ones with one other set; linked ones share 23
    rows = [(r, n) for r in range(10) for n in range(40)] + [(100 + 20 * (n // 2) + k, n) for n in range(40) for k in range(20)]
    members = spark.createDataFrame([(r, 1, n, n, 200, 200, 0) for r, n in rows], "region long, weight int, node long, label long, low int, high int, elsewhere long")
    neighbours = [(n + 1, n) for n in range(0, 40, 2)]
    assert sorted(tuple(r) for r in similarity_join._pairs_within(members, 75).collect()) == neighbours
    assert similarity_join._shared_regions(members, 75).count() == 8 * len(neighbours)
    assert similarity_join._shared_regions(members, 75, one_pivot=True).select("node", "pivot").distinct().count() == len(neighbours)


def test_rows_without_or_with_equal_ids(spark):
    text = "one two three four five six"
    rows = [(None, text, None), (4, text, None), (4, text, None), (4, "other", None), (9, "other", None), (7, text, None)]
    found = similarity_join.find_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found if r["doc_id"]) == [(4, 4)] * 3 + [(7, 4), (9, 4)]
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert similarity_join.find_similar(spark.createDataFrame([], SCHEMA)).count() == 0


def test_anchors_depend_on_their_own_words_only(spark):
    pick = random.Random(1)
    words = [f"v{pick.randrange(500)}" for _ in range(300)]
    texts = {1: words, 2: words[:150] + ["new"] + words[150:], 3: ["x"] * 9 + words[100:200]}
    got = {r[0]: r[1] for r in spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "k int, t string").select("k", fingerprints.anchors(F.col("t"))).collect()}
    assert len(set(got[1]) - set(got[2])) <= 7  # runs that the new word cuts
    assert len(set(got[3]) & set(got[1])) >= len(set(got[3])) - 10 and len(got[1]) > 30


def test_short_and_repeating_texts_stay_alike_after_an_edit(spark):
    pick = random.Random(2)
    texts = [[f"v{pick.randrange(500)}" for _ in range(n)] for n in range(6, 20) for _ in range(5)]
    texts += [[f"p{k}" for k in range(n)] * 12 for n in range(1, 7)]
    rows = [(" ".join(t), " ".join(t[: -(len(t) // 3)] + ["new"] * (len(t) // 3))) for t in texts]
    alike = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(fingerprints.anchors(F.col("a")), fingerprints.anchors(F.col("b"))))
    assert all(r[0] > 0 for r in alike.collect())


def test_an_insertion_moves_no_word_end_elsewhere(spark):
    pick = random.Random(4)
    han = "".join(chr(0x4E00 + pick.randrange(2000)) for _ in range(600))
    latin = "".join(pick.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(2000))
    rows = [(t, t[:50] + extra + t[50:]) for t in (han, latin) for extra in ("x", "a b c d e f g h i j " * 4)]
    got = spark.createDataFrame(rows, "a string, b string").select(fingerprints.anchors(F.col("a")), fingerprints.anchors(F.col("b"))).collect()
    assert all(len(a) > 100 and len(set(a) - set(b)) <= 12 for a, b in got)


def test_every_document_is_followed_by_the_next(spark):
    rows = [(i * 3, f"text {i} " * (i % 7), None) for i in range(50)] + [(None, "no id", None), (9, None, None), (9, "b" * 3000, None)]
    marker = lambda text, following: F.concat(text, F.lit(">"), following)
    docs = spark.createDataFrame(rows, SCHEMA)
    for ranges in (1, 4, 200):
        out = fingerprints.compare_with_next(docs, marker, ranges).collect()
        assert len(out) == len(rows) and all(0 <= r["near_next"] <= 1 for r in out)
        clear = [r for r in out if r["doc_id"] not in (None, 0, 9, 12)]
        import hashlib
        after = dict((a, b) for a, b, _ in rows)
        following = lambda i: after[147] if i == 0 else after[i - 3]
        assert all(r["edited_sha256"] == hashlib.sha256(f"{after[r['doc_id']]}>{following(r['doc_id'])}".encode()).hexdigest() for r in clear)
    assert fingerprints.compare_with_next(docs.limit(0), marker).count() == 0


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles():
    random = np.random.default_rng(4)
    for n in (0, 1, 30, 1000, 9000):
        common = random.integers(0, 1 << 63, n, np.uint64)
        for more in (0, 1, n // 5, 2 * n):
            a, b = (np.unique(np.concatenate([common, random.integers(0, 1 << 63, k, np.uint64)])) for k in (more, n // 7))
            bits = np.unpackbits((similarity_join._sketch(a) ^ similarity_join._sketch(b)).view(np.uint8)).sum()
            assert bits <= len(np.setxor1d(a, b))
