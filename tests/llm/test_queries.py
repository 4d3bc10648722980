"""The jobs over whole tables, against plain Python versions of what each
promises. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from candela.llm import packing, queries

WORDS = "the river carries old stones down to a wide grey sea where boats wait for wind and rain".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


LONG = prose(1, 3000)
TEXTS = [
    None, "", " \n\t ", "short", LONG, LONG, LONG + " more", prose(2, 40), prose(2, 40) + " end", prose(2, 40).upper(),
    "mail a.b@example.org or +1 (555) 010-9999 now", "ip 10.0.0.1 and 10.0.0.999, card 4111 1111 1111 1111!", "é漢 x@y.zz x@y.zz",
    "4111-1111-1111-1112 is no card, 300.1.1.1 no address", "one<|endoftext|>two", "  <|endoftext|>", "a" + " " * 9000 + "b", "x" + "\n" * 5000 + " ",
    *[prose(i, i % 37) for i in range(10, 60)],
]
ROWS = [(7 * i - 20, text, ("aa", None, "bb")[i % 3], "s" * (i % 4), 5) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, lang string, source string, number int"
    spark.createDataFrame(ROWS, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(row[0], i % 2, 0) for i, row in enumerate(ROWS)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_folds_of_learned_columns(spark, folder):
    languages = {r["doc_id"]: r for r in queries.identify_document_languages(spark, folder).collect()}
    scores = {r["doc_id"]: r for r in queries.score_document_quality(spark, folder).collect()}
    assert len(languages) == len(scores) == len(ROWS)
    for doc_id, text, *_ in ROWS:
        assert languages[doc_id]["held_out"] == (fold(doc_id, 4) == 2) and scores[doc_id]["held_out"] == (fold(doc_id, 3) == 1)
        assert (languages[doc_id]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert scores[doc_id]["predicted"] == (scores[doc_id]["score"] >= 0.5)


def test_exact_copies(spark, folder):
    for r in queries.find_exact_copies(spark, folder).collect():
        text = next(row[1] for row in ROWS if row[0] == r["doc_id"]) or ""
        group = [row[0] for row in ROWS if (row[1] or "") == text]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted((m.start(), k, kind, m.end()) for k, (kind, (pattern, fits)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if fits(m))


def test_personal_data(spark, folder):
    found = {r["doc_id"]: r for r in queries.find_document_personal_data(spark, folder).collect()}
    assert len(found) == len(ROWS)
    for doc_id, text, *_ in ROWS:
        spans = base_spans(text or "")
        for kind in ("email", "ip", "card", "phone"):
            assert found[doc_id][f"n_{kind}"] == sum(s[2] == kind for s in spans)
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert found[doc_id]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[doc_id]["spans"].split(","))


def test_edited_texts_of_fingerprints(spark, folder):
    order = sorted(ROWS, key=lambda r: -r[0])
    found = {r["doc_id"]: r for r in queries.fingerprint_documents(spark, folder).collect()}
    for row, after in zip(order, order[1:] + order[:1]):
        text, following = row[1] or "", after[1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (found[row[0]]["n_chars"], found[row[0]]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packed_ids_and_places(spark, folder, tokenizer):
    pieces: dict[int, list] = {}
    places: dict[int, list] = {}
    for r in queries.pack_token_sequences(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, text, *_ in ROWS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        mine = sorted(pieces.pop(doc_id), key=lambda r: r["piece"])
        assert [r["piece"] for r in mine] == list(range(-(-len(ids) // 1024))) and all(r["length"] == 1024 for r in mine[1:])
        assert [r["start"] for r in mine] == [sum(x["length"] for x in mine[:k]) for k in range(len(mine))] and sum(r["length"] for r in mine) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in mine)
    assert not pieces
    for sequence in map(sorted, places.values()):
        assert all(offset == sum(n for _, n in sequence[:k]) for k, (offset, _) in enumerate(sequence)) and sum(n for _, n in sequence) <= 1024


def test_token_ids_of_special_and_very_long_texts(tokenizer):
    encode = packing.token_encoder(packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), packing.END_OF_TEXT)
    pick = random.Random(3)
    parts = ["<|endoftext|>", " ", "\n", "\x1c", "　", "a", "b's", "1", "é", "漢", "!", " " * 4096, "\n" * 5000, "<|endo"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(400)]
    for text in [*texts, " " * 1_000_000, "a" + " " * 1_000_000 + "b"]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_sources_are_mixed_whole(spark, folder):
    out = queries.mix_document_sources(spark, folder).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(r[0] for r in ROWS) and len({(r["block"], r["place"]) for r in out}) == len(ROWS)
