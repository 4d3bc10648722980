"""WARC round trips and personal data. Pages, addresses and numbers are made up for the tests."""

import base64
import hashlib
import random
import re

from candela.llm import disclosure, warc
from candela.plans.workspace import Workspace

SEPARATOR = "\r\n\r\nWARC/1.1\r\n"


def test_pages_come_back_from_their_segments(spark):
    pages = [(1, "u", "a" * 20), (2, None, f"x{SEPARATOR}WARC-Type: response\r\n\r\ny"), (3, "u\r\nX: y", None), (4, "", ""),
             (5, "é", "é" * 30_000), (6, "u", "a" * 20), (7, "u", SEPARATOR * 3000), (8, "u", "a" * 20)]
    path = Workspace(spark, "warc-test").path("warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=1000, chunk_bytes=300)
    found = {r["page_id"]: r for r in warc.read_pages(spark, path).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), found[page_id]
        first = min(i for i, _, h in pages if (h or "") == (html or ""))
        assert (r["payload_bytes"], r["payload_digest"], r["complete"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), True)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == page_id else ("revisit", first))


def test_missing_segment_and_broken_framing_show(spark):
    path = Workspace(spark, "warc-broken").path("warc")
    head = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:page:{}:0.1>\r\n{}Content-Length: {}\r\n\r\n{}"
    http = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    records = [head.format("response", 1, "WARC-Segment-Number: 1\r\n", len(http), http),
               head.format("response", 2, "", len(http) + 6, http + "9\r\nabc")]
    spark.createDataFrame([(r,) for r in records], "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    assert sorted((r["page_id"], r["complete"]) for r in warc.read_pages(spark, path).collect()) == [(1, False), (2, False)]


def plain_spans(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        checked = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return [True, kind == 1 and all(int(p) < 256 for p in value.split(".")), 14 <= len(digits) <= 19 and checked % 10 == 0, 10 <= len(digits) <= 15][kind]

    return sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m.group()))


def test_spans_equal_plain_patterns():
    pick = random.Random(1)
    parts = ["a", "@", ".", "-", "1", "25", "0", "+", "4111111111111111", " ", "(", "_", "é", "1.2.3.4", "x@y.z", "+12345678901"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 14)))
        assert [s[:3] for s in disclosure.find_spans(text)] == plain_spans(text)
    assert disclosure.find_spans("1" * 300_000 + "@" * 300_000) == []


def test_terms_that_give_a_person_away_are_found_and_removed(spark):
    telling = [(i, f"note {i} from beekeeper kim@hive.example number w{i}", 1) for i in range(8)]
    rows = telling + [(100 + i, f"note {i} number w{i}", 1) for i in range(40)] + [(None, None, 1), (200, "", 1), (1, telling[1][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    for r in disclosure.find_personal_data(docs).collect():
        text = dict((i, t) for i, t, _ in rows).get(r["doc_id"]) or ""
        found = {text[s["start"] : s["end"]] for s in r["spans"]}
        assert found == ({"from", "beekeeper", "kim@hive.example"} if "kim" in text else set())
    clean = disclosure.sanitise(docs)
    texts = [r["text"] for r in clean.where("doc_id < 8").collect()]
    assert clean.columns == docs.columns and clean.count() == len(rows) and len(texts) == 9
    assert all("[EMAIL]" in t and "beekeeper" not in t and "number" in t for t in texts)
    assert disclosure.find_personal_data(docs.limit(0)).count() == 0


def test_terms_of_a_person_named_in_one_text_are_found(spark):
    common = [(i, f"note about the harbour and the weather {i % 50}", None) for i in range(3000)]
    named = [(5000, "note about the falconer ann@reed.example and bob@reed.example 7", None),
             (5001, "the lighthouse of zoe@reed.example", None), (5002, "a lighthouse and zoe@reed.example", None)]
    docs = spark.createDataFrame(common + named, "doc_id long, text string, spans int")
    texts = {i: t for i, t, _ in named}
    found = {r["doc_id"]: {texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] >= disclosure.BASE}
             for r in disclosure.find_personal_data(docs).where("doc_id >= 5000").collect()}
    assert found[5000] == {"falconer"}
    assert "lighthouse" in found[5001] & found[5002] and not {"the", "and"} & (found[5001] | found[5002])
