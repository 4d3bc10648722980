"""Sanitisation of personal data, also of words that give it away.

E-mail addresses, IP addresses, card and telephone numbers are found by pattern.
Removing them isn't enough where other words of the text point to the same
person, so the corpus is asked: how much does a term tell about a protected
value? That is the probability of the value where the term occurs, from the numbers
of documents that hold either and both, beyond what chance gives. A term that takes at
least a given share of the doubt away is generalised, or removed if it always
comes with the value. Every value is assessed, also one that a single text holds;
few observations count for less, as the numbers are smoothed towards chance. The
measure is the same in a corpus of any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import HashFilter, keep_possible, text_slices, word_spans
from candela.plans.workspace import Workspace

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "term", "secret_term")
BASE = 4
LOCAL_PART = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(48, 58)])) + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS = "array<struct<start: long, kind: int, end: long, value: string>>"
_SPAN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string())]))
#: Terms are runs of letters and digits; bytes above ASCII count as letters.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of each address and number, sorted; positions
    in characters. Each kind is matched from left to right, and a match that
    fails its check (a part above 255, a wrong check digit or length) is
    dropped whole. The work grows with the text's length only."""
    found, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        after = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, after, text[start:after]))
        at = text.find("@", after)
    for chain in DOTTED.finditer(text):
        parts, start = chain.group().split("."), chain.start()
        for k in range(0, len(parts) - 3, 4):
            value = ".".join(parts[k : k + 4])
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in parts[k : k + 4]):
                found.append((start, 1, start + len(value), value))
            start += len(value) + 1
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end(), digits))
    if "+" in text:
        for match in PHONE.finditer(text):
            digits = re.sub("[^0-9]", "", match.group())
            if 10 <= len(digits) <= 15:
                found.append((match.start(), 3, match.end(), digits))
    return sorted(found)


def _base_spans(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end", "value"), x)) for x in find_spans(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(spans, _SPAN_LIST)],
                                             names=["doc_id", "text_hash", "spans"])

    return texts.mapInArrow(run, f"doc_id long, text_hash long, spans {_SPANS}")


def _distinct_terms(column: pa.Array, wanted: HashFilter | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, term) for every distinct term, or wanted one, of each text; terms by hash, in the order of the rows."""
    for first, end, data, offsets in text_slices(column):
        terms, _, _, word = word_spans(data, offsets, _BETWEEN)
        row = np.repeat(np.arange(first, end), np.diff(word))
        if wanted is not None:
            keep = wanted.may_have(terms)
            row, terms = row[keep], terms[keep]
        order = np.lexsort((terms, row))
        row, terms = row[order], terms[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (terms[1:] != terms[:-1])
        yield row[new], terms[new]


def _terms(texts: DataFrame) -> DataFrame:
    """The distinct terms of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [*_distinct_terms(batch.column("text"))]
            row, terms = (np.concatenate([np.zeros(0, t), *part]) for t, part in zip((np.int64, np.uint64), zip(*found) if found else ((), ())))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32()), pa.array(terms.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), lists], names=["doc_id", "text_hash", "terms"])

    return texts.mapInArrow(run, "doc_id long, text_hash long, terms array<long>")


def _documents_with(texts: DataFrame, wanted: HashFilter) -> DataFrame:
    """(term, n): in how many of ``texts`` each wanted term occurs, summed for each stretch of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms for _, terms in _distinct_terms(batch.column("text"), wanted)]
            terms, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])

    return texts.select("text").mapInArrow(run, "term long, n long")


def _places(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, terms): where each text has the terms in its ``telling``
    (term, kind), as spans in characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, end, data, offsets in text_slices(batch.column("text")):
                terms, starts, ends, word = word_spans(data, offsets, _BETWEEN)
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                for row in range(end - first):
                    kinds = {t["term"]: t["kind"] for t in batch.column("telling")[first + row].as_py()}
                    here = slice(word[row], word[row + 1])
                    at = np.flatnonzero(np.isin(terms[here].view(np.int64), np.array([*kinds], np.int64))) + word[row]
                    begin = characters[offsets[row]]
                    out.append([{"start": characters[starts[k]] - begin, "kind": kinds[int(terms[k].view(np.int64))],
                                 "end": characters[ends[k] + 1] - begin, "value": None} for k in at])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(out, _SPAN_LIST)], names=["doc_id", "text_hash", "terms"])

    return texts.mapInArrow(run, f"doc_id long, text_hash long, terms {_SPANS}")


def find_personal_data(documents: DataFrame, share: float = 0.45, prior: float = 1.0) -> DataFrame:
    """(doc_id, text_hash, spans) of every document; spans hold start, kind (a
    position in ``KINDS``), end and value, sorted by start and kind.

    A term is listed in documents with a protected value if it takes away at least
    ``share`` of the doubt about it (``secret_term``: it never comes without
    the value). With the default, a term of a single text still counts; from 0.5
    on, it takes two texts or more. How often the value comes with the term is smoothed by ``prior``
    more texts that hold the term and have the value as often as any text, so a
    term seen once tells less than one seen often. Terms inside a listed address or
    number aren't listed again. A null text counts as empty; repeated rows
    each get their spans.
    """
    work = Workspace(documents.sparkSession, "personal-data")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    base = work.land(_base_spans(texts), "base")
    held_values = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], s["value"])))
    values = base.select("doc_id", "text_hash", F.explode(held_values).alias("value")).groupBy("doc_id", "text_hash", "value").agg(F.count(F.lit(1)).alias("rows"))
    # values of the same documents have the same telling terms, so they are assessed as one
    known = values.groupBy("value").agg(F.sum("rows").alias("with_value"), F.bit_xor(F.xxhash64("doc_id", "text_hash")).alias("among"))
    protected = work.land(values.join(known, "value").select("doc_id", "text_hash", "rows", "with_value", F.col("among").alias("value")).distinct(), "protected")
    total = base.count()

    held = keep_possible(texts.withColumn("_hash", F.xxhash64("doc_id", "text_hash")), "_hash",
                         protected.select(F.xxhash64("doc_id", "text_hash").alias("_hash")), "_hash").drop("_hash")
    terms = work.land(_terms(held), "terms")
    often = _documents_with(texts, HashFilter(terms.select(F.explode("terms").alias("term")), "term"))
    often = work.land(often.groupBy("term").agg(F.sum("n").alias("with_term")), "often")
    # a term more common than the value by far can't tell it, so such pairs needn't be counted
    pairs = terms.join(protected.drop("rows"), ["doc_id", "text_hash"]).select("doc_id", "text_hash", "value", "with_value", F.explode("terms").alias("term"))
    both = pairs.join(often, "term").where(F.col("with_value") >= share * F.col("with_term")).groupBy("value", "term").agg(
        F.count(F.lit(1)).alias("with_both"), F.first("with_value").alias("with_value"), F.first("with_term").alias("with_term"), F.count_distinct("text_hash").alias("texts"))
    chance = F.col("with_value") / F.lit(float(total))
    added = F.lit(prior) * F.col("with_both") / F.col("texts")  # copies of a text are no further evidence
    telling = both.where((chance < 1) & (F.col("with_both") - chance * F.col("with_term") >= share * (1 - chance) * (F.col("with_term") + added))).select(
        "value", "term", F.when(F.col("with_both") >= F.col("with_term"), 5).otherwise(4).alias("kind"))
    told = pairs.join(work.land(telling, "telling"), ["value", "term"]).groupBy("doc_id", "text_hash", "term").agg(F.max("kind").alias("kind"))
    told = work.land(told.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("term", "kind")).alias("telling")), "told")
    work.drop("terms", "often")
    # only now are these terms' places looked up
    places = _places(held.join(told, ["doc_id", "text_hash"])).dropDuplicates(["doc_id", "text_hash"])
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    found = base.join(places.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "terms"), same, "left")
    apart = F.expr("filter(terms, t -> not exists(spans, s -> t.start < s.end and s.start < t.end))")
    return found.select("doc_id", "text_hash", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(
        F.array_sort(F.concat("spans", apart))).alias("spans"))


def sanitise(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with its personal data replaced: addresses, numbers and
    generalised terms by their kind in brackets, terms that always come with a
    protected value by nothing. All columns and rows stay."""
    found = find_personal_data(documents, **options).dropDuplicates(["doc_id", "text_hash"]).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_spans"))
    rows = documents.withColumn("_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_hash")), "left")
    names = F.array(*[F.lit("" if k == "secret_term" else f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(1).cast("long").alias("at"), F.lit("").alias("text"))
    # spans of different kinds may overlap: what an earlier one covers isn't repeated
    clean = F.aggregate("_spans", start, lambda done, s: F.when(s["start"] + 1 < done["at"], done).otherwise(F.struct(
        (s["end"] + 1).alias("at"), F.concat(done["text"], F.substring("text", done["at"].cast("int"), (s["start"] + 1 - done["at"]).cast("int")),
                                             F.element_at(names, s["kind"] + 1)).alias("text"))))
    return joined.withColumn("_clean", clean).withColumn("text", F.concat("_clean.text", F.expr("substring(text, cast(_clean.at as int))"))).select(*documents.columns)
