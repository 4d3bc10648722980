"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built from labelled text. A new text
is parsed against each automaton into the longest phrases that the language's
text contains; the better the language fits, the fewer phrases are needed.
The winner needs the fewest, normalised by the size of its labelled text.

The automata become transition tables, and texts are cut into short segments
that all step through the tables at the same time, so parsing costs a few
array operations for each character position, not Python work per character.
A segment's first phrase starts afresh, for every language alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.common import schema_with, text_slices

UNDETERMINED = "und"
SEGMENT = 512
#: Bytes as symbols: ASCII letters without case, other ASCII as one separator, bytes of other letters as they are.
_SYMBOL = np.arange(256, dtype=np.uint8)
_SYMBOL[:128] = 32
_SYMBOL[97:123] = np.arange(97, 123)
_SYMBOL[65:91] = np.arange(97, 123)


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols with runs of separators as one, and their offsets."""
    symbols = _SYMBOL[data]
    keep = symbols != 32
    keep[1:] |= keep[:-1]
    count = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], count[offsets]


def _automaton(text: list[int], letters: int) -> np.ndarray:
    """A suffix automaton of ``text`` as a table [state, letter] of next states, -1 where the phrase is unknown."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in following[at]:
            following[at][letter] = new
            at = link[at]
        if at >= 0:
            to = following[at][letter]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and following[at].get(letter) == to:
                    following[at][letter] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    table = np.full((len(following), letters), -1, np.int32)
    for state, moves in enumerate(following):
        table[state, list(moves)] = list(moves.values())
    return table


@dataclass
class LanguageModel:
    """All languages' transitions in one table. An entry is twice the index
    of the next state's row, plus 1 where a new phrase begins."""

    languages: list[str]
    letter: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    def costs(self, texts: pa.Array) -> np.ndarray:
        """For each text and language: bits for its phrases, a byte of text."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, end, data, offsets in text_slices(texts):
            symbols, offsets = _symbols(data, offsets)
            sizes = np.diff(offsets)
            pieces = -(-sizes // SEGMENT)
            if not pieces.sum():
                continue
            row = np.repeat(np.arange(end - first), pieces)
            place = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = offsets[row] + place * SEGMENT
            left = np.minimum(offsets[row + 1] - begin, SEGMENT)
            order = np.argsort(-left, kind="stable")  # segments that are still running stand in front
            row, begin, left = row[order], begin[order], left[order]
            codes = self.letter[symbols]
            running = np.searchsorted(-left, -np.arange(int(left[0])), "left")
            state = np.repeat(self.starts[:, None], len(row), 1)
            phrases = np.ones(state.shape, np.int32)
            for step in range(int(left[0])):
                n = running[step]
                moved = self.table.take(state[:, :n] + codes[begin[:n] + step])
                phrases[:, :n] += moved & 1
                state[:, :n] = moved >> 1
            for k in range(len(self.languages)):
                out[first:end, k] = np.bincount(row, phrases[k], end - first) * self.bits[k] / np.maximum(sizes, 1)
        return out


def build_model(texts: dict[str, list[str]]) -> LanguageModel:
    """A suffix automaton of all the texts given for each language."""
    parts = {}
    for language in sorted(texts):
        known = [t.encode() for t in texts[language] if t]
        if known:
            data = np.frombuffer(b" ".join(known), np.uint8)
            parts[language] = _symbols(data, np.array([0, len(data)]))[0]
    if not parts:
        return LanguageModel([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros(0, np.int32), np.zeros(0))
    used = np.unique(np.concatenate(list(parts.values())))
    letter = np.full(256, len(used), np.int32)  # the last column: letters that no language has
    letter[used] = np.arange(len(used))
    width, tables, starts, at = len(used) + 1, [], [], 0
    for symbols in parts.values():
        moves = _automaton(letter[symbols].tolist(), width)
        afresh = np.where(moves[0] < 0, 0, moves[0])
        entry = np.where(moves < 0, (at + afresh * width) * 2 + 1, (at + moves * width) * 2).astype(np.int32)
        tables.append(entry.ravel())
        starts.append(at)
        at += entry.size
    bits = np.array([np.log2(len(s) + 2) for s in parts.values()])
    return LanguageModel(list(parts), letter, np.concatenate(tables), np.array(starts, np.int32), bits)


def fit_languages(labelled: DataFrame, texts_per_language: int = 40, text_bytes: int = 20_000) -> LanguageModel:
    """Learns from at most ``texts_per_language`` rows (text, lang) of each
    language, chosen by a hash of the text. Texts are learned whole, and no further one is
    taken once they have ``text_bytes`` bytes; longer texts than that come last.
    The driver holds that sample only."""
    size = F.octet_length("text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_long", "_hash", "text"))
    before = F.coalesce(F.sum(size).over(Window.partitionBy("lang").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sample = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", (size > text_bytes).alias("_long"), F.xxhash64("text").alias("_hash")).withColumn("_rank", rank).where(
        F.col("_rank") <= texts_per_language).withColumn("_before", before).where(F.col("_before") < text_bytes).orderBy("lang", "_rank").toPandas()
    return build_model({k: g["text"].tolist() for k, g in sample.groupby("lang")})


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` for each whole text.

    The score is the runner-up's share of the phrase bits of the best two
    languages, from 0.5 (a tie, won by the first in alphabetical order) to 1.
    A text without letters (or null) is ``und`` with score 0; with one known
    language every other text gets it with score 1. Existing columns of these
    two names are replaced; every other column and every row stays.
    """
    kept = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = schema_with(kept, "lang_pred string, score double")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if model.languages and batch.num_rows:
                costs = model.costs(batch.column("text").fill_null(""))
                best = np.where(letters, costs.argmin(1), best)
                two = np.sort(costs, 1)[:, :2]
                score = np.where(letters, two[:, -1] / np.maximum(two.sum(1), 1e-12) if two.shape[1] > 1 else 1.0, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return kept.withColumn("_lettered", lettered).mapInArrow(run, schema)
