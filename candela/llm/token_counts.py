"""Token counts by a unigram model, without tokenising every word of every text.

Distinct words form a trie. The best segmentation of a prefix doesn't depend on
what follows, so the forward score at a trie node is computed once for all words
below it; the number of tokens on the best path is kept where a word ends. Very long
words share little with others and are counted one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.common import schema_with, text_slices

#: Stands for the space before a word.
SPACE = "▁"
#: Longer words are counted one by one and not remembered.
LONGEST_WORD = 200
_STEP = 0x9E3779B97F4A7C15


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model with log-probabilities. Models made by
    merging hold ranks only; a piece then gets Zipf's law over its rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(sum(1 / k for k in range(1, len(pieces) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - norm for rank, i in enumerate(pieces, 1)}


class Trie:
    """Counts tokens of distinct words with one forward pass over their trie, level by level."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.lengths = pieces, sorted(set(map(len, pieces)), reverse=True)
        self.longest = max(self.lengths, default=0)
        self.unknown = min(pieces.values(), default=0.0) - 10
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(pieces.values()), float)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for character in piece:
            value = (value * _STEP + (ord(character) + 1) * _STEP) & (1 << 64) - 1
        return value

    def count(self, words: list[str]) -> list[int]:
        """The number of tokens on each word's best path. A character also
        counts as its UTF-8 bytes, which score below any piece; of equal scores
        the path with the longer last piece wins."""
        text = np.frombuffer("".join(SPACE + w for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.array([len(w) + 1 for w in words], np.int64)
        start = np.cumsum(size) - size
        out, alive, node = np.zeros(len(words), np.int64), np.arange(len(words)), np.zeros(len(words), np.int64)
        levels = [(np.zeros(1), np.zeros(1, np.int64))]  # scores and tokens of the last levels' nodes, the nearest first
        above, suffix = [], []  # for each piece length: the node where it starts, and the hash of its characters
        depth = 0
        while len(alive):
            keys, node = np.unique(node << 21 | text[start[alive] + depth], return_inverse=True)
            parent, character = keys >> 21, keys & (1 << 21) - 1
            step = (character + 1).astype(np.uint64) * np.uint64(_STEP)
            above = [parent, *(a[parent] for a in above[: self.longest - 1])]
            suffix = [step, *(s[parent] * np.uint64(_STEP) + step for s in suffix[: self.longest - 1])]
            octets = 1 + (character > 0x7F) + (character > 0x7FF) + (character > 0xFFFF)
            score, tokens = levels[0][0][parent] + self.unknown * octets, levels[0][1][parent] + octets
            for k in range(min(len(above), self.longest) - 1, -1, -1):
                at = np.flatnonzero(self.maybe[suffix[k] >> np.uint64(44)])
                place = np.searchsorted(self.hashes, suffix[k][at]).clip(max=len(self.hashes) - 1)
                real = self.hashes[place] == suffix[k][at]
                at, place = at[real], place[real]
                through = levels[k][0][above[k][at]] + self.scores[place]
                better = through > score[at]
                score[at[better]] = through[better]
                tokens[at[better]] = levels[k][1][above[k][at[better]]] + 1
            levels = [(score, tokens), *levels[: self.longest - 1]]
            depth += 1
            ends = size[alive] == depth
            out[alive[ends]] = tokens[node[ends]]
            alive, node = alive[~ends], node[~ends]
        return out.tolist()

    def count_long(self, word: str) -> int:
        """The same number for one word of any length; only the scores that a piece can still reach are kept."""
        text, kept = SPACE + word, self.longest + 1
        scores, tokens = [0.0] * kept, [0] * kept  # of the prefix that ends at each place, modulo ``kept``
        for end in range(1, len(text) + 1):
            octets = len(text[end - 1].encode())
            score, n = scores[(end - 1) % kept] + self.unknown * octets, tokens[(end - 1) % kept] + octets
            for length in self.lengths:
                piece = self.pieces.get(text[end - length : end]) if length <= end else None
                if piece is not None and scores[(end - length) % kept] + piece > score:
                    score, n = scores[(end - length) % kept] + piece, tokens[(end - length) % kept] + 1
            scores[end % kept], tokens[end % kept] = score, n
        return tokens[len(text) % kept]


def count_tokens(documents: DataFrame, pieces: dict[str, float], known_words: int = 200_000) -> DataFrame:
    """``documents`` with ``n_words`` and ``n_tokens`` of each whole text; a null
    or empty text has none of either. Existing columns of these two names are
    replaced. A task remembers up to ``known_words`` words between stretches of text."""
    kept = documents.drop("n_words", "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        trie = Trie(pieces)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            words, tokens = [], []
            for first, end, _, _ in text_slices(texts, 1 << 22):
                split = [t.split() for t in texts.slice(first, end - first).to_pylist()]
                new = set().union(*split) - known.keys()
                if len(known) + len(new) > known_words:
                    known, new = {}, set().union(*split)
                long = [w for w in new if len(w) > LONGEST_WORD]
                new = list(new.difference(long))
                known |= zip(new, trie.count(new))
                known |= ((w, trie.count_long(w)) for w in long)
                words += map(len, split)
                tokens += [sum(map(known.__getitem__, s)) for s in split]
                for word in long:
                    del known[word]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=[*batch.schema.names, "n_words", "n_tokens"])

    return kept.mapInArrow(run, schema_with(kept, "n_words long, n_tokens long"))
