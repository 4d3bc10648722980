"""The trie of conversation beginnings: what many conversations share, a model has to read only once.

A node is a sequence of first turns. Its digest is the exclusive or of its turns'
hashes, each of which depends on the turn's place, so a conversation of any length is
cut into pieces of ``PIECE`` turns that different tasks work on.

Tasks gather pieces into shards. Each shard lists its distinct digests and gives every
one a slot of its own by a minimal perfect hash, so its nodes lie without gaps in flat
numpy arrays: counts are scattered into them, and sums over subtrees run through an array of
parent slots, from the deepest nodes up. Shards hold any conversations, so
a beginning that a third of all conversations share is counted everywhere, and
only its partial sums meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.common import mix64, number_rows
from candela.plans.workspace import Workspace

#: Turns of a piece, nodes of a shard before it is summed up, and neighbouring ids whose list is made at once.
PIECE, SHARD, LISTED = 128, 1 << 19, 4096
_NODE = ["a", "b"]
#: Turn numbers that are put in order together.
_TURNS = 4096


class SlotTable:
    """A minimal perfect hash: gives ``n`` distinct digests the slots 0 to n - 1.

    At each level, digests that share no place with another one keep theirs and the
    rest go on to the next; a slot is a place's rank among the taken ones. Slots are checked against the digests
    that they were made for, and made anew with another seed if two digests fall together.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        for self.seed in range(64):
            keys = np.unique(self._keys(a, b))
            self._place(keys)
            slots = self.find(a, b)
            self.n = len(keys)
            self.a, self.b = np.zeros(self.n, np.int64), np.zeros(self.n, np.int64)
            self.a[slots], self.b[slots] = a, b
            if (self.a[slots] == a).all() and (self.b[slots] == b).all():
                self.slots = slots
                return
        raise RuntimeError("digests could not be told apart")

    def _keys(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix64(mix64(a.view(np.uint64) + np.uint64(self.seed)) + b.view(np.uint64))

    def _place(self, keys: np.ndarray) -> None:
        self.taken, self.before, first = [], [], 0
        while len(keys):
            at = self._at(keys, len(self.taken), 2 * len(keys))
            taken = np.bincount(at, minlength=2 * len(keys)) == 1
            self.taken.append(taken)
            self.before.append(first + np.cumsum(taken) - 1)
            first += int(taken.sum())
            keys = keys[~taken[at]]

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys, slots, open_ = self._keys(a, b), np.zeros(len(a), np.int64), np.arange(len(a))
        for level, (taken, before) in enumerate(zip(self.taken, self.before)):
            at = self._at(keys[open_], level, len(taken))
            slots[open_[taken[at]]] = before[at[taken[at]]]
            open_ = open_[~taken[at]]
        return slots


def _pieces(turns: DataFrame, members: DataFrame | None, work: Workspace) -> DataFrame:
    """(conv_id, piece, turns, before_a, before_b, end_a, end_b, last): hashes and
    text bytes of up to PIECE turns in order, with the digests before and after them."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = work.land(turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("h"), F.xxhash64(text, F.lit(1), role).alias("i"),
                                    F.octet_length(text).alias("bytes")), "turns")
    stretch = F.coalesce(F.floor(F.col("turn") / _TURNS), F.lit(-(1 << 62)))
    placed = number_rows(hashed, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("h")], "place", stretch=stretch)
    turn = F.struct("place", F.xxhash64("place", "h", "i").alias("a"), F.xxhash64("i", "place", "h").alias("b"), "bytes")
    every = placed.select("conv_id", F.floor(F.col("place") / PIECE).alias("piece"), turn.alias("turn"))
    if members is not None:
        every = every.unionByName(members.select("conv_id", F.lit(0).cast("long").alias("piece")).distinct(), allowMissingColumns=True)
    grouped = every.groupBy("conv_id", "piece").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"), *[F.coalesce(F.bit_xor(f"turn.{c}"), F.lit(0)).alias(f"own_{c}") for c in _NODE])
    so_far = Window.partitionBy("conv_id").orderBy("piece")
    ends = [F.bit_xor(f"own_{c}").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(f"end_{c}") for c in _NODE]
    joined = grouped.select("conv_id", "piece", "turns", *[f"own_{c}" for c in _NODE], *ends, F.lead("piece").over(so_far).isNull().alias("last"))
    return work.land(joined.select("conv_id", "piece", "turns", *[F.col(f"own_{c}").bitwiseXOR(F.col(f"end_{c}")).alias(f"before_{c}") for c in _NODE],
                                   *[f"end_{c}" for c in _NODE], "last"), "pieces")


class _Shard:
    """The nodes on the way through some pieces: for each piece the node before it, then one for each turn."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: rows[name].to_numpy()
        turns = pa.concat_arrays([b.column("turns") for b in batches])
        flat = turns.flatten()
        size = turns.value_lengths().to_numpy()
        self.first = np.cumsum(size + 1) - size - 1
        self.row = np.repeat(np.arange(len(size)), size + 1)
        self.step = np.arange(len(self.row)) - self.first[self.row]
        self.piece, self.conv = column("piece"), column("conv_id")
        self.depth = self.piece[self.row] * PIECE + self.step
        is_turn = self.step > 0
        self.bytes = np.zeros(len(self.row), np.int64)
        self.bytes[is_turn] = flat.field("bytes").to_numpy()
        self.digest = {}
        for name in _NODE:
            own = np.zeros(len(self.row), np.int64)
            own[is_turn] = flat.field(name).to_numpy()
            own[self.first] = column(f"before_{name}")
            run = np.bitwise_xor.accumulate(own)
            self.digest[name] = run ^ np.where(self.first > 0, run[self.first - 1], 0)[self.row]
        self.size, self.rows = size, rows


def _in_shards(pieces: DataFrame, summed, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, len(batch), 4096)):
                held.append(part)
                size += len(part) + len(part.column("turns").flatten())
                if size >= SHARD:
                    yield summed(_Shard(held))
                    held, size = [], 0
        if held:
            yield summed(_Shard(held))

    return pieces.mapInArrow(run, schema)


def _counts(shard: _Shard) -> pa.RecordBatch:
    """How many of a shard's conversations reach each node and end there, and the smallest."""
    counted = (shard.step > 0) | (shard.piece[shard.row] == 0)
    a, b, depth, row = shard.digest["a"][counted], shard.digest["b"][counted], shard.depth[counted], shard.row[counted]
    table = SlotTable(a, b)
    last = shard.rows["last"].to_numpy(zero_copy_only=False)[row] & (shard.step[counted] == shard.size[row])
    least = np.full(table.n, np.iinfo(np.int64).max)
    np.minimum.at(least, table.slots, shard.conv[row])
    out = {"a": table.a, "b": table.b, "conv_id": least, "n_convs": np.bincount(table.slots, minlength=table.n), "n_ends": np.bincount(table.slots[last], minlength=table.n)}
    before = np.maximum(np.flatnonzero(counted) - 1, 0)
    for name, value in {"depth": depth, "bytes": shard.bytes[counted], "parent_a": shard.digest["a"][before], "parent_b": shard.digest["b"][before]}.items():
        out[name] = np.zeros(table.n, np.int64)
        out[name][table.slots] = value
    return pa.RecordBatch.from_pydict(out)


def _subtree_sums(shard: _Shard) -> pa.RecordBatch:
    """What the nodes that a shard's conversations stand for add to the nodes above them.

    What a conversation adds below a piece arrives at the piece's last node. The
    node before a later piece therefore takes only its children from it.
    """
    before_piece = (shard.step == 0) & (shard.piece[shard.row] > 0)
    table = SlotTable(shard.digest["a"] ^ before_piece, shard.digest["b"])
    parent, step, above = np.full(table.n, -1), np.zeros(table.n, np.int64), shard.step > 0
    parent[table.slots[above]] = table.slots[np.flatnonzero(above) - 1]
    step[table.slots] = shard.step
    sums = {name: np.zeros(table.n, np.int64) for name in ("n_children", "n_leaves", "saved_tokens")}
    own = pa.concat_arrays(shard.rows["own"].chunks)
    row = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy())
    own = own.flatten()
    at = shard.first[row] + own.field("depth").to_numpy() - shard.piece[row] * PIECE
    end = table.slots[shard.first + shard.size]
    for name in ("n_leaves", "saved_tokens"):
        np.add.at(sums[name], table.slots[at], own.field(name).to_numpy())
        np.add.at(sums[name], end, shard.rows[f"below_{name}"].to_numpy())
    child = at[shard.step[at] > 0]
    np.add.at(sums["n_children"], table.slots[child - 1], 1)
    order = np.argsort(step, kind="stable")
    edges = np.searchsorted(step[order], np.arange(PIECE + 2))
    for level in range(PIECE, 0, -1):
        slots = order[edges[level] : edges[level + 1]]
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(sums[name], parent[slots], sums[name][slots])
    top = np.zeros(table.n, bool)
    top[table.slots[before_piece]] = True
    for name in ("n_leaves", "saved_tokens"):
        sums[name][top] = 0
    return pa.RecordBatch.from_pydict({"a": table.a ^ top, "b": table.b, **sums})


def _listed_ends(pieces: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): SHA-256 of the ids, in order, of the conversations that
    end at a node. Ids are listed in stretches, so a list of any length passes through its task in parts."""
    lists = pieces.where("last").groupBy(F.col("end_a").alias("a"), F.col("end_b").alias("b"), F.floor(F.col("conv_id") / LISTED).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["a", "b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], names=["a", "b", "ends_sha256"])

    return lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "stretch").select(*_NODE, "ids").mapInArrow(run, "a long, b long, ends_sha256 string")


def build_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``
    (conv_id, turn, role, text), from the empty one that all share.

    conv_id is the smallest conversation that begins so, and with depth (its
    number of turns) names the node; parent_conv_id does so for the node one turn
    shorter. n_convs conversations begin so, and ends_sha256 is the hash of the ids of those with no
    further turn. n_children nodes are one turn longer. Over the node and all longer
    ones, n_leaves have no child, and saved_tokens adds up the text bytes of the last turn for every conversation but one.

    Turns come in the order of ``turn``, null first; equal numbers by role, then in a fixed order.
    A null role or text counts as empty. ``members`` (conv_id) names further conversations, which may have no turn.
    Rows without a conv_id are left out. Without any conversation there is no node.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    pieces = _pieces(turns.where("conv_id is not null"), None if members is None else members.where("conv_id is not null"), work)
    fields = ["a", "b", "conv_id", "n_convs", "n_ends", "depth", "bytes", "parent_a", "parent_b"]
    counted = _in_shards(pieces, _counts, ", ".join(f"{f} long" for f in fields))
    nodes = work.land(counted.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_ends")],
                                                  *[F.max(c).alias(c) for c in fields[5:]]), "nodes")

    # the smallest conversation of a node stands for it
    own = F.struct("depth", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    owned = nodes.select("conv_id", F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / PIECE).alias("piece"), own.alias("own")).groupBy("conv_id", "piece").agg(
        F.collect_list("own").alias("own"), *[F.sum(f"own.{c}").alias(c) for c in ("n_leaves", "saved_tokens")])
    later = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    ways = pieces.join(owned, ["conv_id", "piece"], "left").select(
        "conv_id", "piece", "turns", "before_a", "before_b", "own", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"below_{c}") for c in ("n_leaves", "saved_tokens")])
    ways = ways.where("own is not null or below_n_leaves > 0 or below_saved_tokens > 0")
    sums = _in_shards(ways, _subtree_sums, "a long, b long, n_children long, n_leaves long, saved_tokens long").groupBy(*_NODE).agg(
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent"))
    joined = nodes.join(sums, _NODE).join(_listed_ends(pieces), _NODE, "left").join(parents, ["parent_a", "parent_b"], "left")
    return joined.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
