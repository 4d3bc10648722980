"""Exact Jaccard similarity join of documents on word shingles.

Jaccard distance is a metric, so pivots can divide documents into regions. Over a
whole corpus they can't, as nearly all distances are 1. The corpus is therefore
first divided into regions by its rarest shingles: of two linked
documents' shingles, in one order that all documents share, the first common
one lies within the first quarter of both. Each shingle there is a region, and
a document is replicated to all of its own. Frequent shingles come last in that
order, so a passage that many documents share doesn't make a region.

Within the regions, each document first meets one pivot, its home, and those
within the threshold of it form its class. Most regions are then all of one
class and finished. Where a small region isn't, its members meet one pivot that it chooses, and those still of different classes are
compared pair by pair, unless they share too few regions to be linked. In large ones, the Voronoi regions of the homes are cut
into blocks, and blocks that share a region meet. Short sketches tell which documents
may have a partner of another class there; only their sets are sent, once for
each meeting, not once for each pair, and only classes found to be linked come out.
No link is lost, and no large group's pairs are ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.common import keep_possible, mix64, text_slices, without, word_hashes
from candela.plans.workspace import Workspace

WORDS = 5
_ORDER = np.random.default_rng(5).integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


#: Texts whose shingles a task holds at once.
_TEXTS = 1024
#: Bits of a sketch, a power of two.
_SKETCH = 4096


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, _TEXTS) for at in range(0, len(batch), _TEXTS))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text. A shingle is five
    words in a row, or all words of a text with fewer."""
    for start, end, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        joint = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
        for k in range(WORDS):
            joint += words[k : k + len(joint)] * _ORDER[k]
        joint = mix64(joint)
        for row in range(end - start):
            a, b = first[row], first[row + 1]
            if b - a >= WORDS:
                yield start + row, np.unique(joint[a : b - WORDS + 1])
            elif b > a:
                yield start + row, mix64((words[a:b] * _ORDER[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield start + row, np.zeros(0, np.uint64)


def _repeated(documents: DataFrame, gather: int = 1 << 19) -> DataFrame:
    """(shingle, n): shingles that different texts share within some stretch
    of about ``gather`` shingles, and how often. Frequent ones are all found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, np.ndarray] = {}
        size = 0

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate([*held.values(), np.zeros(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], names=["shingle", "n"])

        for batch in _few(batches):
            for _, shingles in shingle_sets(batch.column("text")):
                held[shingles[:64].tobytes()] = shingles
                size += len(shingles)
                if size > gather:
                    yield counted()
                    held, size = {}, 0
        yield counted()

    return documents.select("text").mapInArrow(run, "shingle long, n long")


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``_SKETCH`` places that shingles hash to, whether an odd number of them do.
    Two sets differ in at least as many shingles as their sketches in bits, and sketches of long texts stay telling."""
    places = (shingles & np.uint64(_SKETCH - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=_SKETCH) & 1).astype(np.uint8)).view(np.int64)


def _regions(documents: DataFrame, percent: int, frequent: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, same_as, regions, sketch): ``same_as`` is a document of the
    same task with the same shingles, which alone holds their regions.
    ``frequent``: shingles to put last, the most frequent at the end."""
    order = np.argsort(frequent)
    known = frequent[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in _few(batches):
            ids = batch.column("doc_id").to_pylist()
            sizes, same, regions, sketches = [], [], [], []
            for row, shingles in shingle_sets(batch.column("text")):
                n = len(shingles)
                key = n.to_bytes(8, "little") + mix64(shingles).sum().tobytes() + (mix64(shingles ^ _ORDER[0])).sum().tobytes()
                of = seen.setdefault(key, ids[row]) if n and ids[row] is not None else ids[row]
                sizes.append(n)
                same.append(of)
                sketches.append(_sketch(shingles))
                if not n or ids[row] is None or of != ids[row]:
                    regions.append(np.zeros(0, np.int64))
                    continue
                needed = n - (percent * n + 99) // 100 + 1
                at = np.searchsorted(known, shingles).clip(max=max(len(known) - 1, 0))
                common = known[at] == shingles if len(known) else np.zeros(n, bool)
                chosen = shingles[~common][:needed]
                if len(chosen) < needed:
                    last = np.sort(order[at[common]])[: needed - len(chosen)]
                    chosen = np.concatenate([chosen, frequent[last]])
                regions.append(chosen.view(np.int64))
            lengths = np.cumsum([0, *map(len, regions)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(same, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([*regions, np.zeros(0, np.int64)]))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * (_SKETCH // 64), pa.int32()), pa.array(np.concatenate([*sketches, np.zeros(0, np.int64)])))],
                names=["doc_id", "n_shingles", "same_as", "regions", "sketch"])

    return documents.mapInArrow(run, "doc_id long, n_shingles int, same_as long, regions array<long>, sketch array<long>")


def _linked_pairs(together: DataFrame, percent: int) -> DataFrame:
    """(node, pivot): the pairs whose sets are linked. ``together``: pivot, part, node,
    text. The pivot's own text comes first and stays at hand while the others pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, pivots = None, []
        for batch in _few(batches):
            pivot, part, node = (batch.column(c).to_pylist() for c in ("pivot", "part", "node"))
            found = []
            for row, shingles in shingle_sets(batch.column("text")):
                if (pivot[row], part[row]) != now:
                    now, pivots = (pivot[row], part[row]), []
                if node[row] == pivot[row]:
                    pivots.append(shingles)
                elif any(_linked(shingles, other, percent) for other in pivots):
                    found.append(row)
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(found, pa.int64())) for c in ("node", "pivot")], names=["node", "pivot"])

    order = ["pivot", "part", F.col("node") != F.col("pivot")]
    return together.repartition("pivot", "part").sortWithinPartitions(*order).mapInArrow(run, "node long, pivot long").distinct()


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are linked."""
    if not len(a) or not len(b):
        return False
    met = int((b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a).sum())
    return 100 * met >= percent * (len(a) + len(b) - met)


def _linked_classes(together: DataFrame, percent: int) -> DataFrame:
    """(a, b): classes joined by a link between sets of one meeting. ``together``: meeting, label, text."""

    def linked(label: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        size = np.array([len(s) for s in sets])
        _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, place = np.repeat(np.arange(len(size)), size)[times[place] > 1], place[times[place] > 1]
        order = np.argsort(place, kind="stable")
        owner, (_, column) = owner[order], np.unique(place[order], return_inverse=True)
        met = np.zeros((len(size), len(size)), np.float32)
        width = int(column[-1]) + 1 if len(column) else 0
        for first in range(0, width, 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            has = np.zeros((len(size), min(width - first, 4096)), np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            met += has @ has.T
        a, b = np.nonzero((100 * met >= percent * (size[:, None] + size - met)) & (label[:, None] < label))
        return np.unique(np.stack([label[a], label[b]], 1), axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in _meetings(batches):
            sets = [shingles for b in held for _, shingles in shingle_sets(b.column("text"))]
            pairs = linked(np.concatenate([b.column("label").to_numpy() for b in held]), sets)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return together.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Each meeting with its rows, which come one after the other."""
    meeting, held = None, []
    for batch in batches:
        keys = batch.column("meeting").to_numpy()
        edges = np.flatnonzero(np.diff(keys)) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)]):
            if start < end and keys[start] != meeting:
                if held:
                    yield meeting, held
                meeting, held = keys[start], []
            held.append(batch.slice(start, end - start))
    if held:
        yield meeting, held


def _with_partner(together: DataFrame, percent: int) -> DataFrame:
    """(meeting, node, label): those that may link with a document of another class in
    their meeting, going by the sketches. ``together``: meeting, node, label, n_shingles, sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting, held in _meetings(batches):
            node, label, size = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("node", "label", "n_shingles"))
            sketch = np.concatenate([b.column("sketch").flatten().to_numpy() for b in held]).reshape(len(node), -1)
            bits = np.unpackbits(sketch.view(np.uint8), axis=1).astype(np.float32)
            ones = bits.sum(1)
            apart = ones[:, None] + ones - 2 * (bits @ bits.T)
            close = ((100 + percent) * apart <= (100 - percent) * (size[:, None] + size)) & (label[:, None] != label)
            found = close.any(1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(found.sum(), meeting)), pa.array(node[found]), pa.array(label[found])], names=["meeting", "node", "label"])

    return together.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "meeting long, node long, label long")


def _shared_regions(members: DataFrame, percent: int, one_pivot: bool = False) -> DataFrame:
    """(node, pivot, needed, weight, later): regions that two nodes of different classes share, as
    long as enough may follow for a link. At least ``needed`` must be shared, and at most ``later`` come after this one.
    With ``one_pivot`` all members of a region meet only one of them, so rows grow with its size and not with its square.

    Two linked sets of a and b shingles have at least ``percent * (a + b) / (100 + percent)`` in
    common. Each is in all regions but those of its last ``percent * size / 100`` shingles, less
    one, so the two share as many regions as the common shingles outnumber the larger of these parts.
    Each node's regions are put in one order, the smallest first. All that two nodes share comes with
    or after the first region that they share, so a region after which too few are left makes no pair.

    ``members``: region, weight (the shingles it stands for), node, label, low and high (the node's
    least and greatest number of shingles) and elsewhere (the weight of the node's regions that
    aren't in ``members``, all of them larger).
    """
    so_far = Window.partitionBy("node").orderBy(F.desc("members"), "region").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = members.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("region"))).withColumn("left", F.sum("weight").over(so_far) + F.col("elsewhere"))
    side = ["node", "label", "low", "high", "left"]
    if one_pivot:
        pivot = ranked.groupBy("region").agg(F.min(F.struct(F.xxhash64("node").alias("hash"), *side)).alias("of")).select("region", *[F.col(f"of.{c}").alias(f"pivot_{c}") for c in side])
    else:
        pivot = ranked.select("region", *[F.col(c).alias(f"pivot_{c}") for c in side])
    alike = (percent * F.col("low") <= 100 * F.col("pivot_high")) & (percent * F.col("pivot_low") <= 100 * F.col("high"))
    common = F.ceil(percent * (F.col("low") + F.col("pivot_low")) / (100 + percent) - 1e-6)
    needed = common + 1 - F.ceil(percent * F.greatest("high", "pivot_high") / 100 - 1e-6)
    left = F.least("left", "pivot_left")
    once = F.col("node") != F.col("pivot_node") if one_pivot else F.col("node") > F.col("pivot_node")
    pairs = ranked.join(pivot, "region").where(once & (F.col("label") != F.col("pivot_label")) & alike & (left >= needed))
    return pairs.select("node", F.col("pivot_node").alias("pivot"), needed.cast("int").alias("needed"), "weight", (left - F.col("weight")).alias("later"))


def _pairs_within(members: DataFrame, percent: int) -> DataFrame:
    """(node, pivot): the pairs of different classes that may share enough regions to be linked."""
    return _shared_regions(members, percent).groupBy("node", "pivot", "needed").agg(
        (F.sum("weight") + F.min("later")).alias("shared")).where("shared >= needed").select("node", "pivot")


def connect(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, label) of every node in ``links`` (a, b): the smallest node that
    it reaches. Labels spread over links and then jump to their own label's
    label, so the number of steps grows with the logarithm of a chain's length."""
    both = work.land(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), f"{name}-links")
    labels = work.land(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label")), f"{name}-0")
    step, changed = 0, True
    while changed:
        step += 1
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        spread = labels.join(near, "node").select("node", F.least("label", "near").alias("new"), F.col("label").alias("old"))
        jump = labels.select(F.col("node").alias("new"), F.col("label").alias("further"))
        moved = work.land(spread.join(jump, "new", "left").select("node", F.least("new", "further").alias("label"), "old"), f"{name}-{step}")
        changed = not moved.where("label <> old").isEmpty()
        labels = moved.select("node", "label")
    return labels


def find_similar(documents: DataFrame, percent: int = 75, small: int = 64, block: int = 256, frequent: int = 200_000) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id.

    Two documents link when the intersection of their sets of five-word
    shingles is at least ``percent`` % of the union; ``component_id`` is the
    smallest doc_id reachable by links. Words are split at ASCII white space,
    with A-Z in lower case. A text without words (or null) has an empty set and
    links with nothing. Rows that share a doc_id count as linked with each
    other; rows without one are returned with a null component.

    ``frequent`` bounds the table of frequent shingles that is sent to the tasks,
    regions of up to ``small`` members are compared pair by pair, and ``block``
    is about the number of documents that are compared at once with as many
    others in larger ones; none of them changes the result.
    """
    work = Workspace(documents.sparkSession, "similarity-join")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    often = _repeated(texts).groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 7").orderBy(F.desc("n"), "shingle").limit(frequent)
    often = often.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)[::-1]
    rows = work.land(_regions(texts, percent, np.ascontiguousarray(often)), "rows")

    entries = rows.where(F.size("regions") > 0).select(F.explode("regions").alias("region"), F.col("doc_id").alias("node"))
    shared = entries.groupBy("region").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    shared = work.land(shared.select("region", F.xxhash64("region").alias("hash")), "shared")
    members = keep_possible(entries.withColumn("hash", F.xxhash64("region")), "hash", shared, "hash").drop("hash")
    members = members.join(shared.select("region"), "region").distinct()
    # regions with the same members (most shingles of a group of copies) are one region, with their number as its weight
    marked = members.groupBy("region").agg(F.bit_xor(F.xxhash64("node")).alias("m1"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("m2"), F.count(F.lit(1)).alias("m3"))
    members = members.join(marked.groupBy("m1", "m2", "m3").agg(F.min("region").alias("region"), F.count(F.lit(1)).cast("int").alias("weight")).select("region", "weight"), "region")
    members = work.land(members, "members")
    brief = work.land(rows.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id").select("doc_id", "n_shingles", "sketch"), "brief")
    rows = work.land(rows.select("doc_id", "n_shingles", "same_as"), "sizes")
    work.drop("shared", "rows")

    def with_texts(nodes: DataFrame, name: str) -> DataFrame:
        """``nodes`` with the texts of their ``node``. Texts go, not sets: they take less room on their way."""
        nodes = work.land(nodes, name)
        held = keep_possible(texts.withColumn("hash", F.xxhash64("doc_id")), "hash", nodes.select(F.xxhash64("node").alias("hash")), "hash")
        return nodes.join(held.select(F.col("doc_id").alias("node"), "text"), "node")

    def possible(pairs: DataFrame, name: str) -> DataFrame:
        """The ``pairs`` (node, pivot) that may be linked, going by the sketches."""
        a, b = (brief.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"{k}_n"), F.col("sketch").alias(f"{k}_sketch")) for k in ("node", "pivot"))
        apart = F.aggregate(F.zip_with("node_sketch", "pivot_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
        open_ = (100 + percent) * apart <= (100 - percent) * (F.col("node_n") + F.col("pivot_n"))
        return work.land(pairs.join(a, "node").join(b, "pivot").where(open_).select("node", "pivot").distinct(), f"{name}-pairs")

    def compare(pairs: DataFrame, name: str, steps: int = 1) -> DataFrame:
        """The ``pairs`` (node, pivot) that are linked, going by their sets. A
        pivot's text goes out once for about ``block`` partners. Done in ``steps``,
        as the texts of one are off the disks before the next begins."""
        large = pairs.groupBy("pivot").count().where(F.col("count") > block)
        dealt = pairs.join(large, "pivot", "left").select(
            "pivot", F.pmod(F.xxhash64("node"), F.coalesce(F.ceil(F.col("count") / block), F.lit(1))).alias("part"), "node")
        both = dealt.union(dealt.select("pivot", "part", F.col("pivot").alias("node")).distinct())
        step = F.pmod(F.xxhash64("pivot"), F.lit(steps))
        found = [work.land(_linked_pairs(with_texts(both.where(step == k), f"{name}-sent-{k}"), percent), f"{name}-{k}") for k in range(steps)]
        return reduce(DataFrame.union, found)

    def of_two_classes(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        """The ``pairs`` whose members aren't of one class yet, with their classes a and b."""
        a, b = (labels.select(F.col("node").alias(k), F.col("label").alias(f"{k}_label")) for k in ("node", "pivot"))
        own = [F.coalesce(f"{k}_label", k) for k in ("node", "pivot")]
        return pairs.join(a, "node", "left").join(b, "pivot", "left").where(own[0] != own[1]).select("node", "pivot", F.least(*own).alias("a"), F.greatest(*own).alias("b"))

    def joined(labels: DataFrame, found: DataFrame, name: str) -> DataFrame:
        """The classes after those that a link (node, pivot) joins have become one."""
        a, b = (labels.select(F.col("node").alias(k), F.col("label").alias(f"{k}_label")) for k in ("node", "pivot"))
        links = found.join(a, "node", "left").join(b, "pivot", "left").select(
            F.coalesce("node_label", "node").alias("a"), F.coalesce("pivot_label", "pivot").alias("b"))
        merged = connect(links, work, f"links-{name}").select(F.col("node").alias("label"), F.col("label").alias("new"))
        every = labels.join(merged, "label", "left").select("node", F.coalesce("new", "label").alias("label")).unionByName(
            merged.select(F.col("label").alias("node"), F.col("new").alias("label")))
        return work.land(every.groupBy("node").agg(F.min("label").alias("label")), f"labels-{name}")

    labels = connect(rows.where("same_as <> doc_id").select(F.col("doc_id").alias("a"), F.col("same_as").alias("b")), work, "copies")

    # first, each document meets one pivot, its home: the least among its regions' least members
    home = members.join(members.groupBy("region").agg(F.min("node").alias("pivot")), "region").groupBy("node").agg(F.min("pivot").alias("pivot"))
    labels = joined(labels, compare(possible(home.where("node <> pivot").select("node", "pivot"), "home"), "home"), "home")
    members = members.join(home.withColumnRenamed("pivot", "home"), "node")

    def still_open(members: DataFrame, labels: DataFrame, name: str) -> DataFrame:
        """``members`` of the regions that have members of different classes, with their label and the region's number of members."""
        now = members.select("region", "weight", "node", "home").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        split = now.groupBy("region").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("members"))
        return work.land(now.join(split.where("least < most").select("region", "members"), "region"), name)

    def in_small(now: DataFrame) -> DataFrame:
        """The members of small regions, as _pairs_within takes them."""
        elsewhere = now.groupBy("node").agg(F.sum(F.when(F.col("members") > small, F.col("weight")).otherwise(0)).alias("elsewhere"))
        return now.where(F.col("members") <= small).join(sizes, "node").join(elsewhere, "node")

    # in small regions that still have members of different classes, these meet one more pivot, the same for the whole region
    sizes = rows.groupBy(F.col("doc_id").alias("node")).agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    once = still_open(members, labels, "open-once")
    work.drop("members")
    labels = joined(labels, compare(possible(_shared_regions(in_small(once), percent, one_pivot=True).select("node", "pivot").distinct(), "pivot"), "pivot"), "pivot")

    # members that are of different classes even now are compared pair by pair
    now = still_open(once, labels, "open")
    work.drop("open-once")
    pairs = possible(_pairs_within(in_small(now), percent), "near")
    # one link joins two classes, so one pair of each two goes first, and most of the others needn't be compared
    first = of_two_classes(pairs, labels).groupBy("a", "b").agg(F.min(F.struct("node", "pivot")).alias("pair")).select("pair.*")
    labels = joined(labels, compare(work.land(first, "first-pairs"), "first", 4), "first")
    found = compare(work.land(of_two_classes(pairs, labels).select("node", "pivot"), "other-pairs"), "other", 4)

    # in the others they meet in blocks of the same home
    now = now.where(F.col("members") > small)
    nodes = now.select("node", "home", "label").distinct()
    classes = nodes.groupBy("home", "label").count().withColumn("own", F.when(F.col("count") >= block, F.col("label")))
    parts = classes.groupBy("home", "own").agg(F.ceil(F.sum("count") / block).alias("parts"))
    placed = nodes.join(classes.drop("count"), ["home", "label"]).join(
        parts.select("home", F.col("own").alias("of"), "parts"), "home").where(F.col("own").eqNullSafe(F.col("of")))
    placed = work.land(placed.select("node", "label", "own", F.xxhash64(
        "home", F.coalesce("own", F.lit(-1)), F.pmod(F.xxhash64("node"), "parts")).alias("block")), "blocks")
    held = now.select("region", "node").join(placed, "node").select("region", "block", "own").distinct()
    other = held.select("region", F.col("block").alias("block_b"), F.col("own").alias("own_b"))
    meets = held.join(other, "region").where((F.col("block") <= F.col("block_b")) & ~F.coalesce(F.col("own") == F.col("own_b"), F.lit(False)))
    meets = meets.select(F.xxhash64("block", "block_b").alias("meeting"), F.explode(F.array_distinct(F.array("block", "block_b"))).alias("block")).distinct()
    outline = placed.join(brief.withColumnRenamed("doc_id", "node"), "node").select("block", "node", "label", "n_shingles", "sketch")
    close = _with_partner(meets.join(outline, "block"), percent).distinct()
    links = work.land(_linked_classes(with_texts(close, "block-sent").select("meeting", "label", "text"), percent), "linked-classes")
    work.drop("open", "brief")
    labels = joined(labels, links.select(F.col("a").alias("node"), F.col("b").alias("pivot")).union(found), "all")

    classes = rows.select("doc_id", "n_shingles").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return classes.select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def drop_similar(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one document of each class of similar ones, that with
    the smallest doc_id; all columns stay, and so does every row without an id."""
    found = find_similar(documents, **options).where("component_id <> doc_id").select("doc_id").distinct()
    return without(documents, "doc_id", Workspace(documents.sparkSession, "similar-rows").land(found, "dropped"))
