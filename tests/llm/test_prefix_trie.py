"""The conversation trie against one built from nested beginnings, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from candela.llm.prefix_trie import PIECE, SlotTable, build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def plain(conversations):
    members, children, out, below = defaultdict(list), defaultdict(list), {}, {}
    for conv, turns in conversations.items():
        for i in range(len(turns) + 1):
            members[tuple(turns[:i])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, own + sum(below[c][1] for c in children[node]))
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), *below[node],
                                              hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def trie(spark, conversations, members=None, shuffled=random.Random(2)):
    rows = [(c, i, *turn, "x", "y") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    shuffled.shuffle(rows)
    found = build_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), members).collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}
    assert len(out) == len(found)
    return out


def test_equals_a_plain_trie_also_for_long_conversations(spark):
    pick = random.Random(1)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["", "yes", "nö", "a longer text"]))
    shared = [turn() for _ in range(2 * PIECE + 50)]
    conversations = {i: [turn() for _ in range(pick.randrange(6))] for i in range(-20, 200)}
    conversations |= {1000 + i: shared[: pick.choice([3, PIECE - 1, PIECE, PIECE + 1, 2 * PIECE, len(shared)])] + [turn() for _ in range(pick.choice([0, 1, 2, PIECE]))] for i in range(40)}
    conversations |= {5000 + i: shared[:PIECE] for i in range(300)}
    members = spark.createDataFrame([(c,) for c in conversations] + [(0,), (None,)], "conv_id long")
    assert trie(spark, conversations, members) == plain(conversations)


def test_odd_turns(spark):
    rows = [(1, 5, None, "b"), (1, None, "user", None), (1, 5, None, "b"), (2, 0, "user", ""), (2, 1, "", "b"), (2, 2, None, "b"), (None, 1, "user", "x")]
    found = build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in found) == [(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 2, 1)]
    assert trie(spark, {}) == {}
    assert trie(spark, {}, spark.createDataFrame([(7,), (3,)], "conv_id long")) == plain({7: [], 3: []})


def test_slots_have_no_gaps(tmp_path):
    a, b = np.random.default_rng(1).integers(-9, 9, (2, 5000))
    table = SlotTable(a, b)
    assert table.n == len({*zip(a.tolist(), b.tolist())}) and set(table.slots) == set(range(table.n))
    assert (table.a[table.slots] == a).all() and (table.b[table.slots] == b).all()
