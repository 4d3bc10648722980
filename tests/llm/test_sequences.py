"""Mixing, packing and token counts, on made-up rows."""

import os
import random

from candela.llm import mixing, packing, token_counts


def test_sources_stay_within_a_block_of_their_share(spark):
    sizes = {"a": 4000, "b": 900, "c": 500, None: 40}
    rows = [(i, s, 1) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.5), (None, 0.5)], "source string, weight double")
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, block int"), weights, cycle=20, block=4)
    placed = out.select("doc_id", "source", "place", "block").collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(len(rows)))
    assert len({(r["block"], r["place"]) for r in placed}) == len(rows)
    order = [s for _, s in sorted({(r["block"], r["source"]) for r in placed}, key=lambda x: x[0])]
    share = {"a": 0.5, "b": 0.3, "c": 0.15, None: 0.05}
    for slot in range(200):  # before any source runs out
        assert all(abs(order[: slot + 1].count(s) - (slot + 1) * w) < 1 for s, w in share.items())


def test_shares_that_divide_no_cycle_stay_exact_over_many(spark):
    sizes = {"hot": (1000, 19.0), **{f"s{i}": (110, 2.0) for i in range(19)}, "rare": (2, 0.01)}
    rows = [(i, s) for i, s in enumerate(s for s, (n, _) in sizes.items() for _ in range(n))]
    weights = spark.createDataFrame([(s, w) for s, (_, w) in sizes.items()], "source string, weight double")
    orders = []
    for cycle in (50, 10_000):
        out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, cycle=cycle, block=1).collect()
        orders.append([r["source"] for r in sorted(out, key=lambda r: r["block"])])
        assert sorted(r["block"] for r in out) == list(range(len(rows)))
    assert orders[0] == orders[1]
    for source, (_, weight) in sizes.items():
        done = 0
        for slot in range(2900):  # before any source runs out
            done += orders[0][slot] == source
            assert abs(done - (slot + 1) * weight / 57.01) < 1


def test_columns_of_any_name_pass_through_mixing(spark):
    names = ["number", "slot", "weight", "n", "first", "end", "all"]
    rows = spark.createDataFrame([(i, "ab"[i % 2], *[i] * len(names)) for i in range(40)], "doc_id long, source string, " + ", ".join(f"`{n}` int" for n in names))
    out = mixing.mix_sources(rows)
    assert out.columns == [*rows.columns, "block", "place"] and all(r["number"] == r["slot"] == r["doc_id"] for r in out.collect())


def test_mixing_nothing_and_equal_ids(spark):
    schema = "doc_id long, source string"
    assert mixing.mix_sources(spark.createDataFrame([], schema)).count() == 0
    out = mixing.mix_sources(spark.createDataFrame([(1, "a")] * 30 + [(None, None)], schema)).collect()
    assert len({(r["block"], r["place"]) for r in out}) == 31


def test_plan_fills_sequences_without_gaps_and_nearly_completely():
    for seed in range(100):
        pick = random.Random(seed)
        capacity = pick.choice([10, 64, 1024])
        counts = {pick.randint(1, capacity): pick.randint(1, 30) for _ in range(pick.randint(1, 40))}
        used, numbers = {}, {length: [] for length in counts}
        for length, first, end, sequence, offset in packing.plan_packing(counts, capacity):
            numbers[length] += range(first, end)
            for k in range(end - first):
                used.setdefault(sequence + k, []).append((offset, length))
        assert all(sorted(n) == list(range(counts[length])) for length, n in numbers.items())
        for pieces in used.values():
            pieces.sort()
            assert [o for o, _ in pieces] == [sum(x for _, x in pieces[:k]) for k in range(len(pieces))]
            assert sum(x for _, x in pieces) <= capacity
        needed = max(-(-sum(x * n for x, n in counts.items()) // capacity), sum(n for x, n in counts.items() if 2 * x > capacity))
        assert len(used) <= 1.25 * needed + 1


def test_documents_are_packed_whole(spark):
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = [(1, None), (2, ""), (3, "word " * 500), (4, "x"), (4, "x"), (None, "é"), (5, "a b " * 3000)]
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), ranks, capacity=64).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in out}) == len(out)
    assert all(r["length"] == 64 for r in out if r["piece"]) and sum(r["length"] for r in out if r["doc_id"] in (1, 2)) == 2
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def test_sequences_follow_the_order_of_the_documents(spark):
    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = random.Random(5).sample(range(1000), 300)
    rows = [(i, "word " * (40 if i % 3 else 45)) for i in ids]  # more than half a sequence each
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), ranks, capacity=64).collect()
    assert [r["doc_id"] for r in sorted(out, key=lambda r: r["sequence_id"])] == ids
    assert sorted(r["sequence_id"] for r in out) == list(range(300))


def plain_count(word, pieces):
    text, lowest, score, tokens = token_counts.SPACE + word, min(pieces.values()) - 10, [0.0], [0]
    for end in range(1, len(text) + 1):
        size = len(text[end - 1].encode())
        best = score[end - 1] + lowest * size, tokens[end - 1] + size
        for start in range(end):
            piece = pieces.get(text[start:end])
            if piece is not None and score[start] + piece > best[0]:
                best = score[start] + piece, tokens[start] + 1
        score.append(best[0])
        tokens.append(best[1])
    return tokens[-1]


def test_shared_prefixes_count_like_single_words(spark):
    pieces = {"▁": -3.0, "▁a": -2.5, "ab": -2.0, "b": -3.1, "abc": -2.2, "c": -4.0, "▁ab": -3.3, "é": -5.0}
    pick = random.Random(0)
    words = list({"".join(pick.choice("abcéx漢") for _ in range(pick.randint(1, 9))) for _ in range(500)})
    assert token_counts.Trie(pieces).count(words) == [plain_count(w, pieces) for w in words]
    rows = [(1, None, 5), (2, " \n", 5), (3, "ab  ab\tabc", 5), (3, "ab  ab\tabc", 5), (4, "abcab" * 200, 5)]
    out = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), pieces, known_words=1)
    three = 2 * plain_count("ab", pieces) + plain_count("abc", pieces)
    assert sorted((r["doc_id"], r["n_words"], r["n_tokens"]) for r in out.collect()) == [
        (1, 0, 0), (2, 0, 0), (3, 3, three), (3, 3, three), (4, 1, plain_count("abcab" * 200, pieces))]
