"""The set-based write log equals applying its steps one at a time."""

import random
from collections import Counter

import pytest

from candela.operators.merge import apply_write_log
from candela.schema import CANDLE_COLUMNS
from fixtures import candle, candles


def _row(minute: int, volume: float) -> dict:
    return candle(minute, volume=volume)


def _norm(values) -> tuple:
    return tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in values)


def _sequential(target: list[dict], steps: list[tuple[str, list[dict]]]) -> Counter:
    table = [dict(r) for r in target]
    for mode, rows in steps:
        if mode == "append":
            table += [dict(r) for r in rows]
            continue
        for r in rows:
            key = (r["symbol"], r["interval"], r["open_time"])
            hits = [i for i, t in enumerate(table) if (t["symbol"], t["interval"], t["open_time"]) == key]
            if hits:
                for i in hits:
                    table[i] = dict(r)
            else:
                table.append(dict(r))
    return Counter(_norm(r[c] for c in CANDLE_COLUMNS) for r in table)


@pytest.mark.parametrize("seed", range(6))
def test_matches_sequential_application(spark, seed):
    rnd = random.Random(seed)
    target = [_row(rnd.randrange(6), float(rnd.randrange(100))) for _ in range(rnd.randrange(0, 8))]
    steps = []
    for _ in range(rnd.randrange(1, 6)):
        minutes = rnd.sample(range(8), rnd.randrange(1, 5))
        steps.append((rnd.choice(["upsert", "append"]), [_row(m, float(rnd.randrange(100))) for m in minutes]))
    log_rows = []
    for seq, (mode, rows) in enumerate(steps):
        log_rows += [tuple(r[c] for c in CANDLE_COLUMNS) + (seq, mode) for r in rows]
    schema = candles(spark, candle()).schema.add("seq", "integer").add("mode", "string")
    log = spark.createDataFrame(log_rows, schema)
    target_df = candles(spark, *target) if target else candles(spark, candle()).limit(0)
    got = Counter(_norm(r[c] for c in CANDLE_COLUMNS) for r in apply_write_log(target_df, log).collect())
    assert got == _sequential(target, steps)


def test_upsert_is_idempotent(spark):
    target = candles(spark, _row(0, 1.0), _row(0, 1.0), _row(1, 2.0))
    source = [tuple(r[c] for c in CANDLE_COLUMNS) for r in (_row(0, 5.0), _row(3, 7.0))]
    schema = candles(spark, candle()).schema.add("seq", "integer").add("mode", "string")
    log = spark.createDataFrame([s + (0, "upsert") for s in source], schema)
    once = apply_write_log(target, log)
    twice = apply_write_log(once, log)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_upserts_keep_the_copy_appended_between_them(spark):
    steps = [("upsert", [_row(0, 1.0)]), ("append", [_row(0, 2.0)]), ("upsert", [_row(0, 3.0)])]
    rows = [tuple(r[c] for c in CANDLE_COLUMNS) + (seq, mode) for seq, (mode, (r,)) in enumerate(steps)]
    log = spark.createDataFrame(rows, candles(spark, candle()).schema.add("seq", "integer").add("mode", "string"))
    assert [r["volume"] for r in apply_write_log(candles(spark, candle()).limit(0), log).collect()] == [3.0, 3.0]
