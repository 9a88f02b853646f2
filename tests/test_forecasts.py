"""Recurrences and similar periods against plain Python, over series made up for the tests."""

import datetime as dt
import math
import random

import numpy as np

from vesper.operators import market, periods

START = dt.datetime(2025, 1, 1)


def _hours(n):
    return [START + dt.timedelta(hours=i) for i in range(n)]


def test_prediction_intervals_follow_their_definition(spark):
    rng = random.Random(1)
    closes = {s: [100 + rng.gauss(0, 1 + (i > 90) * 4) + i / 9 for i in range(n)] for s, n in (("a", 160), ("b", 31), ("c", 2), ("d", 40))}
    closes["d"] = [5.0] * 40
    rows = [(s, t, x) for s, v in closes.items() for t, x in zip(_hours(len(v)), v)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)  # series span batches
    try:
        got = market.prediction_intervals(spark.createDataFrame(rows, "symbol string, ts timestamp, close double"), warmup=30, recent=20, rate=0.02).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for s, x in closes.items():
        level, trend, scores, inside, alpha = x[0], x[1] - x[0], [], [], 1 - 0.95
        for t in range(1, len(x)):
            if t > 1:
                p, n = level + trend, len(scores)
                if n >= 30:
                    q = sorted(scores)[min(math.ceil((1 - alpha) * (n + 1)) - 1, n - 1)]
                    inside.append(abs(x[t] - p) <= q)
                    share = sum(inside[-20:]) / len(inside[-20:])
                    want[s, t] = (p, p - q, p + q, alpha, inside[-1], share)
                    alpha = min(0.2, max(0.001, alpha + 0.02 * (share - 0.95)))
                scores.append(abs(x[t] - p))
            new = 0.3 * x[t] + 0.7 * (level + trend)
            level, trend = new, 0.1 * (new - level) + 0.9 * trend
    assert {(r.symbol, (r.ts - START).total_seconds() / 3600) for r in got} == set(want)
    for r in got:
        assert np.allclose(tuple(r)[2:], want[r.symbol, int((r.ts - START).total_seconds() / 3600)])


def _description(x):
    """The period's vector, element by element."""
    n, m = len(x), sum(x) / len(x)
    square = [(v - m) ** 2 for v in x]
    slope = sum((i - (n - 1) / 2) * (v - m) for i, v in enumerate(x)) / sum((i - (n - 1) / 2) ** 2 for i in range(n))
    flat = len(set(x)) == 1
    first, second = np.mean(square[: n // 2]), np.mean(square[n // 2 :])
    lag = 0 if flat else sum((a - m) * (b - m) for a, b in zip(x, x[1:])) / sum(square)
    out = [m, 0 if flat else np.std(x), min(x), max(x), slope, 1 if flat or first == 0 else second / first, lag, max(x) - min(x)]
    out += [sorted(x)[int((n - 1) * q + 0.5)] for q in (0.1, 0.25, 0.5, 0.75, 0.9)]
    for i in range(16):
        part = x[(n - 6) * i // 16 :][:7]
        out += [np.mean(part), np.std(part)]
    return np.array(out)


def test_similar_periods_equal_a_search_of_all(spark, monkeypatch):
    monkeypatch.setattr(periods, "BLOCK", 32)
    rng, length = np.random.default_rng(2), 24
    data = {"a": 10 * np.sin(np.arange(150) / 5) + rng.normal(size=150), "b": rng.normal(size=60), "c": np.full(80, 3.0), "d": rng.normal(size=47), "e": np.zeros(50)}
    rows = [(s, t, float(x)) for s, v in data.items() for t, x in zip(_hours(len(v)), v)]
    got = periods.similar_periods(spark.createDataFrame(rows, "s string, t timestamp, v double"), "s", "t", "v", length)
    want = {}
    for s, x in data.items():
        v = [_description(list(map(float, x[i : i + length]))) for i in range(len(x) - length + 1)]
        v = [u / np.linalg.norm(u) if u.any() else u for u in v]
        for i in range(length, len(v)):
            taken = []
            for j in sorted(range(i - length + 1), key=lambda j: (-round(v[i] @ v[j], 9), j)):
                if len(taken) < 3 and all(abs(j - o) >= length for o in taken):
                    taken.append(j)
            want |= {(s, i, r): (j, v[i] @ v[j]) for r, j in enumerate(taken, 1)}
    found = {(r.s, round((r.start - START).total_seconds() / 3600), r["rank"]): (round((r.match_start - START).total_seconds() / 3600), r.similarity) for r in got.collect()}
    assert found.keys() == want.keys()
    assert all(found[k][0] == want[k][0] and abs(found[k][1] - want[k][1]) < 1e-9 for k in want)
