"""FIFO lot matching and MACD against plain loops over small built fills and bars."""

import datetime as dt
from collections import deque

import numpy as np

from vesper.operators import market as M

T0 = dt.datetime(2025, 1, 1)


def fifo(fills):
    out = []
    books = {}
    for fid, acct, sym, ts, side, qty, price, fee in sorted(fills, key=lambda f: (f[3], f[0])):
        side = side.strip().lower()
        if qty == 0 or side not in ("buy", "sell"):
            continue
        unit_fee = (fee or 0.0) / qty
        book = books.setdefault((acct, sym), deque())
        if side == "buy":
            book.append([fid, qty, price, unit_fee])
            continue
        left = qty
        while left > 1e-12 and book:
            lot = book[0]
            take = min(left, lot[1])
            out.append((fid, lot[0], take, take * (price - lot[2]) - take * unit_fee - take * lot[3]))
            lot[1] -= take
            left -= take
            if lot[1] <= 1e-12:
                book.popleft()
        if left > 1e-12:
            out.append((fid, None, left, None))
    return out


def test_fifo_matches_loop(spark):
    rng = np.random.default_rng(11)
    fills = []
    for i in range(120):
        acct = "a" if i % 3 else "b"
        sym = "X" if i % 2 else "Y"
        # odd rows: mixed-case sides with spaces, zero quantities, null fees
        side = [" Buy", "sell ", "BUY", "Sell", "buy"][int(rng.integers(5))]
        qty = float(rng.integers(0, 6))
        fee = None if i % 7 == 0 else round(float(rng.uniform(0, 2)), 2)
        fills.append((i, acct, sym, T0 + dt.timedelta(minutes=int(rng.integers(0, 50))), side, qty, round(float(rng.uniform(90, 110)), 2), fee))
    df = spark.createDataFrame(fills, "fill_id bigint, account string, symbol string, ts timestamp, side string, qty double, price double, fee double")
    got = sorted(
        ((r.sell_fill_id, r.buy_fill_id, round(r.qty, 9), None if r.gain is None else round(r.gain, 6)) for r in M.match_lots_fifo(df).collect()),
        key=repr,
    )
    want = sorted(((s, b, round(q, 9), None if g is None else round(g, 6)) for s, b, q, g in fifo(fills)), key=repr)
    assert got == want


def seeded_ema(x, p):
    out = [None] * len(x)
    if len(x) < p:
        return out
    a = 2 / (p + 1)
    e = sum(x[:p]) / p
    out[p - 1] = e
    for i in range(p, len(x)):
        e = a * x[i] + (1 - a) * e
        out[i] = e
    return out


def test_macd_matches_loop(spark):
    rng = np.random.default_rng(5)
    closes = (100 + np.cumsum(rng.normal(size=80))).round(3).tolist()
    rows = [("S", T0 + dt.timedelta(hours=i), c, c, c, c, 1) for i, c in enumerate(closes)]
    rows.append(rows[10])  # a repeated bar
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint")
    got = {r.ts: r for r in M.macd(M.clean_bars(bars)).collect()}
    e12, e26 = seeded_ema(closes, 12), seeded_ema(closes, 26)
    line = [None if b is None else a - b for a, b in zip(e12, e26)]
    start = 25
    sig = [None] * start + seeded_ema(line[start:], 9)
    for i, ts in enumerate(T0 + dt.timedelta(hours=j) for j in range(len(closes))):
        r = got[ts]
        if line[i] is None:
            assert r.macd is None
        else:
            assert abs(r.macd - line[i]) < 1e-9
        if sig[i] is None:
            assert r.signal is None
        else:
            assert abs(r.signal - sig[i]) < 1e-9
        cross = None
        if i > 0 and sig[i] is not None and sig[i - 1] is not None:
            prev, cur = line[i - 1] - sig[i - 1], line[i] - sig[i]
            cross = "up" if prev <= 0 < cur else ("down" if prev > 0 >= cur else None)
        assert r.cross == cross, (i, r.cross, cross)
