"""Market-series measures over many instruments and accounts.

Windows do the per-symbol work (moving averages, Bollinger bands, RSI, returns,
drawdown groups). Lot matching uses the identity that FIFO matched quantity after
event t is M_t = S_t + min(0, min_{j<=t}(B_j - S_j)) for cumulative buys B and sells S,
so sells and buys become intervals on one axis and slices come from a sorted merge of
their end points -- windows again, with no per-lot Python loop.
"""

from __future__ import annotations

from bisect import insort
from collections import deque
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesper.operators.fold import fold
from vesper.operators.series import Holt


def clean_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, ts) with a close."""
    return bars.dropDuplicates(["symbol", "ts"]).filter(F.col("close").isNotNull())


def indicators(bars: DataFrame, sma_n: int = 20, rsi_n: int = 14, k: float = 2.0) -> DataFrame:
    """SMA, Bollinger bands (population std) and simple-mean RSI; null during warm-up."""
    w = Window.partitionBy("symbol").orderBy("ts")
    b = bars.withColumn("_rn", F.row_number().over(w)).withColumn("_d", F.col("close") - F.lag("close").over(w))
    fr = w.rowsBetween(-(sma_n - 1), 0)
    fr_r = w.rowsBetween(-(rsi_n - 1), 0)
    sma = F.when(F.col("_rn") >= sma_n, F.avg("close").over(fr))
    sd = F.stddev_pop("close").over(fr)
    gain = F.avg(F.greatest(F.col("_d"), F.lit(0.0))).over(fr_r)
    loss = F.avg(F.greatest(-F.col("_d"), F.lit(0.0))).over(fr_r)
    rsi = F.when(F.col("_rn") >= rsi_n + 1, F.when(loss == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + gain / loss)))
    return b.select(
        "symbol",
        "ts",
        sma.alias("sma20"),
        F.when(F.col("_rn") >= sma_n, F.avg("close").over(fr) + k * sd).alias("upper"),
        F.when(F.col("_rn") >= sma_n, F.avg("close").over(fr) - k * sd).alias("lower"),
        rsi.alias("rsi14"),
    )


def _seeded_ema(x: np.ndarray, p: int) -> np.ndarray:
    """EMA with alpha 2/(p+1), seeded at element p by the mean of the first p values."""
    out = np.full(len(x), np.nan)
    if len(x) < p:
        return out
    a = 2.0 / (p + 1)
    e = float(np.mean(x[:p]))
    out[p - 1] = e
    for i in range(p, len(x)):
        e = a * x[i] + (1 - a) * e
        out[i] = e
    return out


def _macd_group(fast: int, slow: int, sig: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        x = pdf["close"].to_numpy(dtype=float)
        m = _seeded_ema(x, fast) - _seeded_ema(x, slow)
        s = np.full(len(x), np.nan)
        start = slow - 1
        if len(x) > start:
            s[start:] = _seeded_ema(m[start:], sig)
        diff = m - s
        cross = [None] * len(x)
        for i in range(1, len(x)):
            if np.isfinite(diff[i]) and np.isfinite(diff[i - 1]):
                if diff[i - 1] <= 0 < diff[i]:
                    cross[i] = "up"
                elif diff[i - 1] > 0 >= diff[i]:
                    cross[i] = "down"
        return pd.DataFrame(
            {
                "symbol": pdf["symbol"].to_numpy(),
                "ts": pdf["ts"].to_numpy(),
                "macd": np.where(np.isfinite(m), m, np.nan),
                "signal": s,
                "cross": cross,
            }
        ).replace({np.nan: None})

    return run


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, sig: int = 9) -> DataFrame:
    """MACD line, signal line and crossovers per symbol.

    Each group is one symbol's bar series, whose length is bounded by the time span.
    """
    return bars.select("symbol", "ts", "close").groupBy("symbol").applyInPandas(
        _macd_group(fast, slow, sig), "symbol string, ts timestamp, macd double, signal double, cross string"
    )


def returns(bars: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("ts")
    return bars.withColumn("r", F.col("close") / F.lag("close").over(w) - 1.0).filter(F.col("r").isNotNull())


def risk_metrics(bars: DataFrame, days: int = 252, level: float = 0.95) -> DataFrame:
    """n, annualised volatility and Sharpe, historical VaR and CVaR per symbol."""
    r = returns(bars)
    wn = Window.partitionBy("symbol")
    r = r.withColumn("_i", F.row_number().over(Window.partitionBy("symbol").orderBy("r")) - 1).withColumn(
        "_n", F.count("*").over(wn)
    )
    idx = F.floor(F.lit(1.0 - level) * F.col("_n"))
    r = r.withColumn("_v", F.max(F.when(F.col("_i") == idx, F.col("r"))).over(wn))
    agg = r.groupBy("symbol").agg(
        F.count("*").alias("n"),
        F.stddev_samp("r").alias("_sd"),
        F.avg("r").alias("_mu"),
        F.first("_v").alias("_var"),
        F.avg(F.when(F.col("r") <= F.col("_v"), F.col("r"))).alias("_cv"),
    )
    sq = float(np.sqrt(days))
    return agg.select(
        "symbol",
        F.col("n").cast("bigint"),
        (F.col("_sd") * sq).alias("volatility"),
        F.when(F.col("_sd") > 0, F.col("_mu") / F.col("_sd") * sq).alias("sharpe"),
        (-F.col("_var")).alias("var95"),
        (-F.col("_cv")).alias("cvar95"),
    )


def drawdowns(bars: DataFrame) -> DataFrame:
    """Recovered falls from a running peak of close: peak and recovery time, depth, bars.

    ``bars`` is the length in bars elapsed from the peak to the recovery bar.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    prev_max = F.max("close").over(w.rowsBetween(Window.unboundedPreceding, -1))
    b = bars.withColumn("_peak", prev_max.isNull() | (F.col("close") >= prev_max))
    b = b.withColumn("_g", F.sum(F.col("_peak").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = b.groupBy("symbol", "_g").agg(
        F.min("ts").alias("peak_ts"),
        F.min_by("close", "ts").alias("_pk"),
        F.min("close").alias("_low"),
        F.count("*").alias("bars"),
    )
    wg = Window.partitionBy("symbol").orderBy("_g")
    g = g.withColumn("recovery_ts", F.lead("peak_ts").over(wg))
    return g.filter((F.col("bars") > 1) & F.col("recovery_ts").isNotNull()).select(
        "symbol",
        "peak_ts",
        "recovery_ts",
        ((F.col("_pk") - F.col("_low")) / F.col("_pk")).alias("depth"),
        F.col("bars").cast("bigint"),
    )


def match_lots_fifo(fills: DataFrame, eps: float = 1e-9) -> DataFrame:
    """FIFO lot matching per (account, symbol): one row per (sell, buy) slice with qty
    and gain net of both fills' pro-rata fees; unmatched sell quantity gives a row
    with a null buy and a null gain."""
    key = ["account", "symbol"]
    f = fills.withColumn("side", F.lower(F.trim("side"))).filter(
        (F.col("qty") != 0) & F.col("side").isin("buy", "sell")
    ).withColumn("_fee_u", F.coalesce(F.col("fee"), F.lit(0.0)) / F.col("qty"))
    w = Window.partitionBy(*key).orderBy("ts", "fill_id")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    is_buy = F.col("side") == "buy"
    f = f.withColumn("B", F.sum(F.when(is_buy, F.col("qty")).otherwise(0.0)).over(run)).withColumn(
        "S", F.sum(F.when(~is_buy, F.col("qty")).otherwise(0.0)).over(run)
    )
    f = f.withColumn("M", F.col("S") + F.least(F.lit(0.0), F.min(F.col("B") - F.col("S")).over(run)))
    f = f.withColumn("M_prev", F.coalesce(F.lag("M").over(w), F.lit(0.0)))
    sells = f.filter(~is_buy)
    buys = f.filter(is_buy)
    ends = sells.filter(F.col("M") - F.col("M_prev") > eps).select(
        *key, F.col("M").alias("pos"), F.col("fill_id").alias("_sell"), F.lit(None).cast("bigint").alias("_buy")
    ).unionByName(buys.select(*key, F.col("B").alias("pos"), F.lit(None).cast("bigint").alias("_sell"), F.col("fill_id").alias("_buy")))
    pts = ends.groupBy(*key, "pos").agg(F.max("_sell").alias("_sell"), F.max("_buy").alias("_buy"))
    wp = Window.partitionBy(*key).orderBy("pos")
    ahead = wp.rowsBetween(0, Window.unboundedFollowing)
    seg = (
        pts.withColumn("_lo", F.coalesce(F.lag("pos").over(wp), F.lit(0.0)))
        .withColumn("_s", F.first("_sell", ignorenulls=True).over(ahead))
        .withColumn("_b", F.first("_buy", ignorenulls=True).over(ahead))
        .filter(F.col("_s").isNotNull() & F.col("_b").isNotNull() & (F.col("pos") - F.col("_lo") > eps))
    )
    slices = seg.groupBy(F.col("_s").alias("sell_fill_id"), F.col("_b").alias("buy_fill_id")).agg(
        F.sum(F.col("pos") - F.col("_lo")).alias("qty")
    )
    sp = sells.select(F.col("fill_id").alias("sell_fill_id"), F.col("price").alias("_sp"), F.col("_fee_u").alias("_sf"))
    bp = buys.select(F.col("fill_id").alias("buy_fill_id"), F.col("price").alias("_bp"), F.col("_fee_u").alias("_bf"))
    matched = slices.join(sp, "sell_fill_id").join(bp, "buy_fill_id").select(
        "sell_fill_id",
        "buy_fill_id",
        "qty",
        (F.col("qty") * (F.col("_sp") - F.col("_bp")) - F.col("qty") * F.col("_sf") - F.col("qty") * F.col("_bf")).alias("gain"),
    )
    short = sells.withColumn("_u", F.col("qty") - (F.col("M") - F.col("M_prev"))).filter(F.col("_u") > eps).select(
        F.col("fill_id").alias("sell_fill_id"),
        F.lit(None).cast("bigint").alias("buy_fill_id"),
        F.col("_u").alias("qty"),
        F.lit(None).cast("double").alias("gain"),
    )
    return matched.unionByName(short)


def prediction_intervals(bars: DataFrame, coverage: float = 0.95, warmup: int = 500, recent: int = 100, rate: float = 0.005) -> DataFrame:
    """An interval around the forecast of each close, which adapts towards holding ``coverage`` of them.

    The forecast is Holt's level and trend after the bar before. Its half width is a quantile of
    the absolute errors of all earlier forecasts of the symbol. Where too few of the last ``recent``
    closes lay inside, the next quantile is higher, else lower. The first ``warmup`` errors give no row. A
    task keeps one number for each earlier bar of a symbol.
    """

    def start():
        holt, scores, inside, alpha = Holt(), [], deque(maxlen=recent), 1 - coverage

        def step(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal alpha
            out = []
            for ts, close in zip(rows["ts"], rows["close"].tolist(), strict=True):
                forecast = holt.forecast()
                if forecast is not None:
                    n = len(scores)
                    if n >= warmup:
                        width = scores[min(ceil((1 - alpha) * (n + 1)) - 1, n - 1)]
                        lower, upper = forecast - width, forecast + width
                        inside.append(lower <= close <= upper)
                        share = sum(inside) / len(inside)
                        out.append((rows["symbol"].iloc[0], ts, forecast, lower, upper, alpha, inside[-1], share))
                        alpha = min(0.2, max(0.001, alpha + rate * (share - coverage)))
                    insort(scores, abs(close - forecast))
                holt.add(close)
            return pd.DataFrame(out, columns=["symbol", "ts", "prediction", "lower", "upper", "alpha", "covered", "coverage"])

        return step

    schema = "symbol string, ts timestamp, prediction double, lower double, upper double, alpha double, covered boolean, coverage double"
    return fold(bars.select("symbol", "ts", "close"), ["symbol"], ["ts"], start, schema)
