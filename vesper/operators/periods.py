"""Similar periods of a series: every window of rows against all earlier ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Periods that one task looks up, and those it compares at a time.
BLOCK, STRIP = 2048, 64
#: Sorted values, as shares of a period, and windows whose mean and deviation describe its course.
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
WINDOWS, WIDTH = 16, 7


def describe(x: np.ndarray, length: int) -> np.ndarray:
    """A vector for each window of ``length`` values: level, spread, trend, change of spread, memory,
    range, quantiles and course. Equal windows have equal vectors."""
    w = np.lib.stride_tricks.sliding_window_view(x, length)
    out = np.empty((len(w), 8 + len(QUANTILES) + 2 * WINDOWS))
    at = np.arange(length) - (length - 1) / 2
    starts = [(length - WIDTH + 1) * i // WINDOWS for i in range(WINDOWS)]
    for i in range(0, len(w), BLOCK):
        v = np.ascontiguousarray(w[i : i + BLOCK])
        mean, low, high = v.mean(axis=1), v.min(axis=1), v.max(axis=1)
        off = np.where((low == high)[:, None], 0.0, v - mean[:, None])
        square = off**2
        all_, first, second = square.sum(axis=1), square[:, : length // 2].mean(axis=1), square[:, length // 2 :].mean(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(first > 0, second / first, 1.0)
            lag1 = np.where(all_ > 0, (off[:, :-1] * off[:, 1:]).sum(axis=1) / all_, 0.0)
        ranked = np.sort(v, axis=1)[:, [int((length - 1) * q + 0.5) for q in QUANTILES]]
        short = np.stack([v[:, s : s + WIDTH] for s in starts], axis=1)
        course = np.stack([short.mean(axis=2), short.std(axis=2)], axis=2).reshape(len(v), -1)
        out[i : i + BLOCK] = np.column_stack([mean, np.sqrt(all_ / length), low, high, off @ at / (at @ at), ratio, lag1, high - low, ranked, course])
    return out


def best_apart(similar: np.ndarray, last: np.ndarray, length: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, values) of each row's ``k`` greatest entries up to ``last``, any two ``length`` apart.

    Where fewer fit, the value is minus infinity. Ties go to the earlier place.
    """
    places = np.arange(similar.shape[1])
    left = np.where(places <= last[:, None], similar, -np.inf)
    found = []
    for _ in range(k):
        at = left.argmax(axis=1)
        found.append((at, left[np.arange(len(left)), at]))
        left[np.abs(places - at[:, None]) < length] = -np.inf
    return tuple(np.stack(x, axis=1) for x in zip(*found, strict=True))


def similar_periods(series: DataFrame, key: str, time: str, value: str, length: int = 168, k: int = 3) -> DataFrame:
    """(key, start, rank, match_start, similarity): the ``k`` most similar earlier periods of each period.

    A period is any ``length`` successive rows of a key. Its matches end before it starts and share no
    row with each other; the most similar is taken first. Similarity is the cosine of the periods'
    descriptions. Keys with fewer rows than two periods have no matches. A long series is looked up
    in blocks of periods, each with the rows before it.
    """
    by_time = Window.partitionBy(key).orderBy(time)
    rows = series.select(key, time, value).withColumns({"_i": F.row_number().over(by_time) - 1, "_n": F.count("*").over(Window.partitionBy(key))})
    first = F.greatest(F.lit(0), F.ceil((F.col("_i") - length + 2) / BLOCK) - 1).cast("int")
    last = F.floor((F.col("_n") - length) / BLOCK).cast("int")
    dealt = rows.filter((F.col("_n") >= 2 * length) & (first <= last)).withColumn("_block", F.explode(F.sequence(first, last)))

    def look_up(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_i")
        v = describe(pdf[value].to_numpy(float), length)
        size = np.linalg.norm(v, axis=1, keepdims=True)
        v = np.divide(v, size, out=np.zeros_like(v), where=size > 0)
        times, parts = pdf[time].to_numpy(), []
        for at in range(max(length, group[1] * BLOCK), len(v), STRIP):
            ids = np.arange(at, min(at + STRIP, len(v)))
            # rounding errors must not decide between equal periods
            near = np.round(v[ids] @ v[: ids[-1] - length + 1].T, 12)
            places, values = best_apart(near, ids - length, length, k)
            row, rank = np.nonzero(values > -np.inf)
            parts.append(pd.DataFrame({key: group[0], "start": times[ids[row]], "rank": rank + 1, "match_start": times[places[row, rank]], "similarity": values[row, rank]}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=[key, "start", "rank", "match_start", "similarity"])

    kind = series.schema[key].dataType.simpleString()
    return dealt.groupBy(key, "_block").applyInPandas(look_up, f"{key} {kind}, start timestamp, rank int, match_start timestamp, similarity double")
