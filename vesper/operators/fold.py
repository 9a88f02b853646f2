"""Recurrences over long series: a state carried along each key's sorted rows.

Where no window function expresses a recurrence, a task reads its sorted rows in batches and passes
each key's next rows to that key's own function, which keeps what it needs. Memory follows that state
and the batch, not the series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame


def fold(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], start: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """Rows that ``start()``'s function returns for each key's rows, in ``order``.

    For each key, ``start`` is called once. What it returns is then called with the key's next rows,
    as often as there are batches, and returns rows of ``schema``.
    """
    key = list(key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, step = None, None
        for b in batches:
            if b.empty:
                continue
            cuts = (b[key].ne(b[key].shift()) & ~(b[key].isna() & b[key].shift().isna())).any(axis=1)
            cuts.iloc[0] = False
            for _, rows in b.groupby(cuts.cumsum().to_numpy(), sort=False):
                now = tuple(None if pd.isna(x) else x for x in rows[key].iloc[0])
                if step is None or now != at:
                    at, step = now, start()
                yield step(rows)

    return df.repartition(*key).sortWithinPartitions(*key, *order).mapInPandas(run, schema)
