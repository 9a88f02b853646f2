"""Running totals against plain Python, with a group that spans many tasks."""

import random

from pyspark.sql import functions as F

from vesper.operators.running import running


def test_running_totals_of_hot_and_small_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.choice([None, *range(9)])) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, v long").repartition(5)
    got = running(df, ["k"], ["t"], {"n": ("sum", F.lit(1)), "s": ("sum", F.col("v")), "m": ("max", F.col("v")), "x": ("bit_xor", F.col("v"))})
    want, state = set(), {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        n, s, m, x = state.get(k, (0, None, None, None))
        if v is not None:
            s, m, x = (s or 0) + v, max(m or 0, v), (x or 0) ^ v
        state[k] = (n + 1, s, m, x)
        want.add((k, t, v, *state[k]))
    assert {tuple(r) for r in got.collect()} == want
    assert running(df.limit(0), ["k"], ["t"], {"n": ("sum", F.lit(1))}).count() == 0


def test_one_order_for_all_rows(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("t"))
    assert running(df, [], ["t"], {"n": ("sum", F.lit(1))}).filter("n <> t + 1").count() == 0
