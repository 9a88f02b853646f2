"""Running totals over rows in one global order, for groups of any size.

A window function puts each group into one task. Here the rows are dealt out by ranges of
their order, so a group with most of the rows is spread over many tasks, and what its earlier
tasks hold is added afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesper.session import materialize

#: For each kind of total: the aggregate function, and how two totals make one.
KINDS = {
    "sum": (F.sum, lambda a, b: a + b),
    "max": (F.max, F.greatest),
    "bit_xor": (F.bit_xor, lambda a, b: a.bitwiseXOR(b)),
}


def running(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], totals: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """``df`` with running totals of each group, the row itself included.

    ``totals`` gives each new column its kind (``sum``, ``max`` or ``bit_xor``) and what it adds
    up. Rows of a group that are equal in ``order`` go to one task and take any order, so ``order``
    should tell rows apart. An empty ``group`` means one order for all rows. Null group keys are a
    group. Nulls add nothing; before the first value a total is null. The names ``_task``,
    ``_group`` and those that start with ``_before_`` are taken.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    key = F.struct(F.lit(0).alias("all"), *group)
    dealt = materialize(df.repartitionByRange(*group, *order).withColumn("_task", F.spark_partition_id()), "running").withColumn("_group", key)
    upto = Window.partitionBy("_task", "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = dealt.withColumns({name: KINDS[kind][0](value).over(upto) for name, (kind, value) in totals.items()})

    # Only the first and the last group of a task can have rows in other tasks: two rows a task.
    ends = dealt.groupBy("_task").agg(F.array(F.min("_group"), F.max("_group")).alias("_group")).withColumn("_group", F.explode("_group")).distinct()
    held = dealt.join(F.broadcast(ends), ["_task", "_group"]).groupBy("_task", "_group").agg(*(KINDS[kind][0](value).alias(f"_before_{name}") for name, (kind, value) in totals.items()))
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("_task", "_group", *(KINDS[kind][0](f"_before_{name}").over(earlier).alias(f"_before_{name}") for name, (kind, _) in totals.items()))

    def both(name: str, kind: str) -> Column:
        here, past = F.col(name), F.col(f"_before_{name}")
        return F.when(past.isNull(), here).when(here.isNull(), past).otherwise(KINDS[kind][1](here, past))

    joined = within.join(F.broadcast(before), ["_task", "_group"], "left")
    return joined.select(*df.columns, *(both(name, kind).alias(name) for name, (kind, _) in totals.items()))
