"""Mixing the sources of a corpus to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / size of the source`` times. The whole
part of that number is certain. The fraction is a probability of one more copy, and the
fractions of a source are rounded together, not one by one: two documents trade mass
until one of them has probability 0 or 1, and the other goes on to the next trade. A trade
moves as many words from one document as it gives to the other, so the words taken from
a source stay what they should be, up to the one document that is left over. Trades go from
long documents to short ones, so that document is a short one.

A source is dealt into chunks by a hash of the ids. Each chunk leaves one document with a
fraction; these are chunked again and trade with each other, level by level, until a source
has a single chunk, which settles all it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesper.llm.text import utf8
from vesper.session import materialize

#: Documents that trade in one task.
CHUNK = 2_000
#: Probabilities this near to 0 or 1 count as reached; they come from rounding errors.
TINY = 1e-9
#: A source gives at most this many times its size.
MAX_REPEATS = 3


def sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, row): words of each document's whole text (null: 0), and a hash of
    the text that tells apart rows which share a doc_id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size = [len(t.split()) for t in utf8(b["text"])]
            yield pa.record_batch({"doc_id": b["doc_id"], "source": b["source"], "size": pa.array(size, pa.int64()), "row": b["row"]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("row"))
    return rows.mapInArrow(count, "doc_id long, source string, size long, row long")


def targets(by_source: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row a source.

    Sources in code-point order, null last, get ``weights`` in turn. Together they should
    give ``share`` of all words. A source gives at most ``MAX_REPEATS`` times its size; what it
    cannot give, the others share by weight. The sources that reach their limit first are
    those with the least size for their weight, so one pass in that order settles all.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    limited = by_source.withColumn("weight", turn).withColumn("limit", F.col("source_size") * float(MAX_REPEATS))
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = limited.withColumn("level", left / F.sum("weight").over(after))
    #: Words for each unit of weight, once all sources at their limit are set aside.
    settled = level.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
    return settled.select("source", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))


def trade(docs: pd.DataFrame, seed: int, last: bool = False) -> pd.DataFrame:
    """Round the probabilities ``p`` of documents with the given ``size``; at most one stays
    between 0 and 1. Each document's expected ``p`` and the total of size * p are kept.

    With ``last``, that one is rounded too, and shorter documents make up for the words.
    """
    docs = docs.sort_values(["size", "doc_id", "row"], ascending=[False, True, True], ignore_index=True)
    p, size = docs["p"].tolist(), docs["size"].tolist()
    draws = [xxhash.xxh64_intdigest(f"{d}:{r}", seed) / 2**64 for d, r in zip(docs["doc_id"], docs["row"], strict=True)]
    a = None
    for b in range(len(p)):
        if not TINY < p[b] < 1 - TINY:
            p[b] = round(p[b])
            continue
        if a is None:
            a = b
            continue
        up = min((1 - p[a]) * size[a], p[b] * size[b])  # words that can go from b to a
        down = min(p[a] * size[a], (1 - p[b]) * size[b])  # and from a to b
        moved = up if draws[b] * (up + down) < down else -down
        p[a] += moved / size[a]
        p[b] -= moved / size[b]
        open_a, open_b = TINY < p[a] < 1 - TINY, TINY < p[b] < 1 - TINY
        if not open_a:
            p[a] = round(p[a])
        if not open_b:
            p[b] = round(p[b])
        a = a if open_a else b if open_b else None
    if last and a is not None:
        nearest = round(p[a])
        off, p[a] = (p[a] - nearest) * size[a], nearest
        for b in range(len(p)):  # longest first
            if b != a and size[b] <= abs(off) and p[b] == (off < 0):
                p[b] = 1 - p[b]
                off -= size[b] if off > 0 else -size[b]
    docs["p"] = [float(x) for x in p]
    return docs


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, seed: int = 1) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, row) for every row of ``docs``
    (doc_id, source, text).

    ``copies`` is how often the mix holds the document. Null texts have size 0 and are held
    once if their source's share is at least its size, else not at all. Rows that share a
    doc_id are documents of their own; exact repeats of a row get the same number. The
    same rows, weights and seed give the same mix on any cluster.
    """
    sized = materialize(sizes(docs), "mix-sizes")
    aims = materialize(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share), "mix-targets")
    aims = aims.withColumnRenamed("source", "_source")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = F.least(wanted, F.lit(float(MAX_REPEATS)))
    whole = F.floor(wanted + TINY)
    all_docs = sized.join(aims, sized["source"].eqNullSafe(aims["_source"])).drop("_source").withColumn("whole", whole)
    open_docs = all_docs.filter("size > 0").dropDuplicates(["doc_id", "row", "source"]).select("source", "doc_id", "row", "size", F.greatest(wanted - whole, F.lit(0.0)).alias("p"))

    def chunked(rows: DataFrame, level: int) -> DataFrame:
        """Trade within chunks of each source. A source's only chunk settles all its documents."""
        columns = rows.columns
        count = rows.groupBy("source").agg(F.ceil(F.count("*") / CHUNK).alias("_chunks")).withColumnRenamed("source", "_source")
        dealt = rows.join(count, rows["source"].eqNullSafe(count["_source"])).drop("_source")
        chunk = F.pmod(F.xxhash64("doc_id", "row", F.lit(level)), "_chunks")
        traded = dealt.withColumn("_chunk", chunk).groupBy("source", "_chunk").applyInPandas(
            lambda pdf: trade(pdf, seed + level, pdf["_chunks"].iloc[0] == 1)[columns], rows.schema
        )
        return materialize(traded, f"mix-level-{level}")

    done, level = None, 0
    while True:
        traded = chunked(open_docs, level)
        settled = traded.filter("p in (0, 1)")
        done = settled if done is None else done.union(settled)
        open_docs, level = traded.filter("p not in (0, 1)"), level + 1
        if open_docs.isEmpty():
            break
    done = done.select("doc_id", "row", "source", "p")
    keys = [all_docs[c].eqNullSafe(done[c]) for c in ("doc_id", "row", "source")]
    joined = all_docs.join(done, keys, "left")
    return joined.select(
        all_docs["doc_id"], all_docs["source"], "size", "source_size", "target", (F.col("whole") + F.coalesce("p", F.lit(0.0))).cast("long").alias("copies"), all_docs["row"]
    )


def repeat_to_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` as often as the mix holds them, with their own columns only."""
    plan = mix(docs, weights, share, seed).filter("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_from"), F.col("row").alias("_row"), F.col("copies").alias("_copies"))
    # exact repeats of a row have the same number
    plan = plan.dropDuplicates(["_id", "_from", "_row"])
    packed = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("from"), F.xxhash64(F.col("text").cast("string")).alias("row"), F.struct(*docs.columns).alias("doc")
    )
    held = packed.join(plan, (F.col("row") == F.col("_row")) & F.col("id").eqNullSafe(F.col("_id")) & F.col("from").eqNullSafe(F.col("_from")))
    return held.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select("doc.*")
