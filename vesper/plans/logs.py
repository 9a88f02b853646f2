"""Jobs over search and event logs: routing, preference pairs, successors and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesper.operators import quantize as Q
from vesper.operators.knn import knn_join
from vesper.plans import inputs
from vesper.session import materialize
from vesper.sources.tables import read_table


def agent_metrics(log: DataFrame) -> DataFrame:
    """Per agent: mean latency, success rate (non-null success), mean quality (non-null)."""
    return log.groupBy("agent_id").agg(
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.avg(F.col("success").cast("double")).alias("success_rate"),
        F.avg("quality").alias("mean_quality"),
        F.count("*").alias("queries"),
    )


def agent_route(spark: SparkSession, base: str) -> DataFrame:
    """For each logged search, the active agent with the best mean quality per cost."""
    log = read_table(spark, base, "search_log").dropDuplicates(["query_id"])
    m = agent_metrics(log)
    agents = read_table(spark, base, "agents").filter(F.col("active"))
    cand = agents.join(m, "agent_id").filter(F.col("mean_quality").isNotNull()).select(
        "agent_id", (F.col("mean_quality") / F.col("cost_per_call")).alias("value")
    )
    best = cand.withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("value").desc(), "agent_id"))
    ).filter(F.col("_r") == 1).select(F.lit(0).alias("_one"), "agent_id", "value")
    return log.select("query_id", F.lit(0).alias("_one")).join(F.broadcast(best), "_one").select(
        "query_id", "agent_id", "value"
    )


def preference_pairs(spark: SparkSession, base: str, min_gap: float = 0.1) -> DataFrame:
    """The i-th best and i-th worst logged search of each agent by quality, i <= n/2."""
    log = read_table(spark, base, "search_log").dropDuplicates(["query_id"]).filter(F.col("quality").isNotNull())
    wn = Window.partitionBy("agent_id")
    best = Window.partitionBy("agent_id").orderBy(F.col("quality").desc(), "query_id")
    worst = Window.partitionBy("agent_id").orderBy(F.col("quality").asc(), "query_id")
    r = log.select(
        "agent_id",
        "query_id",
        "quality",
        F.row_number().over(best).alias("_b"),
        F.row_number().over(worst).alias("_w"),
        F.count("*").over(wn).alias("_n"),
    )
    chosen = r.filter(F.col("_b") <= F.floor(F.col("_n") / 2)).select(
        "agent_id", F.col("_b").alias("i"), F.col("query_id").alias("chosen"), F.col("quality").alias("_qc")
    )
    rejected = r.filter(F.col("_w") <= F.floor(F.col("_n") / 2)).select(
        "agent_id", F.col("_w").alias("i"), F.col("query_id").alias("rejected"), F.col("quality").alias("_qr")
    )
    p = chosen.join(rejected, ["agent_id", "i"]).withColumn("gap", F.col("_qc") - F.col("_qr"))
    return p.filter(F.col("gap") >= min_gap).select("agent_id", F.col("i").cast("int"), "chosen", "rejected", "gap")


def next_event_type(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The most frequent successor types of each event type within users' sessions.

    The successor is the next event of the same user by (ts, event_id, event_type). Events without
    a user belong to no session. A pair where either type is null is not counted, so an event
    without a type breaks the chain.
    """
    ev = read_table(spark, base, "events").filter(F.col("user_id").isNotNull())
    w = Window.partitionBy("user_id").orderBy("ts", "event_id", "event_type")
    pairs = ev.select("event_type", F.lead("event_type").over(w).alias("next_type")).filter(
        F.col("next_type").isNotNull() & F.col("event_type").isNotNull()
    )
    c = pairs.groupBy("event_type", "next_type").agg(F.count("*").alias("count"))
    r = Window.partitionBy("event_type").orderBy(F.col("count").desc(), "next_type")
    return c.withColumn("rank", F.row_number().over(r).cast("int")).filter(F.col("rank") <= top).select(
        "event_type", "rank", "next_type", "count"
    )


def query_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Query patterns with the search parameters that their queries used (see ``learn_patterns``)."""
    return learn_patterns(inputs.vector_queries(spark, base))[1]


def learn_patterns(
    q: DataFrame, per_collection: int = 8, min_queries: int = 3, min_confidence: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """(centres, patterns): k-means of the query vectors of each collection, and for each pattern the
    upper-median k and ef_search (values that were logged), mean latency and a confidence.

    Confidence is how tight the pattern is beside the others of its collection, 1 / (1 + its
    spread / their mean spread), times n / (n + 5), which discounts patterns of few queries.
    Patterns with fewer than ``min_queries`` queries or a low confidence are pruned."""
    n = F.count("*").over(Window.partitionBy("collection"))
    sized = q.withColumn("_k", F.least(F.lit(per_collection), n))
    centres, assign, _ = Q.lloyd(sized, k=F.col("_k"), max_iter=20, groups=["collection"], id_col="query_id", vec="query_vector")
    j = assign.join(q.select("query_id", "k", "ef_search", "latency_ms"), "query_id")
    agg = j.groupBy("collection", F.col("cluster").alias("pattern")).agg(
        F.count("*").alias("queries"),
        F.expr("-percentile_disc(0.5) WITHIN GROUP (ORDER BY -k)").alias("_k"),
        F.expr("-percentile_disc(0.5) WITHIN GROUP (ORDER BY -ef_search)").alias("_ef"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.avg(F.col("distance") * F.col("distance")).alias("_var"),
    )
    usual = F.avg("_var").over(Window.partitionBy("collection"))
    tight = 1.0 / (1.0 + F.when(usual > 0, F.col("_var") / usual).otherwise(0.0))
    conf = tight * F.col("queries") / (F.col("queries") + 5.0)
    out = agg.select(
        "collection",
        "pattern",
        F.col("queries").cast("bigint"),
        F.col("_k").cast("int").alias("k"),
        F.col("_ef").cast("int").alias("ef_search"),
        "mean_latency_ms",
        conf.alias("confidence"),
    )
    return centres, out.filter((F.col("queries") >= min_queries) & (F.col("confidence") >= min_confidence))


def recommend_search_params(spark: SparkSession, base: str, near: int = 3) -> DataFrame:
    """Search effort for each logged query from the patterns most like it.

    Of the ``near`` patterns of its collection that are nearest to the query, the one with the most
    ``support`` (confidence, discounted by distance) decides: its usual ef_search, raised to the query's
    own k, as a search must keep that many candidates. Queries of a collection without patterns get nulls.
    """
    q = inputs.vector_queries(spark, base)
    centres, patterns = learn_patterns(q)
    learned = materialize(patterns.filter(F.col("ef_search").isNotNull()).join(centres.withColumnRenamed("cluster", "pattern"), ["collection", "pattern"]), "query-patterns")
    close = knn_join(q, learned, k=near, metric="euclidean", groups=["collection"], cid="pattern", cvec="centroid")
    usual = learned.select("collection", "pattern", F.col("ef_search").alias("_ef"), "mean_latency_ms", "confidence")
    rated = close.join(q.select("query_id", "collection"), "query_id").join(usual, ["collection", "pattern"]).withColumn("support", F.col("confidence") / (1 + F.col("distance")))
    best = rated.groupBy("query_id").agg(F.max(F.struct("support", -F.col("pattern"), "pattern", "_ef", "mean_latency_ms")).alias("b"))
    return q.join(best, "query_id", "left").select(
        "query_id", "collection", F.col("b.pattern").alias("pattern"), F.greatest("b._ef", F.when(F.col("b._ef").isNotNull(), F.col("k"))).alias("ef_search"),
        F.col("b.mean_latency_ms").alias("expected_latency_ms"), F.col("b.support").alias("support"),
    )
