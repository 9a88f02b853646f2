"""Vector, keyword and hybrid search jobs over the logged searches and the valid points.

Every job reads the landed tables, derives its queries and corpus with Spark and runs
the exact block-grid join of :mod:`vesper.operators.knn` or the BM25 join of
:mod:`vesper.operators.text`. Outputs rank from 1 with ties broken by smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vesper.functions import vectors as V
from vesper.functions.payload import compile_filter, parsed_metadata
from vesper.operators.attention import hyperbolic_centroids as curved_centroids
from vesper.operators.knn import knn_join, range_join, similarity_self_join, softmax_denominators
from vesper.operators.text import bm25_doc_weights, bm25_top, build_bm25_index, tokens
from vesper.plans import inputs
from vesper.session import broadcast_if_small, new_table_path
from vesper.sources.tables import read_table

DOCS = "docs_main"


def _docs_queries(spark: SparkSession, base: str) -> DataFrame:
    return inputs.vector_queries(spark, base).filter(F.col("collection") == DOCS)


def _docs_points(spark: SparkSession, base: str, extra=()) -> DataFrame:
    return inputs.valid_points(spark, base, tuple(extra)).filter(F.col("collection") == DOCS)


def exact_knn_search_log(spark: SparkSession, base: str) -> DataFrame:
    """Exact k nearest valid points of each logged search's collection, by its metric.

    Output: query_id, rank, point_id, distance (ties by smaller point_id).
    """
    q = inputs.vector_queries(spark, base)
    c = inputs.valid_points(spark, base)
    return knn_join(q, c, k="k", metric_col="metric", groups=["collection"])


def temporal_search(spark: SparkSession, base: str) -> DataFrame:
    """What was known when a search was logged, and what came after it.

    For each search and direction, the k points of highest cosine similarity among those updated up
    to its time (past) or from then on (future), put in order of similarity and nearness in time.
    """
    q, c = inputs.vector_queries(spark, base), inputs.stored_points(spark, base)
    asked, updated = F.unix_micros("ts"), F.unix_micros("updated_at")
    ranges = {"past": (F.lit(-(1 << 63)), asked), "future": (asked, F.lit((1 << 63) - 1))}
    found = [
        knn_join(q, c, k="k", metric="cosine", groups=["collection"], query_range=r, corpus_at=updated).withColumn("direction", F.lit(d)) for d, r in ranges.items()
    ]
    timed = found[0].union(found[1]).join(q.select("query_id", "ts"), "query_id").join(c.select("point_id", "updated_at"), "point_id")
    seconds = F.floor(F.abs(updated - asked) / 1_000_000)
    scored = timed.withColumn("similarity", 1.0 - F.col("distance")).withColumn("score", 0.5 * F.col("similarity") + 0.25 / (1 + seconds))
    w = Window.partitionBy("query_id", "direction").orderBy(F.col("score").desc(), "point_id")
    return scored.select("query_id", "direction", F.row_number().over(w).cast("int").alias("rank"), "point_id", "similarity", "score")


# --- payload filters ------------------------------------------------------------------


def distinct_filters(df: DataFrame, col: str = "filter", max_filters: int = 100_000) -> list[str]:
    """The distinct filter texts of a query table (a small set of query templates).

    Only distinct texts reach the driver, where they are compiled to expressions; a
    table with more than ``max_filters`` distinct filters is refused, not truncated.
    """
    rows = df.select(col).filter(F.col(col).isNotNull()).distinct().limit(max_filters + 1).collect()
    if len(rows) > max_filters:
        raise ValueError(f"more than {max_filters} distinct filters; compile them in batches")
    return sorted(r[0] for r in rows)


def _compile_or_false(text: str):
    """An unparsable or malformed filter text passes nothing."""
    try:
        return compile_filter(text, "_meta")
    except (ValueError, TypeError, AttributeError, KeyError):
        return F.lit(False)


def with_filter_passes(points: DataFrame, filters: list[str], as_ids: bool, chunk: int = 256) -> DataFrame:
    """Add ``_passes``: the filters (texts, or their 64-bit ids) each point passes."""
    p = points.withColumn("_meta", parsed_metadata("metadata"))
    items = [F.when(_compile_or_false(f), F.lit(f)) for f in filters]
    if not items:
        arr = F.array().cast("array<string>")
    else:
        parts = [F.array(*items[i : i + chunk]) for i in range(0, len(items), chunk)]
        arr = F.filter(parts[0] if len(parts) == 1 else F.concat(*parts), lambda x: x.isNotNull())
    if as_ids:
        arr = F.transform(arr, lambda x: F.xxhash64(x))
    return p.withColumn("_passes", arr).drop("_meta")


def tenant_filtered_knn(spark: SparkSession, base: str) -> DataFrame:
    """Exact k nearest points within the query's collection and tenant whose metadata
    passes the query's filter (filter applied before ranking)."""
    q = inputs.vector_queries(spark, base)
    filters = distinct_filters(q)
    pts = with_filter_passes(inputs.valid_points(spark, base, ("metadata",)), filters, as_ids=True)
    q = q.withColumn("_fid", F.when(F.col("filter").isNotNull(), F.xxhash64("filter")))
    return knn_join(
        q,
        pts,
        k="k",
        metric_col="metric",
        groups=["collection", "tenant"],
        query_filter="_fid",
        corpus_passes="_passes",
    )


def payload_filter(spark: SparkSession, base: str) -> DataFrame:
    """(filter, point_id) for every distinct logged filter and valid point passing it."""
    log = inputs.logged_queries(spark, base)
    filters = distinct_filters(log)
    pts = with_filter_passes(inputs.valid_points(spark, base, ("metadata",)), filters, as_ids=False)
    return pts.select(F.explode("_passes").alias("filter"), "point_id")


# --- keyword search -------------------------------------------------------------------


def bm25_index(spark: SparkSession, base: str, write: bool = False, docs: DataFrame | None = None):
    """BM25 postings, document lengths and corpus statistics over valid point bodies, or those of ``docs``."""
    docs = docs or inputs.valid_points(spark, base, ("body",))
    postings, lengths, stats = build_bm25_index(docs, "point_id", "body", min_bytes=2)
    if not write:
        return postings, lengths, stats
    out = []
    for name, df in (("bm25_postings", postings), ("bm25_doc_lengths", lengths), ("bm25_stats", stats)):
        path = new_table_path(spark, name)
        df.write.mode("overwrite").parquet(path)
        out.append(spark.read.parquet(path))
    return tuple(out)


def bm25_search(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 positive BM25 scores of valid point bodies for each logged query text."""
    postings, lengths, stats = bm25_index(spark, base, write=True)
    q = inputs.logged_queries(spark, base).filter(F.col("query_text").isNotNull())
    top = bm25_top(q, bm25_doc_weights(postings, lengths, stats), 10)
    return top.select("query_id", "rank", F.col("doc_id").alias("point_id"), "score")


def sparse_bm25(spark: SparkSession, base: str) -> DataFrame:
    """As ``bm25_search``, with a query as the set of its words: repeating one changes nothing."""
    postings, lengths, stats = bm25_index(spark, base, write=True)
    q = inputs.logged_queries(spark, base).filter(F.col("query_text").isNotNull())
    top = bm25_top(q, bm25_doc_weights(postings, lengths, stats), 10, count_repeats=False)
    return top.select("query_id", "rank", F.col("doc_id").alias("point_id"), "score")


#: Queries of a block in hybrid retrieval. Each keeps hundreds of rows, so blocks are small and meet the corpus in few parts.
DEEP_BLOCK_ROWS = 2048


def _branches(spark: SparkSession, base: str, depth: int = 10):
    """(queries, vector branch, keyword branch, keyword index) for hybrid retrieval.

    Vector: the depth*k nearest valid points of the query's collection. Keyword: the
    depth*k best positive BM25 matches among valid points of the same collection.
    """
    lq = inputs.logged_queries(spark, base).filter(F.col("k") > 0)
    pts = inputs.stored_points(spark, base, ("body",))
    vec = knn_join(
        lq.filter(F.col("valid_vector")), pts, k=F.col("k") * depth, metric_col="metric", groups=["collection"], query_block_rows=DEEP_BLOCK_ROWS
    ).select("query_id", "point_id", F.col("rank").alias("vector_rank"), "distance")
    index = postings, lengths, stats = bm25_index(spark, base, write=True, docs=pts)
    tq = lq.filter(F.col("query_text").isNotNull())
    weights = bm25_doc_weights(postings, lengths, stats).join(
        pts.select(F.col("point_id").alias("doc_id"), "collection"), "doc_id"
    )
    kw = bm25_top(tq, weights, F.col("k") * depth, groups=["collection"], query_block_rows=4 * DEEP_BLOCK_ROWS).select(
        "query_id", F.col("doc_id").alias("point_id"), F.col("rank").alias("keyword_rank"), "score"
    )
    return lq, vec, kw, index


def _side_by_side(vec: DataFrame, kw: DataFrame, v: str, k: str) -> DataFrame:
    """(query_id, point_id, v, k): both branches' values of each candidate, null where a branch lacks it.

    Both lists already lie together by query, and grouping leaves them there. A join would shuffle them again.
    """
    both = vec.select("query_id", "point_id", v).unionByName(kw.select("query_id", "point_id", k), allowMissingColumns=True)
    return both.groupBy("query_id", "point_id").agg(F.max(v).alias(v), F.max(k).alias(k))


def _final_top(fused: DataFrame, lq: DataFrame, score: str) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col(score).desc(), F.col("point_id"))
    return (
        fused.join(lq.select("query_id", "k"), "query_id")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= F.col("k"))
    )


def hybrid_search_rrf(spark: SparkSession, base: str) -> DataFrame:
    """Reciprocal rank fusion (1/(60 + rank)) of the vector and keyword branches."""
    lq, vec, kw, _ = _branches(spark, base)
    both = _side_by_side(vec, kw, "vector_rank", "keyword_rank")
    rrf = F.coalesce(1.0 / (60.0 + F.col("vector_rank")), F.lit(0.0)) + F.coalesce(
        1.0 / (60.0 + F.col("keyword_rank")), F.lit(0.0)
    )
    out = _final_top(both.withColumn("rrf_score", rrf), lq, "rrf_score")
    return out.select(
        "query_id",
        "rank",
        "point_id",
        "rrf_score",
        F.col("vector_rank").cast("int").alias("vector_rank"),
        F.col("keyword_rank").cast("int").alias("keyword_rank"),
    )


def _normalised_branches(vec: DataFrame, kw: DataFrame) -> DataFrame:
    """Min-max normalise each branch per query (range floor 1e-6); distances inverted."""
    wq = Window.partitionBy("query_id")
    v = vec.withColumn(
        "v",
        F.lit(1.0)
        - (F.col("distance") - F.min("distance").over(wq))
        / F.greatest(F.max("distance").over(wq) - F.min("distance").over(wq), F.lit(1e-6)),
    ).select("query_id", "point_id", "v")
    k = kw.withColumn(
        "kw",
        (F.col("score") - F.min("score").over(wq))
        / F.greatest(F.max("score").over(wq) - F.min("score").over(wq), F.lit(1e-6)),
    ).select("query_id", "point_id", "kw")
    return _side_by_side(v, k, "v", "kw").fillna(0.0, subset=["v", "kw"])


def linear_fuse(spark: SparkSession, base: str, alpha: float = 0.5) -> DataFrame:
    """Fixed-weight blend alpha*vector + (1-alpha)*keyword of normalised branch scores."""
    lq, vec, kw, _ = _branches(spark, base)
    both = _normalised_branches(vec, kw)
    fused = both.withColumn("score", F.lit(alpha) * F.col("v") + F.lit(1.0 - alpha) * F.col("kw"))
    return _final_top(fused, lq, "score").select("query_id", "rank", "point_id", "score")


def adaptive_alpha(queries: DataFrame, idf: DataFrame) -> DataFrame:
    """(query_id, alpha): the weight of the vector score, from how well words can serve the query.

    Keywords earn trust by the share of the query's terms that the corpus has, times how rare
    those terms are on average (1 for a term of a single document, near 0 for one of nearly
    all). alpha is 1 less that trust: a query of rare names relies on keywords, one of common or unknown
    words on its vector. Without a valid vector alpha is 0.
    """
    top = F.broadcast(idf.agg(F.max("idf").alias("_top")))
    terms = queries.select("query_id", F.explode(F.array_distinct(tokens("query_text", 1))).alias("term"))
    known = terms.join(idf.join(top, F.lit(True)).select("term", (F.col("idf") / F.col("_top")).alias("rarity")), "term", "left")
    trust = known.groupBy("query_id").agg((F.sum(F.coalesce("rarity", F.lit(0.0))) / F.count("*")).alias("trust"))
    alpha = F.when(F.col("valid_vector"), 1.0 - F.coalesce("trust", F.lit(0.0))).otherwise(0.0)
    return queries.join(trust, "query_id", "left").select("query_id", alpha.alias("alpha"))


def adaptive_fuse(spark: SparkSession, base: str) -> DataFrame:
    """Blend normalised vector and keyword scores with a per-query weight that follows how rare
    the query's words are."""
    lq, vec, kw, (postings, _, stats) = _branches(spark, base)
    st = stats.select(F.lit(0).alias("_one"), "n_docs")
    idf = (
        postings.groupBy("term")
        .agg(F.count("*").alias("df"))
        .withColumn("_one", F.lit(0))
        .join(F.broadcast(st), "_one")
        .select("term", F.log((F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5) + 1.0).alias("idf"))
    )
    alpha = adaptive_alpha(lq, idf)
    both = _normalised_branches(vec, kw).join(alpha, "query_id")
    fused = both.withColumn("score", F.col("alpha") * F.col("v") + (1.0 - F.col("alpha")) * F.col("kw"))
    return _final_top(fused, lq, "score").select("query_id", "rank", "point_id", "score", "alpha")


# --- evaluation and training data -----------------------------------------------------


def logged_recall(spark: SparkSession, base: str) -> DataFrame:
    """Per collection: recall of the logged result ids against the exact neighbours."""
    q = inputs.vector_queries(spark, base).filter(F.col("k") >= 1)
    truth = exact_knn_search_log(spark, base)
    res = q.select("query_id", "collection", "k", "latency_ms", "clicked_ids", F.slice("result_ids", 1, F.col("k")).alias("_res"))
    per = (
        truth.join(res, "query_id")
        .groupBy("query_id", "collection", "k", "latency_ms", "clicked_ids")
        .agg(
            F.count("*").alias("_truth"),
            F.sum(F.when(F.array_contains(F.col("_res"), F.col("point_id")), 1).otherwise(0)).alias("_hit"),
        )
        .withColumn("recall", F.col("_hit") / F.least(F.col("k"), F.col("_truth")))
    )
    return per.groupBy("collection").agg(
        F.count("*").alias("queries"),
        F.avg("recall").alias("mean_recall"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.avg(F.when(F.size("clicked_ids") > 0, 1.0).otherwise(0.0)).alias("click_rate"),
    )


def mine_hard_negatives(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The n nearest unclicked valid points of the collection for each clicked search."""
    q = inputs.vector_queries(spark, base).filter(F.size("clicked_ids") > 0)
    pts = inputs.valid_points(spark, base)
    near = knn_join(
        q, pts, k=F.lit(n) + F.size(F.array_distinct("clicked_ids")), metric_col="metric", groups=["collection"]
    )
    clicked = q.select("query_id", F.explode("clicked_ids").alias("point_id")).distinct()
    kept = near.join(clicked, ["query_id", "point_id"], "left_anti")
    w = Window.partitionBy("query_id").orderBy("distance", "point_id")
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "query_id", "rank", "point_id", "distance"
    )


def conformal_threshold(spark: SparkSession, base: str, alpha: float = 0.1) -> DataFrame:
    """Distance threshold per collection at coverage 1 - alpha, from clicked points.

    Scores: exact distances from each clicked search to its clicked valid points.
    Threshold: the sorted score at zero-based index min(ceil((1-alpha)(n+1)), n-1).
    """
    q = inputs.vector_queries(spark, base).filter(F.size("clicked_ids") > 0)
    pts = inputs.valid_points(spark, base)
    pairs = q.select("query_id", "collection", "metric", "query_vector", F.explode("clicked_ids").alias("point_id")).join(
        pts.select("point_id", "collection", "vector"), ["point_id", "collection"]
    )
    scores = pairs.select("collection", V.distance_by_metric_column("metric", "query_vector", "vector").alias("score"))
    w = Window.partitionBy("collection").orderBy("score")
    wn = Window.partitionBy("collection")
    ranked = scores.withColumn("_i", F.row_number().over(w) - 1).withColumn("n", F.count("*").over(wn))
    idx = F.least(F.ceil(F.lit(1.0 - alpha) * (F.col("n") + 1)), F.col("n") - 1)
    return ranked.filter(F.col("_i") == idx).select("collection", F.col("n").cast("bigint").alias("n"), F.col("score").alias("threshold"))


def relevant_points(spark: SparkSession, base: str) -> DataFrame:
    """(query_id, point_id) of the pairs that any rater graded 1 or more."""
    return read_table(spark, base, "judgments").filter("grade >= 1").select("query_id", "point_id").distinct()


def conformal_search(spark: SparkSession, base: str, alpha: float = 0.1) -> DataFrame:
    """All points within a distance that holds 1 - alpha of the judged relevant points.

    The distance is set per collection from its judged pairs, so a query gets as many points as
    are plausible: few where the store has a close answer, none where it has nothing near.
    """
    q, pts = inputs.vector_queries(spark, base), inputs.stored_points(spark, base)
    pairs = relevant_points(spark, base).join(q.select("query_id", "collection", "metric", "query_vector"), "query_id").join(
        pts.select("point_id", "collection", "vector"), ["point_id", "collection"]
    )
    scores = pairs.select("collection", V.distance_by_metric_column("metric", "query_vector", "vector").alias("score"))
    n = scores.groupBy("collection").agg(F.count("*").alias("n"))
    place = F.least(F.ceil(F.lit(1.0 - alpha) * (F.col("n") + 1)), F.col("n") - 1) + 1
    ranked = scores.withColumn("_i", F.row_number().over(Window.partitionBy("collection").orderBy("score")))
    limits = ranked.join(n, "collection").filter(F.col("_i") == place).select("collection", F.col("score").alias("threshold"))
    limited = q.join(limits, "collection")
    return range_join(limited, pts, radius="threshold", metric_col="metric", groups=["collection"])


def judged_quality(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of logged and of exact results against raters' judgments.

    Where exact search does well and the log does not, the index is at fault; where both do badly,
    the embeddings are.
    """
    relevant = relevant_points(spark, base)
    q = inputs.vector_queries(spark, base).filter("k >= 1").join(relevant, "query_id", "left_semi")
    logged = q.select("query_id", F.explode(F.array_distinct(F.slice("result_ids", 1, F.col("k")))).alias("point_id"))
    exact = knn_join(q, inputs.valid_points(spark, base), k="k", metric_col="metric", groups=["collection"]).select("query_id", "point_id")
    results = logged.withColumn("source", F.lit("logged")).union(exact.withColumn("source", F.lit("exact")))
    hits = results.join(relevant.withColumn("_hit", F.lit(1)), ["query_id", "point_id"], "left").groupBy("query_id", "source").agg(
        F.count("*").alias("_results"), F.count("_hit").alias("_hits")
    )
    asked = q.select("query_id", "collection", F.explode(F.array(F.lit("logged"), F.lit("exact"))).alias("source"))
    each = asked.join(relevant.groupBy("query_id").agg(F.count("*").alias("_relevant")), "query_id").join(hits, ["query_id", "source"], "left")
    found = F.coalesce("_hits", F.lit(0))
    return each.groupBy("collection", "source").agg(
        F.count("*").alias("queries"), F.avg(found / F.coalesce("_results", F.lit(1))).alias("precision"), F.avg(found / F.col("_relevant")).alias("recall")
    )


def soft_search(spark: SparkSession, base: str, k: int = 10, temperature: float = 0.1) -> DataFrame:
    """Top-k softmax weights exp(cos/T) / sum over all docs_main points of exp(cos/T)."""
    q = _docs_queries(spark, base)
    pts = inputs.stored_points(spark, base, collection=DOCS)
    top = knn_join(q, pts, k=k, metric="cosine", groups=["collection"])
    den = softmax_denominators(q, pts, temperature=temperature, groups=["collection"])
    return top.join(den, "query_id").select(
        "query_id",
        "rank",
        "point_id",
        (F.exp(((F.lit(1.0) - F.col("distance")) - 1.0) / temperature) / F.col("denominator")).alias("weight"),
    )


def rag_context(
    spark: SparkSession, base: str, k: int = 5, min_relevance: float = 0.7, max_tokens: int = 4096
) -> DataFrame:
    """Numbered, token-capped context of the most relevant point bodies per query.

    Candidates: top k docs_main neighbours, or as many as the search asked for, with relevance (1 - distance) >= min_relevance,
    kept in rank order while the running token sum (UTF-8 bytes // 4) stays within budget.
    """
    q = _docs_queries(spark, base)
    pts = inputs.stored_points(spark, base, ("body",), DOCS)
    top = knn_join(q, pts, k=k, metric="cosine", groups=["collection"]).join(q.select("query_id", F.col("k").alias("_asked")), "query_id")
    top = top.filter(((F.lit(1.0) - F.col("distance")) >= min_relevance) & (F.col("rank") <= F.col("_asked")))
    docs = top.join(pts.select("point_id", "body"), "point_id").withColumn(
        "_tok", F.floor(F.octet_length("body") / 4).cast("bigint")
    )
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    kept = docs.withColumn("_cum", F.sum("_tok").over(w)).filter(F.col("_cum") <= max_tokens)
    wi = Window.partitionBy("query_id").orderBy("rank")
    kept = kept.withColumn("_i", F.row_number().over(wi))
    agg = kept.groupBy("query_id").agg(
        F.count("*").cast("int").alias("passages"),
        F.sum("_tok").cast("bigint").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("_i", F.concat(F.lit("["), F.col("_i").cast("string"), F.lit("] "), F.col("body")).alias("line")))).alias("_l"),
    )
    return agg.select("query_id", "passages", "tokens", F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("context"))


def _mmr_group(k: int, lam: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["distance", "point_id"]).reset_index(drop=True)
        n = len(pdf)
        qid = int(pdf["query_id"].iloc[0])
        if k >= n:
            return pd.DataFrame({"query_id": qid, "rank": np.arange(1, n + 1, dtype=np.int32), "point_id": pdf["point_id"].to_numpy()})
        vecs = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["vector"]])
        norms = np.linalg.norm(vecs, axis=1)
        den = np.outer(norms, norms)
        with np.errstate(divide="ignore", invalid="ignore"):
            sim = np.where(den == 0, 0.0, (vecs @ vecs.T) / np.where(den == 0, 1.0, den))
        rel = 1.0 - pdf["distance"].to_numpy()
        ids = pdf["point_id"].to_numpy()
        picked: list[int] = []
        left = list(range(n))
        while len(picked) < k and left:
            best, best_score = None, None
            for j in left:
                ms = max((sim[j, p] for p in picked), default=0.0)
                sc = lam * rel[j] - (1.0 - lam) * ms
                if best is None or sc > best_score or (sc == best_score and ids[j] < ids[best]):
                    best, best_score = j, sc
            picked.append(best)
            left.remove(best)
        return pd.DataFrame({"query_id": qid, "rank": np.arange(1, len(picked) + 1, dtype=np.int32), "point_id": ids[picked]})

    return run


def mmr_rerank(spark: SparkSession, base: str, k: int = 10, lam: float = 0.5) -> DataFrame:
    """Maximal marginal relevance over each docs_main query's 2k nearest candidates.

    Each group is one query's 2k candidates, so the Python step is bounded.
    """
    q = _docs_queries(spark, base)
    pts = inputs.stored_points(spark, base, collection=DOCS)
    cand = knn_join(q, pts, k=2 * k, metric="cosine", groups=["collection"]).join(
        pts.select("point_id", "vector"), "point_id"
    )
    return cand.groupBy("query_id").applyInPandas(_mmr_group(k, lam), "query_id bigint, rank int, point_id bigint")


# --- self joins and category assignment ------------------------------------------------


def knn_graph(spark: SparkSession, base: str, k: int = 5, epsilon: float = 1.0) -> DataFrame:
    """Directed k-nearest-neighbour graph of valid docs_main points (cosine), weight 1/d."""
    pts = inputs.stored_points(spark, base, collection=DOCS)
    q = pts.select("collection", F.col("point_id").alias("src"), F.col("vector").alias("qv"))
    near = knn_join(q, pts, k=k + 1, metric="cosine", groups=["collection"], qid="src", qvec="qv")
    others = near.filter(F.col("src") != F.col("point_id"))
    w = Window.partitionBy("src").orderBy("distance", "point_id")
    top = others.withColumn("_r", F.row_number().over(w)).filter((F.col("_r") <= k) & (F.col("distance") <= epsilon))
    return top.select(
        "src",
        F.col("point_id").alias("dst"),
        "distance",
        F.when(F.col("distance") == 0, F.lit(1.0)).otherwise(1.0 / F.col("distance")).alias("weight"),
    )


def similarity_join(spark: SparkSession, base: str, threshold: float = 0.98) -> DataFrame:
    """All pairs a < b of valid docs_main points with cosine similarity >= threshold."""
    pts = inputs.stored_points(spark, base, collection=DOCS)
    return similarity_self_join(pts, threshold=threshold, groups=["collection"])


def vector_mean(df: DataFrame, keys: list[str], vec: str = "vector") -> DataFrame:
    """Element-wise mean vector per key (a JVM aggregate with map-side partials)."""
    m = df.groupBy(*keys).agg(Summarizer.mean(array_to_vector(F.col(vec))).alias("_m"))
    return m.select(*keys, vector_to_array("_m").alias("centroid"))


def nearest_category(spark: SparkSession, base: str) -> DataFrame:
    """Nearest category centroid of each valid point (collection metric, ties by name)."""
    pts = inputs.valid_points(spark, base)
    cent = vector_mean(pts.filter(F.col("category").isNotNull()), ["collection", "category"])
    cent = cent.withColumn(
        "_cat_id", F.row_number().over(Window.partitionBy("collection").orderBy("category")).cast("bigint")
    )
    near = knn_join(
        pts, cent, k=1, metric_col="metric", groups=["collection"], qid="point_id", qvec="vector", cid="_cat_id", cvec="centroid"
    )
    # category ids count from 1 inside each collection, so they join with the collection
    return (
        near.join(pts.select("point_id", "collection"), "point_id")
        .join(broadcast_if_small(cent.select("_cat_id", "collection", "category")), ["_cat_id", "collection"])
        .select("point_id", F.col("category").alias("nearest"), "distance")
    )


# --- alternative geometries and compressed forms ---------------------------------------


def hyperbolic_knn(spark: SparkSession, base: str, k: int = 10, scale: float = 0.5) -> DataFrame:
    """Poincare-ball neighbours of docs_main queries after scaling vectors by 0.5."""
    q = _docs_queries(spark, base).withColumn("query_vector", V.scale("query_vector", scale))
    pts = _docs_points(spark, base).withColumn("vector", V.scale("vector", scale))
    return knn_join(q, pts, k=k, metric="poincare", groups=["collection"])


def hyperbolic_centroids(spark: SparkSession, base: str, scale: float = 0.5) -> DataFrame:
    """Centre of each category of docs_main points in the Poincare ball, with their spread around it."""
    pts = _docs_points(spark, base).filter(F.col("category").isNotNull()).withColumn("vector", V.scale("vector", scale))
    return curved_centroids(pts, "category", "vector")


def sparse_top(vec: str, nnz: int) -> F.Column:
    """Dense copy keeping the nnz largest magnitudes (ties by lower index), zero elsewhere."""
    v = F.col(vec)
    ranked = F.array_sort(
        F.transform(v, lambda x, i: F.struct((-F.abs(x.cast("double"))).alias("m"), i.alias("i")))
    )
    keep = F.transform(F.slice(ranked, 1, nnz), lambda s: s["i"])
    return F.transform(v, lambda x, i: F.when(F.array_contains(keep, i), x.cast("double")).otherwise(F.lit(0.0)))


def sparse_search(spark: SparkSession, base: str, k: int = 10, nnz: int = 8) -> DataFrame:
    """Top-k sparse dot products (8 largest magnitudes of each vector), docs_main.

    The sparse dot equals the dense dot of the zero-filled sparse forms, so the exact
    block join scores it with matrix products.
    """
    q = _docs_queries(spark, base).withColumn("query_vector", sparse_top("query_vector", nnz))
    pts = _docs_points(spark, base).withColumn("vector", sparse_top("vector", nnz))
    top = knn_join(q, pts, k=k, metric="dot", groups=["collection"])
    return top.select("query_id", "rank", "point_id", (F.lit(0.0) - F.col("distance")).alias("dot"))


def binary_rerank_search(spark: SparkSession, base: str, k: int = 10, factor: int = 4) -> DataFrame:
    """Hamming shortlist of k*factor over sign bits, then exact L2 rerank (docs_main)."""
    q = _docs_queries(spark, base)
    pts = _docs_points(spark, base)
    short = knn_join(q, pts, k=k * factor, metric="sign_hamming", groups=["collection"])
    cand = short.join(q.select("query_id", "query_vector"), "query_id").join(pts.select("point_id", "vector"), "point_id")
    scored = cand.withColumn("l2", V.l2("query_vector", "vector"))
    w = Window.partitionBy("query_id").orderBy("l2", "point_id")
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "point_id", F.col("l2").alias("distance"))
    )
