"""Documents that contain passages of benchmark items, by a prefix-filtered exact join.

A window is ten consecutive words of an item, or the whole of a shorter item. A document that holds
a window holds each of its words, so it is enough to look where the window's rarest word occurs:
words are ranked by their counts over the whole corpus and each window joins by its rarest. Where
the word occurs, its place in the window fixes where the window would start; it must start and
end inside the document, its second-rarest word must be in place, and then all words are compared.

Windows are few beside documents, so they are broadcast in blocks of a bounded number of bytes and
the corpus is read in place. A larger benchmark takes more blocks, not larger ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesper.llm.text import lower_ascii
from vesper.session import materialize

WINDOW = 10
#: Characters of window words that are broadcast at a time.
BLOCK_CHARS = 8_000_000
#: Everything in ASCII that is neither a digit nor a lower-case letter.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN), "")


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item, words): the distinct windows of every item (item_id, text). Items without an id
    go by the name "null"; items without words have no window."""
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), item_words(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (size - 1), F.lit(1)))
    return named.filter(F.size("all") > 0).select("item", "all", F.explode(starts).alias("at")).select("item", F.slice("all", F.col("at"), F.lit(size)).alias("words")).distinct()


def _located(found: DataFrame, counts: DataFrame) -> DataFrame:
    """Windows with the places (from 0) of their rarest and second-rarest words."""
    each = found.select("item", "words", F.posexplode("words").alias("place", "word")).join(counts, "word", "left")
    ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place")))
    return each.groupBy("item", "words").agg(ranked.alias("r")).select(
        "item", "words", F.col("r")[0]["place"].alias("first"), F.coalesce(F.get("r", F.lit(1))["place"], F.col("r")[0]["place"]).alias("second")
    )


def matches(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, row, start, end, item): every place where a document holds a window.

    ``row`` is a hash of the text, which tells apart rows that share a doc_id.
    """
    found = materialize(windows(items, size), "benchmark-windows")
    chars = found.agg(F.sum(F.length(F.array_join("words", " ")))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), item_words(F.col("text")).alias("all"))
    # the outer form keeps Spark from splitting each text twice to test for words first
    spread = texts.select("doc_id", "row", "all", F.posexplode_outer("all").alias("at", "word"))

    vocabulary = found.select(F.explode("words").alias("word")).distinct()
    parts = [vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(blocks)) == i) for i in range(blocks)]
    counted = [texts.select(F.explode_outer("all").alias("word")).join(F.broadcast(v), "word").groupBy("word").agg(F.count("*").alias("n")) for v in parts]
    located = materialize(_located(found, reduce(DataFrame.union, counted)), "benchmark-anchors").withColumn("key", F.get("words", F.col("first")))

    def hits(block: DataFrame) -> DataFrame:
        start = F.col("at") - F.col("first")
        inside = (start >= 0) & (start + F.size("words") <= F.size("all"))
        same = (F.get("all", start + F.col("second")) == F.get("words", F.col("second"))) & (F.slice("all", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
        return spread.join(F.broadcast(block), (F.col("word") == F.col("key")) & inside & same).select(
            "doc_id", "row", start.alias("start"), (start + F.size("words")).alias("end"), "item"
        )

    return reduce(DataFrame.union, [hits(located.filter(F.pmod(F.xxhash64("words", "item"), F.lit(blocks)) == i)) for i in range(blocks)])


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every row of ``docs``.

    ``n_hit`` counts the words inside any window, ``n_items`` the items they come from, and the
    digest is that of the items' ids, sorted as strings and comma-joined. Null and empty texts have
    no words. Repeated rows each get their row.
    """
    found = materialize(matches(docs, items, size), "benchmark-hits")
    spans = found.groupBy("doc_id", "row", "start").agg(F.max("end").alias("end"))
    before = F.max("end").over(Window.partitionBy("doc_id", "row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.withColumn("new", F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0)))
    hit = fresh.groupBy("doc_id", "row").agg(F.sum("new").alias("n_hit"))
    named = found.groupBy("doc_id", "row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    both = hit.join(named, hit["doc_id"].eqNullSafe(named["doc_id"]) & (hit["row"] == named["row"])).select(hit["doc_id"].alias("_id"), hit["row"].alias("_row"), "n_hit", "items")

    sized = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), F.size(item_words(F.col("text"))).cast("long").alias("n_words"))
    joined = sized.join(both, sized["doc_id"].eqNullSafe(both["_id"]) & (F.col("row") == F.col("_row")), "left")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join(items_found, ","), "UTF-8"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item."""
    found = materialize(matches(docs, items, size).select(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_row"]), "left_anti")
