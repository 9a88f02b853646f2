"""Allow and block web addresses by rules, and by what addresses under those rules look like.

Rules decide the addresses they fit. They also label them, and two variable-order Markov models
of characters are counted from all labelled addresses, one for allowed and one for blocked ones.
Any other address gets the mean log-likelihood ratio of its characters, and is allowed from a
threshold up that separates held-out labelled addresses best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesper.llm.text import lower_ascii
from vesper.session import materialize

#: Characters that precede the one predicted, at most.
ORDER = 4
#: One labelled address in this many serves to set the threshold, not to count.
HELD_OUT = 5
#: Characters a model expects to be possible.
ALPHABET = 128.0

Rule = tuple[str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, both null if none does.

    A rule is a verdict and a host followed by the start of a path, such as
    ``("block", "example.org/es/")``. It fits the host and all its subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """A row for each character of ``url``, and one for its end: the character after its context."""
    padded = F.concat(F.lit("\x02" * ORDER), "url", F.lit("\x03"))
    each = urls.select(*keep, padded.alias("_p"), F.explode(F.sequence(F.lit(1), F.length("url") + 1)).alias("_i"))
    return each.select(*keep, F.substring("_p", F.col("_i"), F.lit(ORDER + 1)).alias("gram"))


def _ratios(seen: DataFrame, wanted: DataFrame) -> DataFrame:
    """(gram, ratio): log-likelihood ratio, allowed to blocked, of each wanted gram's last character.

    ``seen`` has (gram, allowed, blocked) counts. Each order's estimate is blended with that of the
    next shorter context by the number of different characters seen after the context.
    """
    shorter = F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("n")
    ends = seen.select("allowed", "blocked", "gram", shorter).select("allowed", "blocked", F.expr("right(gram, n)").alias("end"))
    counts = ends.groupBy("end").agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    contexts = counts.groupBy(F.expr("left(end, length(end) - 1)").alias("context"), F.length("end").alias("size")).agg(
        F.sum("a").alias("na"), F.sum("b").alias("nb"), F.sum((F.col("a") > 0).cast("long")).alias("ta"), F.sum((F.col("b") > 0).cast("long")).alias("tb")
    )
    asked = wanted.select("gram", shorter).select("gram", "n", F.expr("right(gram, n)").alias("end"), F.expr("left(right(gram, n), n - 1)").alias("context"))
    joined = asked.join(counts, "end", "left").join(contexts.drop("size"), "context", "left")
    steps = F.sort_array(F.collect_list(F.struct("n", *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("a", "b", "na", "nb", "ta", "tb")))))

    def blend(p: Column, s: Column, count: str, total: str, kinds: str) -> Column:
        return F.when(s[total] > 0, (s[count] + s[kinds] * p) / (s[total] + s[kinds])).otherwise(p)

    start = F.struct(F.lit(1 / ALPHABET).alias("p"), F.lit(1 / ALPHABET).alias("q"))
    folded = F.aggregate("steps", start, lambda acc, s: F.struct(blend(acc["p"], s, "a", "na", "ta").alias("p"), blend(acc["q"], s, "b", "nb", "tb").alias("q")), lambda acc: F.log(acc["p"] / acc["q"]))
    return joined.groupBy("gram").agg(steps.alias("steps")).select("gram", folded.alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """The score from which up allowing is right most often for held-out addresses of both
    verdicts, each verdict weighing the same: half-way between two scores, to two decimals."""
    bins = scores.groupBy(F.round("score", 2).alias("cut")).agg(F.sum((F.col("verdict") == "allow").cast("double")).alias("a"), F.sum((F.col("verdict") == "block").cast("double")).alias("b"))
    everything = Window.partitionBy(F.lit(0))
    above, below = everything.orderBy(F.desc("cut")), everything.orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)
    right = F.sum("a").over(above) / F.greatest(F.sum("a").over(everything), F.lit(1.0)) + F.coalesce(F.sum("b").over(below), F.lit(0.0)) / F.greatest(F.sum("b").over(everything), F.lit(1.0))
    lower = F.coalesce(F.lag("cut").over(everything.orderBy("cut")), F.col("cut") - 0.01)
    best = bins.select("cut", ((F.col("cut") + lower) / 2).alias("middle"), right.alias("right")).orderBy(F.desc("right"), "cut").first()
    return float(best["middle"]) if best else float("-inf")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url).

    ``score`` is null where a rule decides. Null and empty addresses are scored by their end
    alone. Without labelled addresses of both verdicts, all addresses without a rule are allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")).select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("verdict"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0

    labelled = rows.filter(F.col("verdict").isNotNull() & ~held_out)
    count = {f"{v}ed": F.sum((F.col("verdict") == v).cast("long")).alias(f"{v}ed") for v in ("allow", "block")}
    seen = materialize(_grams(labelled, "verdict").groupBy("gram").agg(*count.values()), "url-grams")
    classes = seen.agg(F.max("allowed"), F.max("blocked")).first()
    if not all(classes):
        return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"), F.lit(None).cast("double").alias("score"))

    asked = rows.filter(F.col("verdict").isNull() | held_out).groupBy("url").agg(F.first("verdict").alias("verdict"))
    grams = _grams(asked, "url", "verdict")
    ratios = materialize(_ratios(seen, grams.select("gram").distinct()), "url-ratios")
    scores = materialize(grams.join(ratios, "gram").groupBy("url", "verdict").agg(F.avg("ratio").alias("score")), "url-scores")
    cut = _threshold(scores.filter("verdict is not null"))
    scored = scores.filter("verdict is null").select("url", "score")
    own = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return rows.join(scored, "url", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score")
