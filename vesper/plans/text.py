"""Text-mining jobs over point bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.operators.text import embed_bytes, key_phrases as _key_phrases
from vesper.plans import inputs
from vesper.sources.tables import read_table

# Rules of the scan: (rule, severity, Java regular expression). The token rules follow the
# formats that the issuers document; the code rules name calls that run or load foreign input.
SCAN_RULES = (
    ("private key block", "critical", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    ("cloud access key id", "critical", r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b"),
    ("code host token", "critical", r"\bgh[pousr]_[A-Za-z0-9]{36,}\b"),
    ("chat bot token", "critical", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    ("signed web token", "high", r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    ("credentials in address", "high", r"\b[a-z][a-z0-9+.-]*://[^\s/:@]+:[^\s/@]+@[^\s/]+"),
    ("assigned credential", "high", r"(?i)\b(?:passphrase|passwd|password|secret|token)\b[\"']?\s*[:=]\s*[\"']?[^\s\"']{8,}"),
    ("long hexadecimal string", "medium", r"\b[0-9a-f]{32,}\b"),
    ("shell pipe from network", "high", r"\b(?:curl|wget)\b[^|\n]*\|\s*(?:sudo\s+)?(?:ba|z)?sh\b"),
    ("unsafe deserialisation", "medium", r"\b(?:pickle\.loads?|yaml\.unsafe_load|marshal\.loads?)\("),
    ("certificate checks off", "medium", r"(?i)\bverify\s*=\s*false\b|--insecure\b"),
)


def key_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 50 most frequent two-word phrases (seen at least 3 times) of valid point bodies."""
    return _key_phrases(inputs.valid_points(spark, base, ("body",)), "body")


def embed_text_bytes(spark: SparkSession, base: str, dim: int = 64) -> DataFrame:
    """Byte-folding embedding of each point's body: the earliest landed one, the smallest
    text among bodies landed at the same time."""
    pts = read_table(spark, base, "points").filter(F.col("body").isNotNull())
    one = pts.groupBy("point_id").agg(F.min_by("body", F.struct("updated_at", "body")).alias("body"))
    return one.select("point_id", embed_bytes("body", dim).alias("embedding"))


def scan_findings(docs: DataFrame, id_col: str, text: str, rules=SCAN_RULES) -> DataFrame:
    """One row per rule match: (id, rule, severity, match). All rules run in one
    projection over the documents, so no document is read twice and nothing joins."""
    per_rule = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(sev).alias("severity"),
            F.regexp_extract_all(F.col(text), F.lit(pattern), 0).alias("m"),
        )
        for rule, sev, pattern in rules
    ]
    hits = docs.select(F.col(id_col), F.explode(F.array(*per_rule)).alias("h")).select(
        id_col, "h.rule", "h.severity", F.explode("h.m").alias("match")
    )
    return hits


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secret-like strings and unsafe-code patterns in valid point bodies."""
    return scan_findings(inputs.valid_points(spark, base, ("body",)), "point_id", "body")


def _text_rules() -> dict[str, F.Column]:
    """Filters on metadata keys and body words. A key exists if it has a value other than JSON null."""
    meta = F.try_parse_json("metadata")

    def key(name: str) -> F.Column:
        return F.variant_get(meta, f"$.{name}", "variant")

    def exists(name: str) -> F.Column:
        return key(name).isNotNull() & ~F.coalesce(F.is_variant_null(key(name)), F.lit(False))

    def has_words(text: str) -> F.Column:
        found = F.split(F.lower("body"), r"\s+")
        return F.size(F.array_except(F.array(*map(F.lit, text.lower().split())), found)) == 0

    def text(name: str) -> F.Column:
        return F.when(F.schema_of_variant(key(name)) == "STRING", F.variant_get(meta, f"$.{name}", "string"))

    return {
        "has_city": exists("city"),
        "no_score": ~exists("score"),
        "null_age": F.is_variant_null(key("age")),
        "cafe": has_words("CAFÉ"),
        "two_words": has_words("café BreBre"),
        "starts": text("category").startswith("s"),
        "ends": text("category").endswith("s"),
        "within": text("city").contains("a"),
    }


def payload_text_filter(spark: SparkSession, base: str) -> DataFrame:
    """(rule, point_id) of the valid points that pass each rule on presence, null, words or text."""
    points = inputs.valid_points(spark, base, ("body", "metadata"))
    passed = F.array(*(F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in _text_rules().items()))
    return points.select(F.explode(F.array_compact(passed)).alias("rule"), "point_id")
