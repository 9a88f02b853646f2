"""Content-addressed web archive: WARC records whose payload bytes are stored once.

An archive is a folder with two Parquet tables. ``payloads`` (sha256, payload) holds each
distinct payload once under its strong digest. ``headers`` (page_id, record_type, refers_to,
sha256, header) holds the exact header bytes of every WARC/1.1 record. Joining them on the digest
gives back the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vesper.session import materialize

#: Records of equal payloads from this size on refer to one of them instead of repeating it.
REVISIT_BYTES = 1000
CRLF = "\r\n"


def _uuid(page_id: Column) -> Column:
    """A record id that depends on the page only."""
    h = F.sha1(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit("none"))))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record for every row of ``pages`` (page_id, url, html) to a new folder.

    The payload is the html in UTF-8, empty for null. Among records with equal payloads of at
    least ``REVISIT_BYTES`` bytes, the one with the largest page_id is the response and the
    others are revisits that refer to it; rows that repeat that page_id, and rows of a group
    without any page_id, are responses too. Shorter payloads always make responses.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), payload.alias("payload"))
    keyed = rows.select("page_id", "url", "payload", F.sha2("payload", 256).alias("sha256"))

    stored = keyed.groupBy("sha256").agg(F.max("page_id").alias("last_id"))
    # joined and made unique by the same two columns, so payloads are shuffled once, and a payload
    # that many pages share is dealt out by their ids
    place = F.coalesce("page_id", F.lit(-1 << 63))
    holders = stored.select("sha256", F.coalesce("last_id", F.lit(-1 << 63)).alias("place"))
    held = keyed.select("sha256", place.alias("place"), "payload").join(holders, ["sha256", "place"], "left_semi")
    held.dropDuplicates(["sha256", "place"]).select("sha256", "payload").write.parquet(f"{path}/payloads")

    narrow = rows.select(
        "page_id", "url", F.sha2("payload", 256).alias("sha256"), F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1")
    ).join(stored, "sha256")
    revisit = (F.col("bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("last_id"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _uuid(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _uuid(F.col("last_id")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    header = F.encode(F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2)), "UTF-8")
    narrow.select(
        "page_id", F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.when(revisit, F.col("last_id")).alias("refers_to"), "sha256", header.alias("header")
    ).write.parquet(f"{path}/headers")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(sha256, payload, payload_bytes, sha1) of every stored payload. Reading a payload whose
    bytes do not have the digest it is stored under raises an error."""
    intact = F.when(F.sha2("payload", 256) == F.col("sha256"), F.sha1("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("string")
    )
    return spark.read.parquet(f"{path}/payloads").select("sha256", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), intact.alias("sha1"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, record): each record's original bytes, header and block.

    Revisit records have no block, so a payload that many pages share is joined to one of them.
    """
    heads = spark.read.parquet(f"{path}/headers")
    end = F.encode(F.lit(CRLF * 2), "UTF-8")
    whole = heads.filter("record_type = 'response'").join(read_payloads(spark, path).filter("sha1 is not null"), "sha256").select("page_id", "record_type", F.concat("header", "payload", end).alias("record"))
    return whole.union(heads.filter("record_type = 'revisit'").select("page_id", "record_type", F.concat("header", end).alias("record")))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record.

    Everything is read from the rebuilt records. Size and SHA-1 are those of the block, checked against
    what the header says; a revisit has those of the response that it refers to.
    """
    text = read_records(spark, path).select("page_id", F.decode("record", "UTF-8").alias("text")).withColumn("head", F.substring_index("text", CRLF * 2, 1))
    block = F.encode(F.substr("text", F.length("head") + 5, F.length("text") - F.length("head") - 8), "UTF-8")

    def field(name: str, value: str) -> Column:
        return F.regexp_extract("head", rf"\r\n{name}: {value}(?:\r\n|$)", 1)

    parsed = text.select(
        "page_id",
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Record-ID", r"(\S+)").alias("record_id"),
        field("WARC-Refers-To", r"(\S+)").alias("target"),
        field("WARC-Payload-Digest", r"sha1:([0-9a-f]{40})").alias("said"),
        F.octet_length(block).cast("long").alias("payload_bytes"),
        F.sha1(block).alias("sha1"),
    )
    parsed = materialize(parsed, "records")
    digest = F.when(F.col("said") == F.col("sha1"), F.col("sha1")).otherwise(F.raise_error(F.lit("header and payload do not agree")).cast("string"))
    full = parsed.filter("record_type = 'response'").withColumn("payload_digest", digest)
    referred = full.select(F.col("record_id").alias("target"), F.col("payload_digest").alias("said"), F.col("page_id").alias("refers_to"), "payload_bytes").distinct()
    again = parsed.filter("record_type = 'revisit'").drop("payload_bytes").join(referred, ["target", "said"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return full.withColumn("refers_to", F.lit(None).cast("long")).select(columns).union(again.withColumnRenamed("said", "payload_digest").select(columns))
