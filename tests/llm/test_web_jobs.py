"""Archive and address filter over small tables made up for the tests."""

import hashlib

import pytest

from vesper.llm import archive, url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]


def test_archive_round_trip(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "u1", big), (2, "u2", big), (5, "u5", big), (3, "u3", "small"), (4, None, "small"), (6, "u6", None), (6, "u6", None), (None, "u", "other")]
    archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    got = sorted(((r.page_id or 0), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive.read_index(spark, f"{tmp_path}/a").collect())
    want = sorted(
        (i or 0, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i in (1, 2) else "response", 5 if i in (1, 2) else None) for i, _, h in rows
    )
    assert got == want
    assert archive.read_payloads(spark, f"{tmp_path}/a").count() == 4
    for r in archive.read_records(spark, f"{tmp_path}/a").collect():
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        html = b"" if r.record_type == "revisit" else next((h or "").encode() for i, _, h in rows if i == r.page_id)
        assert head.startswith(b"WARC/1.1\r\n") and f"Content-Length: {len(html)}".encode() in head
        assert block == html + b"\r\n\r\n"


def test_damaged_payload_is_refused(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), f"{tmp_path}/b")
    stored = spark.read.parquet(f"{tmp_path}/b/payloads").selectExpr("sha256", "cast('Text' as binary) payload").collect()
    spark.createDataFrame(stored, "sha256 string, payload binary").write.mode("overwrite").parquet(f"{tmp_path}/b/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read_index(spark, f"{tmp_path}/b").collect()


def test_address_rules(spark):
    rows = [
        (1, "https://WWW.Example.org/es/a?x#y", "www.example.org", "/es/a", "example.org/es/", "block"),
        (2, "http://example.org/en/", "example.org", "/en/", "org/", "allow"),
        (3, "http://notorg/de/", "notorg", "/de/", None, None),
        (4, "a.com/de/", "", "", None, None),
        (5, None, "", "", None, None),
        (6, "http://a.com/de/1", "a.com", "/de/1", "com/de/", "block"),
        (7, "x://a.org", "a.org", "", None, None),
    ]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame([r[:2] for r in rows], "page_id long, url string"), RULES).collect()}
    for page, _, host, path, rule, verdict in rows:
        r = got[page]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_addresses_without_a_rule_are_judged_by_their_kind(spark):
    """Addresses of a third domain look like the allowed or the blocked ones."""
    rows = [(i, f"http://site{i % 17}.org/story/{i}") for i in range(400)] + [(1000 + i, f"http://s{i % 13}.com/de/casino-{i}") for i in range(400)]
    rows += [(3000 + i, f"http://s{i}.net/de/casino-{i}") for i in range(20)] + [(4000 + i, f"http://site{i}.net/story/{i}") for i in range(20)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).filter("rule is null").collect()
    assert {(r.page_id < 4000, r.verdict) for r in got} == {(True, "block"), (False, "allow")}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
