"""Corpus jobs against plain Python over small tables made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from vesper.llm import decontaminate, licenses, mixing, repeats, secret_scan, simhash, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, row string"


def _texts():
    """Invented texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(150)]
    long = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 300))) for _ in range(12)]
    near = []
    for t in long[:5]:
        w = t.split()
        w[rng.randrange(len(w))] = "changed"
        near.append(" ".join(w))
    shared = " ".join(long[7].split()[5:40])
    odd = [None, "", "   ", "\n\t", "one", "One two", "a b c d", "ha " * 90, "x  y\x0bz\x1cq\n\nx  y\n", "É é Ü #$% #$%\nÉ é\nÉ é", "<|endoftext|> it's  a\u00a0b " * 3]
    return [*long, *long[:3], *near, f"start {shared} end", f"{shared.upper()} tail", *odd, *odd[:4]]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(i * 3, t, ("en", None)[i % 2], ("a", "b", None)[i % 3], 1, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return [w.decode() for w in text.encode().split()]


def test_near_duplicate_groups_equal_all_pairs(docs, texts, empty):
    def fingerprint(text):
        w = [x.decode() for x in text.encode().lower().split()]
        shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    fp = {d: fingerprint(t) for d, t in texts.items()}
    root = {d: d for d in fp}
    for _ in fp:
        root = {d: min(root[o] for o in fp if (fp[o] ^ fp[d]).bit_count() <= 4) for d in fp}
    got = simhash.near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.fp & (2**64 - 1), r.component_id) for r in got} == {(d, fp[d], root[d]) for d in fp}
    assert simhash.near_duplicate_groups(empty).count() == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_documents_that_share_or_lack_a_doc_id(spark):
    """Each is a document of its own, for near duplicates and for the mix."""
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (None, c), (None, f"{c} end"), (None, a), (None, d), (7, d)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept)
    assert got == sorted([(1, a), (1, b), (0, c), (7, d)])

    rows = [(None, "w " * (1 + i % 9) + str(i), "ab"[i % 2]) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {(r.source, r.row): r.copies for r in mixing.mix(table).collect()}
    held = Counter((r.source, r.row) for r in mixing.repeat_to_mix(table).select("source", F.xxhash64("text").alias("row")).collect())
    assert held == Counter({k: n for k, n in plan.items() if n})
    assert len(set(plan.values())) > 1


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    fp = rng.integers(0, 2**63, 400, dtype=np.uint64)
    for bits in range(5):
        flips = np.array([sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in fp], np.uint64)
        a, b = (set(zip(*(x.tolist() for x in simhash.keys(f)), strict=True)) for f in (fp, fp ^ flips))
        assert {row for row, _ in a & b} == set(range(400))


def test_large_key_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    base = 0x0123456789ABCDEF
    chain = [base ^ (1 << i) for i in range(60)] + [base, 5]
    fps = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in chain], "fp long")
    found = simhash.smallest_reachable(simhash.links(fps))
    assert found.select("root").distinct().count() == 1 and found.count() == 61


@pytest.mark.parametrize("window", [3, 20])
def test_repeats_equal_plain_search(docs, texts, empty, window):
    seen, want = set(), {}
    for d in sorted(texts):
        w, gone = _words(texts[d]), set()
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            gone |= set(range(i, i + window)) if key in seen else set()
            seen.add(key)
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        want[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept_text) for r in repeats.remove_repeats(docs, window).collect()}
    assert got == want
    assert any(x[1] for x in want.values())
    assert repeats.remove_repeats(empty).count() == 0


def test_windows_of_frequent_symbols_meet_by_their_own_names():
    """Rows of one symbol beyond what a task holds give the same repeats, in batches of any size."""
    rng = np.random.default_rng(3)
    n, size = 4000, 5
    name, kind = np.sort(rng.choice([1, 2, 3, 4, 5], n, p=[0.1, 0.6, 0.1, 0.1, 0.1])), rng.integers(0, 300, n)
    # the names of two kinds can differ in their last bits only
    windows = [np.array((7, k << 7), repeats.TRAVELS).tobytes() for k in kind.tolist()]
    rows = pa.table({"name": name, "doc_id": np.arange(n), "span": np.full(n, size), "windows": pa.array(windows, pa.binary())})
    first = {}
    for i, key in enumerate(zip(name, kind, strict=True)):
        first.setdefault(key, i)
    want = set(range(n)) - set(first.values())
    for held, step in ((50, 7), (50, 1000), (500, 64), (10**6, 64)):
        with pytest.MonkeyPatch.context() as m:
            m.setattr(repeats, "HELD", held)
            met = pa.Table.from_batches(repeats._meet(iter(rows.to_batches(step)), size))
        alone = met.filter(met["high"].is_valid())
        assert bool(alone.num_rows) == (held < 10**6)
        got = met.filter(met["high"].is_null())["doc_id"].to_pylist()
        # a window's name follows from its words, so equal ones have one symbol; here the symbol is part of the kind
        alone = alone.append_column("symbol", pa.array(name[alone["doc_id"].to_numpy()]))
        for k in np.unique(name):
            part = alone.filter(pc.equal(alone["symbol"], k)).drop_columns("symbol").sort_by([(c, "ascending") for c in ("high", "low", "doc_id", "first")])
            got += [d for b in repeats._meet_alone(iter(part.to_batches(33)), size) for d in b["doc_id"].to_pylist()]
        assert sorted(got) == sorted(want)


def test_decontamination_equals_plain_search(spark, docs, texts, empty):
    low = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

    def cut(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.translate(low))

    longest = max(texts.values(), key=len)
    items = [(1, " ".join(longest.split()[3:25])), (20, "É é ü"), (3, None), (4, "!!"), (None, "one TWO"), (5, "one TWO"), (5, "one TWO")]
    where = defaultdict(set)
    for item, text in items:
        w = cut(text or "")
        for i in range(max(1, len(w) - 9)) if w else ():
            where[tuple(w[i : i + 10])].add("null" if item is None else str(item))
    want = set()
    for d, t in texts.items():
        w, hit, found = cut(t), set(), set()
        for key, names in where.items():
            for i in range(len(w) - len(key) + 1):
                if tuple(w[i : i + len(key)]) == key:
                    hit |= set(range(i, i + len(key)))
                    found |= names
        want.add((d, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in decontaminate.contamination(docs, bench).collect()} == want
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {w[0] for w in want if not w[5]}
    assert decontaminate.contamination(empty, bench).count() == 0
    assert not decontaminate.contamination(docs, bench.limit(0)).filter("contaminated").count()


def test_tokens_read_back_as_the_library_encodes(spark, docs, texts, empty, tmp_path, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    token_files.write_tokens(docs, f"{tmp_path}/t", tokenizer)
    start, all_ids = 0, []
    for r in token_files.read_tokens(spark, f"{tmp_path}/t").orderBy("doc_id").collect():
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        raw = np.array(ids, "<u4").tobytes()
        assert (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (start, len(ids), zlib.crc32(raw), raw)
        start, all_ids = start + len(ids), all_ids + ids
    assert token_files.read_range(spark, f"{tmp_path}/t", 100, 900).tolist() == all_ids[100:1000]
    token_files.write_tokens(empty, f"{tmp_path}/none", tokenizer)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 20])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(0).integers(0, 1 << bits, 1001).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 333, 77) == ids[333:410]).all()


def test_mix_meets_its_targets(spark, docs, empty):
    rng = random.Random(2)
    rows = [(i, "w " * int(rng.paretovariate(1) * 5), "abcd"[i % 4] if i % 7 else None) for i in range(1500)] + [(9000, None, "e"), (9001, "w", "e"), (9001, "w", "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix(table).toPandas()
    assert len(plan) == len(rows) and plan["copies"].between(0, 3).all()
    by = plan.assign(taken=plan["copies"] * plan["size"]).groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    total, open_, want = float(by["size"].sum()), {"a": 1, "b": 2, "c": 3, "d": 1, "e": 2, None: 3}, {}
    size = {None if isinstance(k, float) else k: v for k, v in by["size"].items()}
    while True:
        unit = (total - sum(want.values())) / sum(open_.values())
        above = [s for s, w in open_.items() if w * unit > 3 * size[s]]
        if not above:
            break
        for s in above:
            want[s] = 3.0 * size[s]
            del open_[s]
    want |= {s: w * unit for s, w in open_.items()}
    for s, r in by.iterrows():
        assert r["target"] == pytest.approx(want[None if isinstance(s, float) else s])
        assert r["taken"] == pytest.approx(r["target"], rel=0.02, abs=5)
    again = mixing.mix(table.repartition(5)).toPandas()
    assert plan.groupby(["doc_id"])["copies"].sum().equals(again.groupby(["doc_id"])["copies"].sum())
    assert mixing.mix(empty).count() == 0
    assert mixing.repeat_to_mix(docs).columns == docs.columns


def test_large_sources_settle_level_by_level(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CHUNK", 20)
    rows = [(i, "w " * (1 + i % 40), "ab"[i % 2]) for i in range(900)]
    plan = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = plan.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 40 for r in sums)


def test_secret_patterns():
    """The credentials here are made up for the test."""
    key = "AKIA" + "Q7" * 10
    text = f'Password: "hunter22" x é token=ab1 password=token:abcdefgh {key} {"0f" * 15} api-key = zz'
    assert [(k, text[a:b]) for a, k, b in secret_scan.pattern_spans(text)] == [("assign", 'Password: "hunter22'), ("access", key), ("hex", "0f" * 15)]


def test_secret_network_on_unseen_findings(spark, docs):
    net, limit = secret_scan.model()
    made = secret_scan.example_findings(800, seed=99)
    odds = np.array([secret_scan.score(net, np.stack(secret_scan.views(t, a, b))).max() for t, a, b, _ in made])
    label = np.array([x[3] for x in made])
    cut = np.array([limit[secret_scan._is_hex(t[a:b])] for t, a, b, _ in made])
    assert (odds >= cut)[label == 1].mean() > 0.9 and (odds >= cut)[label == 0].mean() < 0.02
    assert secret_scan.find_secrets(docs).count() == docs.count()


def test_every_long_string_is_judged():
    """All credentials here are made up for the test."""
    net, limit = secret_scan.model()

    def found(text):
        taken = secret_scan.pattern_spans(text)
        return [text[a:b] for a, _, b in secret_scan.model_spans([text], [taken], net, limit)[0]]

    rng = random.Random(4)
    letters = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=16)) for _ in range(200)]
    assert sum(found(f"login {x} here") == [x] for x in letters) > 160
    rest = "/wJ4rXu7nFEMIxK7MDENGbPxRf1CYq9zKd83hTqL2"
    assert found(f"keys AKIA{'Q7' * 8}{rest} end") == [rest]
    assert found("the word internationalization is long") == []
    spans = [(2, "assign", 30), (20, "hex", 28), (50, "hex", 80)]
    assert list(secret_scan.candidates("a" * 100, spans)) == [(30, 50), (80, 100)]


def test_license_statements(spark, docs):
    rows = [
        (1, "Intro.\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0."),
        (2, "His driver's license expired."),
        (3, "This work is licensed under the GNU General Public License, version 3, or later."),
        (4, None),
        (5, "nothing here"),
    ]
    got = {r.doc_id: (r.n_found, r.n_unknown, r.families) for r in licenses.license_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (2, 0, "Apache-2.0,MIT"), 2: (0, 1, ""), 3: (1, 0, "GPL"), 4: (0, 0, ""), 5: (0, 0, "")}
    assert licenses.license_summary(docs).count() == docs.count()


def test_wrapped_license_notices(spark):
    """Notices as source files hold them, in comments and over several lines."""
    gpl = """/* tool.c, made up for the test
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

1. Keep this list."""
    rows = [(1, gpl), (2, bsd), (3, "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0"), (4, "The driver's\nlicense was\nrenewed last week")]
    got = {r.doc_id: (r.n_found, r.n_unknown, r.families) for r in licenses.license_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (1, 0, "GPL"), 2: (1, 0, "BSD"), 3: (2, 0, "Apache-2.0,MIT"), 4: (0, 1, "")}
