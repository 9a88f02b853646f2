"""Property paths and shortest routes against plain Python."""

import heapq
import random

from vesper.operators.rdf_paths import property_paths

PATHS = {
    "then": ("then", "p", "q"),
    "nested": ("or", ("then", ("back", "p"), ("maybe", "q"), "p"), ("back", "q")),
    "closure": ("then", ("many", ("or", "p", "q")), "r"),
    "others": ("not", "p", "r"),
    "round": ("many", ("then", "p", ("back", "p"))),
}


def _pairs(facts, path):
    if isinstance(path, str):
        return {(s, o) for s, p, o in facts if p == path}
    kind, *parts = path
    if kind == "not":
        return {(s, o) for s, p, o in facts if p not in parts}
    found = [_pairs(facts, p) for p in parts]
    if kind == "or":
        return set().union(*found)
    if kind == "back":
        return {(o, s) for s, o in found[0]}
    if kind == "maybe":
        return found[0] | {(x, x) for s, _, o in facts for x in (s, o)}
    first, *rest = found * (1 if kind == "then" else 12)
    every = set(first)
    for step in rest:
        first = {(s, o) for s, via in first for start, o in step if via == start}
        every |= first
    return every if kind == "many" else first


def test_paths_equal_plain_python(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(45):
        literal = rng.random() < 0.3
        rows.append((f"n{rng.randrange(9)}", rng.choice("pqr"), f"n{rng.randrange(9)}", "literal" if literal else "iri", rng.choice(["xsd:string", "xsd:date"]) if literal else None, None))
    rows += [*rows[:9], ("n1", "p", "hi", "literal", None, "EN"), ("n2", "p", "hi", "literal", None, "en"), ("n3", "p", "hi", "literal", None, "de")]
    facts = {((s, None), p, (o, (d or "", (lang or "").lower()) if k == "literal" else None)) for s, p, o, k, d, lang in rows}
    want = {(name, s[0], o[0]) for name, path in PATHS.items() for s, o in _pairs(facts, path)}
    df = spark.createDataFrame(rows, "s string, p string, o string, o_kind string, datatype string, lang string")
    got = [tuple(r) for r in property_paths(df, PATHS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
