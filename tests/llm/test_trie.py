"""Prefix trie against plain Python over chat turns made up for the test."""

import random

from vesper.llm.trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, at string"


def _expected(convs):
    """Nodes keyed by their first turns, straight from the definition."""
    nodes = {}
    for c, said in convs.items():
        for d in range(len(said) + 1):
            nodes.setdefault(said[:d], []).append(c)
    out = {}
    for key, members in nodes.items():
        below = [k for k in nodes if k[: len(key)] == key]
        parent = [k for k in below if len(k) == len(key) + 1]
        leaves = [k for k in below if not any(o[: len(k)] == k and len(o) == len(k) + 1 for o in below)]
        saved = sum((len(nodes[k]) - 1) * len(k[-1][1]) for k in below if k)
        up = min(nodes[key[:-1]]) if key else None
        ends = tuple(sorted(c for c in members if convs[c] == key))
        out[key] = (min(members), len(key), up, len(members), len(parent), len(leaves), saved, ends)
    return sorted(out.values(), key=str)


def _got(nodes, ends):
    at = {}
    for r in ends.collect():
        at.setdefault(r.at, []).append(r.conv_id)
    rows = nodes.collect()
    assert len({r.at for r in rows}) == len(rows)
    return sorted((tuple(r)[1:] + (tuple(sorted(at.get(r.at, []))),) for r in rows), key=str)


def test_trie_equals_plain_python(spark):
    rng = random.Random(2)
    rows = []
    for c in range(60):
        turns = [rng.choice([("user", "a"), ("user", "aé"), ("bot", "a"), (None, None), ("", "long " * 40)]) for _ in range(rng.randint(1, 6))]
        rows += [(c * 7, t, r, x, "d", "x") for t, (r, x) in enumerate(turns)]
    rows += [(5000 + i, t, "user", f"same {t}", "d", "x") for i in range(40) for t in range(3)]  # many copies
    rows += [(3, None, "user", "first", "", ""), (3, 1, "b", "tie", "", ""), (3, 1, "a", "tie", "", ""), (3, 1, "a", "tie", "", ""), (11, 0, "u", "x" * 100_000, "", "")]
    convs = {}
    for c, t, r, x, *_ in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        convs[c] = convs.get(c, ()) + ((r or "", x or ""),)
    convs |= {900001: (), 900002: ()}
    silent = spark.createDataFrame([(900001,), (900002,), (3,)], "conv_id long")
    assert _got(*prefix_trie(spark.createDataFrame(rows, SCHEMA), silent)) == _expected(convs)


def test_trie_of_nothing_and_of_one_long_conversation(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
    rows = [(1, t, "user", str(t), "", "") for t in range(3000)]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    got = {r.depth: (r.n_leaves, r.n_children, r.saved_tokens) for r in nodes.collect()}
    assert got == {d: (1, int(d < 3000), 0) for d in range(3001)}
    assert ends.count() == 1
