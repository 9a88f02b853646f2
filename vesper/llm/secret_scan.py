"""Secrets in documents: patterns, and a character network for what they miss.

Three patterns find assignments to telling names, access keys and long hexadecimal
strings. Every long string of key characters outside their findings is a candidate, which a small
convolutional network judges together with the characters around it. The network is plain
numpy and runs inside the tasks; its weights are a few thousand numbers.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "A-Za-z0-9+/_.=-"
ASSIGN = re.compile(rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{KEY}]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
NAMES = ("passw", "secret", "token", "api")
#: Characters of a candidate at least.
SHORTEST = 16
CANDIDATE = re.compile(rf"[{KEY}]{{{SHORTEST},}}")
KINDS = ("assign", "access", "hex", "model")

Span = tuple[int, str, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of all pattern findings, in code points, ordered by start and kind.

    Matches of a kind are leftmost and do not overlap. A match that is too short is dropped
    after it was matched, so it still hides what lies inside it.
    """
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    low = text.lower()
    if any(n in low for n in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


# --- the network ------------------------------------------------------------------------

#: Characters of context before and after a candidate, and of a candidate seen at a time.
BEFORE, AFTER, INSIDE = 24, 8, 64
WIDTH, FILTERS = 5, 24


def _channels() -> np.ndarray:
    """What the network sees of a character: which letter, and what kind of character."""
    table = np.zeros((129, 40), np.float32)
    for c in range(128):
        ch = chr(c)
        if ch.isalpha():
            table[c, ord(ch.lower()) - 97] = 1
            table[c, 26] = ch.isupper()
            table[c, 27] = ch.lower() in "aeiouy"
        table[c, 28] = ch.isdigit()
        table[c, 29] = ch in "0123456789abcdef"
        for i, group in enumerate(("_-", "+/", "=:", ".", "\"'", " \t\n", "@#&?%")):
            table[c, 30 + i] = ch in group
    table[128, 38] = 1  # beyond ASCII
    table[0] = 0  # nothing there
    return table


CHANNELS = _channels()


def views(text: str, start: int, end: int) -> list[np.ndarray]:
    """The candidate with its surroundings, in as many views of equal length as it needs."""
    out = []
    for a in range(start, end, INSIDE):
        b = min(a + INSIDE, end)
        around = text[max(0, a - BEFORE) : b + AFTER].encode("utf-32-le", "surrogatepass")
        codes = np.minimum(np.frombuffer(around, "<u4"), 128)
        view = np.zeros((BEFORE + INSIDE + AFTER, 2), np.uint8)
        at = BEFORE - min(a, BEFORE)
        view[at : at + len(codes), 0] = codes
        view[BEFORE : BEFORE + b - a, 1] = 1
        out.append(view)
    return out


def _input(x: np.ndarray) -> np.ndarray:
    """Patches of ``WIDTH`` characters, from views of shape (n, length, 2)."""
    seen = CHANNELS[x[:, :, 0]]
    seen[:, :, 39] = x[:, :, 1]
    patches = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, axis=1)
    return patches.reshape(len(x), patches.shape[1], -1)


def score(net: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Log odds that each view holds a secret."""
    out = []
    for i in range(0, len(x), 256):
        h = np.maximum(_input(x[i : i + 256]) @ net["conv"] + net["shift"], 0)
        out.append(np.concatenate([h.max(axis=1), h.mean(axis=1)], axis=1) @ net["out"] + net["bias"])
    return np.concatenate(out) if out else np.zeros(0)


def train(x: np.ndarray, y: np.ndarray, epochs: int = 8, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    net = {
        "conv": rng.normal(0, 0.15, (WIDTH * CHANNELS.shape[1], FILTERS)).astype(np.float32),
        "shift": np.zeros(FILTERS, np.float32),
        "out": rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }
    m, v = ({k: np.zeros_like(w) for k, w in net.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for i in range(0, len(x), 64):
            rows = order[i : i + 64]
            patches = _input(x[rows])
            h = np.maximum(patches @ net["conv"] + net["shift"], 0)
            top = h.argmax(axis=1)
            pooled = np.concatenate([h.max(axis=1), h.mean(axis=1)], axis=1)
            error = (1 / (1 + np.exp(-(pooled @ net["out"] + net["bias"]))) - y[rows]) / len(rows)
            back = error[:, None] * net["out"]
            dh = np.repeat(back[:, None, FILTERS:] / h.shape[1], h.shape[1], axis=1)
            r, f = np.indices(top.shape)
            dh[r, top, f] += back[:, :FILTERS]
            dh *= h > 0
            grads = {"conv": np.tensordot(patches, dh, ([0, 1], [0, 1])), "shift": dh.sum(axis=(0, 1)), "out": error @ pooled, "bias": error.sum(keepdims=True)}
            step += 1
            for k, g in grads.items():
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.999 * v[k] + 0.001 * g * g
                net[k] = (net[k] - 0.004 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def example_findings(count: int = 3000, seed: int = 7) -> list[tuple[str, int, int, int]]:
    """(text, start, end, label) of made-up findings: random keys in the shapes that public
    services and libraries hand out, and long harmless strings such as names, paths and hosts."""
    rng = random.Random(seed)
    alphabets = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    sounds = "th er on an re en le la de in ou is un st tion ment ble que al or ar ec ti ma no su sch ung keit ge ver ich zu pf ein auf".split()

    def word():
        return "".join(rng.choice(sounds) for _ in range(rng.randint(1, 4)))

    def key():
        if rng.random() < 0.15:  # passwords for applications are letters only
            return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=16))
        body = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 64)))
        return rng.choice(("", "", "", "ghp_", "sk-", "xoxb-", "key-")) + body + rng.choice(("", "", "=", "=="))

    def harmless():
        kind = rng.randrange(7)
        if kind == 0:
            return "/".join(word() for _ in range(6)) + rng.choice((".html", ".py", "/"))
        if kind == 1:
            return f"{word()}{word()}.{rng.choice(('mail', 'blog', 'www'))}{rng.randint(0, 99)}.{word()}.example.{rng.choice(('com', 'org', 'net'))}"
        if kind == 2:
            return rng.choice("_-.").join([word() for _ in range(5)] + [str(rng.randint(0, 2030))])
        if kind == 3:
            return "".join(word().capitalize() for _ in range(5)) + str(rng.randint(1, 99))
        if kind == 4:
            return f"20{rng.randint(10, 30)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randint(0, 23):02}.{rng.randint(0, 59):02}.{rng.randint(0, 59):02}"
        if kind == 5:
            return "".join(word() for _ in range(rng.randint(3, 6)))
        return rng.choice("-=_.") * rng.randint(16, 60) if rng.random() < 0.3 else word() + word() + "-" * rng.randint(1, 4) + word() * rng.randint(2, 5)

    out = []
    for i in range(count):
        label = i % 2
        value = key() if label else harmless()
        while len(value) < 16:
            value += value
        intro = " ".join(word() for _ in range(rng.randint(0, 5)))
        if rng.random() < 0.3:
            intro += rng.choice((" auth: ", " credentials ", ' "key": "', " Bearer ", " = ", " see ", ' href="', "https://", " file "))
        else:
            intro += " " * bool(intro)
        out.append((intro + value + rng.choice((" ", "\n", '"', ". ", "")) + word(), len(intro), len(intro) + len(value), label))
    return out


@cache
def model(recall: float = 0.98) -> tuple[dict[str, np.ndarray], dict[bool, float]]:
    """The trained network and its thresholds, for hexadecimal candidates and for others.

    A quarter of the examples is held out. Each threshold is the highest that still finds
    ``recall`` of the held-out secrets of its group.
    """
    examples = example_findings()
    x = np.stack([views(t, a, min(b, a + INSIDE))[0] for t, a, b, _ in examples])
    y = np.array([e[3] for e in examples], np.float32)
    plain = np.array([_is_hex(t[a:b]) for t, a, b, _ in examples])
    fit = np.arange(len(y)) % 8 < 6
    net = train(x[fit], y[fit])
    odds = score(net, x[~fit])
    limit = {}
    for group in (False, True):
        found = odds[(y[~fit] == 1) & (plain[~fit] == group)]
        limit[group] = float(np.quantile(found, 1 - recall, method="lower"))
    return net, limit


def _is_hex(value: str) -> bool:
    return not value.strip("0123456789abcdef")


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """(start, end) of the long strings of key characters, without what is ``taken`` of them.

    ``taken`` is ordered by start.
    """
    i = 0
    for m in CANDIDATE.finditer(text):
        at, end = m.span()
        while i < len(taken) and taken[i][0] < end:
            a, _, b = taken[i]
            if a - at >= SHORTEST:
                yield at, a
            at = max(at, b)
            if b > end:
                break  # it may reach into the next string
            i += 1
        if end - at >= SHORTEST:
            yield at, end


def model_spans(texts: list[str], taken: list[list[Span]], net: dict[str, np.ndarray], limit: dict[bool, float]) -> list[list[Span]]:
    """Spans that the network adds, none of them overlapping one already ``taken``."""
    where, x = [], []
    for i, text in enumerate(texts):
        for a, b in candidates(text, taken[i]):
            where.append((i, a, b, _is_hex(text[a:b]), len(x)))
            x += views(text, a, b)
    out: list[list[Span]] = [[] for _ in texts]
    if where:
        odds = np.maximum.reduceat(score(net, np.stack(x)), [w[4] for w in where])
        for (i, a, b, group, _), o in zip(where, odds, strict=True):
            if o >= limit[group]:
                out[i].append((a, "model", b))
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)


def find_secrets(docs: DataFrame, recall: float = 0.98) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``docs``.

    ``spans`` lists kind:start:end of all findings of the whole text by start, offsets in code
    points; ``base_sha256`` is the digest of that list without the network's findings. A
    null or empty text has none. Repeated rows each get their row.
    """
    net, limit = model(recall)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                b = batch.slice(i, 256)
                texts = [t or "" for t in b["text"].to_pylist()]
                base = [pattern_spans(t) for t in texts]
                more = model_spans(texts, base, net, limit)
                every = [sorted(x + y, key=lambda s: (s[0], KINDS.index(s[1]))) for x, y in zip(base, more, strict=True)]
                count = {f"n_{k}": pa.array([sum(s[1] == k for s in x) for x in base], pa.int64()) for k in KINDS[:3]}
                sha = [hashlib.sha256(_joined(x).encode()).hexdigest() for x in base]
                yield pa.record_batch({"doc_id": b["doc_id"], **count, "base_sha256": pa.array(sha, pa.string()), "spans": pa.array(map(_joined, every), pa.string())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
