"""Removal of word passages that repeat anywhere in the corpus, by recompression.

A window is a fixed number of consecutive words of one document. Every window whose words
also start earlier in the corpus (smaller doc_id, or earlier in the same document) is a repeat,
and the words it covers are removed.

Comparing windows needs a meeting point that equal windows share. Recompression supplies it.
Words are renamed in rounds: first each run of one word becomes a symbol, then, round after
round, the symbols are dealt into left and right ones by a bit of their name, and each
left symbol followed by a right one becomes one symbol. A name is a 64-bit hash of what it
stands for, so all tasks give equal content equal names without asking each other. Whether
two symbols merge depends on them alone, so equal windows hold the same symbols inside, and
differ only near their ends, where words outside could take part. Each window picks, from
the symbols that no outside word could change, the one with the smallest name; neighbouring
windows mostly pick the same. One row for each picked symbol then carries the verification
hashes of its windows to the place where all equal symbols of the corpus meet.

Before that, every task settles the repeats among its own documents and sends each distinct
window once, so a passage that a third of the corpus shares arrives once from each batch. The
windows of a symbol that is too frequent for one task are dealt out again by their own names, as
only equal windows need to meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.llm.text import utf8
from vesper.session import materialize

WINDOW = 20
#: Rounds of pair naming after the runs; about three words to a symbol.
ROUNDS = 4
#: Words that a task works on at a time; a longer document is one piece.
PIECE = 1 << 20
#: Words whose names a task remembers.
MEMORY = 500_000
#: Rows of one symbol that a task compares at a time; each has up to a window's length of windows.
HELD = 1 << 16
#: Makes the second part of a window's name independent of the first.
SECOND = np.array([0xC2B2AE3D27D4EB4F], np.uint64)
#: A window's name as it travels: 80 bits, beside the 64 of the symbol that it must share too. A billion
#: different windows under one symbol have odds of one in two million that any two get the same name.
TRAVELS = np.dtype([("high", "<u8"), ("low", "<u2")])
NO_ID = -(1 << 63)


# --- names ----------------------------------------------------------------------------


class _Names(dict):
    """64-bit name of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMORY:
            self.clear()
        self[word] = name = xxhash.xxh64_intdigest(word)
        return name


_names = _Names()


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of the pair (a, b): a 64-bit hash that depends on their order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def window_names(words: np.ndarray, size: int) -> np.ndarray:
    """Name of every window of ``size`` words, built from windows of doubling size."""
    out, done, power, width = None, 0, words, 1
    while True:
        if size & width:
            part = power[done : len(power)] if out is not None else power
            n = len(words) - done - width + 1
            out = part[:n] if out is None else mix(out[:n], part[:n])
            done += width
        width *= 2
        if width > size:
            return out[: len(words) - size + 1]
        power = mix(power[: -width // 2 or None][: len(power) - width // 2], power[width // 2 :])


def anchors(words: np.ndarray, breaks: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(name, place) of the symbol that each window picks; place -1 where none is safe.

    ``words`` are names, ``breaks`` marks the first word of each document, ``starts`` are the
    windows' first words.
    """
    # runs: a window's first and last run may go on outside
    first = breaks.copy()
    first[1:] |= words[1:] != words[:-1]
    at = np.flatnonzero(first)
    length = np.diff(np.r_[at, len(words)])
    symbol = np.where(length > 1, mix(words[at], length.astype(np.uint64)), words[at])
    run = np.cumsum(first) - 1
    low, high = run[starts] + 1, run[starts + size - 1]  # symbols [low, high) are safe
    new = breaks[at]
    for k in range(ROUNDS):
        right = (symbol >> np.uint64(7 * k + 3) & np.uint64(1)).astype(bool)
        # the first safe symbol could join one on its left, the last one on its right
        low = low + right[np.minimum(low, len(right) - 1)]
        high = high - ~right[np.maximum(high - 1, 0)]
        joined = np.zeros(len(symbol), bool)
        joined[1:] = right[1:] & ~right[:-1] & ~new[1:]
        keep = np.flatnonzero(~joined)
        second = np.minimum(keep + 1, len(symbol) - 1)
        pair = joined[second] & (second > keep)
        symbol_next = np.where(pair, mix(symbol[keep], symbol[second]), symbol[keep])
        rank = np.cumsum(~joined)
        low, high = rank[np.minimum(low, len(rank) - 1)] - 1, np.where(high > 0, rank[np.maximum(high - 1, 0)], 0)
        symbol, new, at = symbol_next, new[keep], at[keep]
    return _least(symbol, at, low, high, size)


def _least(symbol: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest symbol in each range [low, high), the leftmost of equal ones."""
    best, levels = np.arange(len(symbol)), []
    for k in range(size.bit_length()):
        levels.append(best)
        other = best[np.minimum(np.arange(len(best)) + (1 << k), len(best) - 1)]
        best = np.where(symbol[other] < symbol[best], other, best)
    table, n = np.stack(levels), high - low
    safe = n > 0
    k = np.zeros(len(n), np.int64)
    k[safe] = np.log2(n[safe]).astype(np.int64)
    low = np.where(safe, low, 0)
    a, b = table[k, low], table[k, np.maximum(low, high - (1 << k))]
    pick = np.where(symbol[b] < symbol[a], b, a)
    return np.where(safe, symbol[pick], 0), np.where(safe, at[pick], -1)


# --- a task's own documents --------------------------------------------------------------


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, first word of each document, names of all words) for groups of whole documents."""
    ids, sizes, names, total = [], [], [], 0
    for b in batches:
        for doc, text in zip(b["doc_id"].to_pylist(), utf8(b["text"]), strict=True):
            found = text.split()
            ids.append(NO_ID if doc is None else doc)
            sizes.append(len(found))
            names.append(np.fromiter(map(_names.__getitem__, found), np.uint64, len(found)))
            total += len(found)
            if total >= PIECE:
                yield np.array(ids), np.r_[0, np.cumsum(sizes)], np.concatenate(names)
                ids, sizes, names, total = [], [], [], 0
    if total:
        yield np.array(ids), np.r_[0, np.cumsum(sizes)], np.concatenate(names)


def _spans(doc: np.ndarray, start: np.ndarray, size: int) -> dict[str, pa.Array]:
    """Repeated windows as spans: windows that follow each other closely are one."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + size)][: len(doc)]
    at = np.flatnonzero(new)
    last = np.r_[at[1:], len(doc)][: len(at)] - 1
    return {"doc_id": pa.array(doc[at]), "first": pa.array(start[at]), "end": pa.array(start[last] + size)}


def _packed(found: dict[str, pa.Array]) -> dict[str, pa.Array]:
    """A span's first word and end as one number, so that rows stay short on their way."""
    return {"doc_id": found["doc_id"], "span": pa.array(found["first"].to_numpy() << 32 | found["end"].to_numpy())}


def _outline(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Spans settled here (``windows`` null), and the picked symbols with their windows."""
    for ids, firsts, words in _pieces(batches):
        which = np.repeat(np.arange(len(ids)), np.diff(firsts))
        n = len(words) - size + 1
        starts = np.flatnonzero(which[:n] == which[size - 1 :]) if n > 0 else np.zeros(0, np.int64)
        if not len(starts):
            continue
        name, second = window_names(words, size)[starts], window_names(mix(words, SECOND), size)[starts]
        doc, place = ids[which[starts]], starts - firsts[which[starts]]
        # one pass settles the repeats among these documents
        order = np.lexsort((place, doc)) if (np.diff(ids) < 0).any() else np.arange(len(name))
        order = order[np.argsort(name[order], kind="stable")]
        same = np.r_[False, (name[order[1:]] == name[order[:-1]]) & (second[order[1:]] == second[order[:-1]])]
        lead = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
        repeat = np.zeros(len(name), bool)
        repeat[order] = (doc[order] != doc[lead]) | (place[order] != place[lead])
        found = _spans(doc[repeat], place[repeat], size)
        yield pa.record_batch({"name": found["doc_id"], **_packed(found), "windows": pa.nulls(len(found["first"]), pa.binary())})

        breaks = np.zeros(len(words), bool)
        breaks[firsts[:-1][np.diff(firsts) > 0]] = True
        symbol, at = anchors(words, breaks, starts, size)
        fresh = np.flatnonzero(~repeat)
        name, second, symbol, at, doc, place = name[fresh], second[fresh], symbol[fresh], at[fresh], doc[fresh], place[fresh]
        symbol = np.where(at < 0, name, symbol)
        # consecutive windows with one symbol share a row
        new = np.r_[True, (at[1:] != at[:-1]) | (at[1:] < 0) | (place[1:] != place[:-1] + 1) | (doc[1:] != doc[:-1])]
        rows = np.flatnonzero(new)
        stops = np.r_[rows[1:], len(name)]
        both = np.empty(len(name), TRAVELS)
        both["high"], both["low"] = name, second >> np.uint64(48)
        for i in range(0, len(rows), PIECE):  # the bytes of one batch are counted in 32 bits
            row, stop = rows[i : i + PIECE], stops[i : i + PIECE]
            bounds = ((np.r_[row, stop[-1]] - row[0]) * TRAVELS.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(both[row[0] : stop[-1]])])
            yield pa.record_batch(
                {"name": pa.array(symbol[row].view(np.int64)), **_packed({"doc_id": pa.array(doc[row]), "first": pa.array(place[row]), "end": pa.array(place[stop - 1] + size)}), "windows": packed}
            )


# --- where equal symbols meet --------------------------------------------------------------


def _meet(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that an earlier place also has; rows are sorted by name.

    The windows of too frequent symbols come out one by one, with their names ``high`` and ``low``.
    """

    def spans(found: dict[str, pa.Array]) -> pa.RecordBatch:
        none = pa.nulls(len(found["first"]), pa.int64())
        return pa.record_batch({**found, "high": none, "low": none})

    for table, whole in _by_name(batches):
        settled = table.filter(table["windows"].is_null()).combine_chunks()
        if settled.num_rows:
            span = settled["span"].to_numpy()
            yield spans({"doc_id": settled["doc_id"].combine_chunks(), "first": pa.array(span >> 32), "end": pa.array(span & 0xFFFFFFFF)})
        rows = table.filter(table["windows"].is_valid()).combine_chunks()
        name = rows["name"].to_numpy()
        if whole and len(name):
            rows = rows.filter(pa.array(~(np.r_[True, name[1:] != name[:-1]] & np.r_[name[1:] != name[:-1], True])))
        if not rows.num_rows:
            continue
        first, end = rows["span"].to_numpy() >> 32, rows["span"].to_numpy() & 0xFFFFFFFF
        count = end - first - size + 1
        names = np.frombuffer(b"".join(rows["windows"].to_pylist()), TRAVELS)
        high, low = np.ascontiguousarray(names["high"]), names["low"].astype(np.uint64)
        row = np.repeat(np.arange(len(count)), count)
        doc = rows["doc_id"].to_numpy()[row]
        place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        if whole:
            order = np.lexsort((place, doc, low, high))
            repeat, _ = _repeated(high[order], low[order], doc[order], place[order])
            yield spans(_spans(doc[order][repeat], place[order][repeat], size))
        else:
            names = {k: pa.array(np.ascontiguousarray(v).view(np.int64)) for k, v in (("high", high), ("low", low))}
            yield pa.record_batch({"doc_id": pa.array(doc), "first": pa.array(place), "end": pa.array(place + size), **names})


def _repeated(high: np.ndarray, low: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, int]:
    """Which of the sorted windows an earlier place also has, and where the last window's first place is."""
    same = np.r_[False, (high[1:] == high[:-1]) & (low[1:] == low[:-1])]
    lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    return (doc != doc[lead]) | (place != place[lead]), int(lead[-1])


def _meet_alone(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Spans of single windows that an earlier place also has; rows are sorted by window and place."""
    last = np.zeros((4, 0), np.int64)
    for b in batches:
        if b.num_rows:
            rows = np.concatenate([last, np.stack([b[c].to_numpy() for c in ("high", "low", "doc_id", "first")])], axis=1)
            repeat, lead = _repeated(*rows)
            yield pa.record_batch(_spans(rows[2][repeat], rows[3][repeat], size))
            last = rows[:, lead : lead + 1]


def _by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Tables that hold all rows of each of their names, and (with False) parts of the names that
    have more than ``HELD`` rows."""
    held: list[pa.RecordBatch] = []  # rows of one name
    large = None
    for b in batches:
        if large is not None and b.num_rows:
            more = int(np.searchsorted(b["name"].to_numpy(), large, "right"))
            if more:
                yield pa.Table.from_batches([b.slice(0, more)]), False
                b = b.slice(more)
        if not b.num_rows:
            continue
        large = None
        name = b["name"].to_numpy()
        cut = int(np.searchsorted(name, name[-1]))
        if held and (cut or held[-1]["name"][-1].as_py() != name[0]):
            # the held name may go on in this batch
            end = int(np.searchsorted(name, held[-1]["name"][-1].as_py(), "right"))
            yield pa.Table.from_batches([*held, b.slice(0, end)]), True
            held, b, cut = [], b.slice(end), cut - end
        if cut > 0:
            yield pa.Table.from_batches([b.slice(0, cut)]), True
            b = b.slice(cut)
        held.append(b)
        if sum(x.num_rows for x in held) > HELD:
            yield pa.Table.from_batches(held), False
            held, large = [], name[-1]
    if held:
        yield pa.Table.from_batches(held), True


# --- the operator ---------------------------------------------------------------------------


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, first, end): word spans covered by windows that start earlier elsewhere.

    Spans of one document can overlap. ``docs`` has doc_id and text; rows without a doc_id
    count as one document before all others, at the places of their words.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    outline = rows.mapInArrow(lambda b: _outline(b, window), "name long, doc_id long, span long, windows binary")
    met = outline.repartition("name").sortWithinPartitions("name").mapInArrow(lambda b: _meet(b, window), "doc_id long, first long, end long, high long, low long")
    met = materialize(met, "repeated-spans")
    alone = met.filter("high is not null").repartition("high", "low").sortWithinPartitions("high", "low", "doc_id", "first")
    return met.filter("high is null").select("doc_id", "first", "end").union(alone.mapInArrow(lambda b: _meet_alone(b, window), "doc_id long, first long, end long"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept_text) for every row of ``docs``.

    ``kept_text`` joins the words that stay by one space. A null text has no words. Rows
    that repeat a doc_id with the same text are one document and none repeats the other;
    rows that share a doc_id with different texts lose the spans found in either.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, spans in zip(utf8(b["text"]), b["spans"].to_pylist(), strict=True):
                found = text.split()
                n, removed, kept, at = len(found), 0, [], 0
                for s in sorted(spans or (), key=lambda s: (s["first"], s["end"])):
                    first, end = min(max(s["first"], at), n), min(s["end"], n)
                    if end > first:
                        kept += found[at:first]
                        removed, at = removed + end - first, end
                whole = b" ".join(kept + found[at:])
                out.append((n, removed, hashlib.sha256(whole).hexdigest(), whole.decode()))
            n, removed, sha, kept = map(list, zip(*out, strict=True)) if out else ([], [], [], [])
            yield pa.record_batch(
                {"doc_id": b["doc_id"], "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(sha, pa.string()), "kept_text": pa.array(kept, pa.string())}
            )

    spans = repeated_spans(docs, window).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    joined = rows.join(spans, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_id"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
