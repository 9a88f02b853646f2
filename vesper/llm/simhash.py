"""Near-duplicate groups of documents by SimHash fingerprints and Golay codewords.

Two documents are linked when their 64-bit fingerprints differ in at most four bits.
Links are found without comparing all pairs:

1. A fingerprint is cut into three segments of 22, 21 and 21 bits. Of four errors, either
   some segment has none, or at least two segments have exactly one each.
2. The first case meets under the segment's own value. For the second, each of the two
   segments is decoded with the binary Golay code of length 23. The code is perfect: every
   word lies within three bits of one codeword, so of two words one bit apart, the one
   with even parity offers its nearest codeword and the other all codewords within four
   bits, and they share one. A pair of codeword indices is the join key.
3. Fingerprints that meet under a key are verified by their bit distance.

A fingerprint has about 33 keys. Equal fingerprints are one row throughout, and a key's
fingerprints are joined by a spanning forest, never by all their pairs. Keys with more than
``BLOCK`` fingerprints are cut into blocks, and pairs of blocks are compared in tasks of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.llm.components import smallest_reachable
from vesper.llm.text import utf8
from vesper.session import materialize

SEED = 42
MAX_BITS = 4
#: Bits of the three segments, from the lowest bit up.
SEGMENTS = (22, 21, 21)
#: Fingerprints of one key that one task compares with each other.
BLOCK = 4096
#: Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 16

#: Generator polynomial of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


# --- fingerprints ---------------------------------------------------------------------


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set when it is set in
    more than half of the shingles' XXH64. A text without words has fingerprint zero."""
    found = text.lower().split()
    if not found:
        return 0
    joined = memoryview(b" ".join(found))
    size = min(shingle_words, len(found))
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(found) - size + 1]
    ends = ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        spans = zip(starts[i : i + CHUNK].tolist(), ends[i : i + CHUNK].tolist(), strict=True)
        h = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, row, fp): the fingerprint of every document's whole text, as a signed long.

    ``row`` is a hash of the text, which tells apart rows that share a doc_id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.array([fingerprint(t, shingle_words) for t in utf8(b["text"])], np.uint64)
            yield pa.record_batch({"doc_id": b["doc_id"], "row": b["row"], "fp": pa.array(fp.view(np.int64))})

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("row"), text.alias("text")).mapInArrow(run, "doc_id long, row long, fp long")


# --- keys -----------------------------------------------------------------------------


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome: the error patterns of up to four bits that lead to a codeword, lightest
    first, in a row padded with -1; and how many there are (one or six)."""
    bits = [1 << i for i in range(23)]
    light = [0]
    layer = {0: -1}
    for _ in range(4):
        layer = {e | bits[j]: j for e, top in layer.items() for j in range(top + 1, 23)}
        light += layer
    patterns = np.array(light, np.int64)
    s = _syndrome(patterns)
    order = np.argsort(s, kind="stable")
    counts = np.bincount(s, minlength=2048)
    table = np.full((2048, counts.max()), -1, np.int64)
    rank = np.arange(len(s)) - np.repeat(np.cumsum(counts) - counts, counts)
    table[s[order], rank] = patterns[order]
    return table, counts


def _syndrome(x: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    r = x.astype(np.int64)
    for i in range(22, 10, -1):
        r ^= np.where(r >> i & 1, GENERATOR << (i - 11), 0)
    return r


def codewords(x: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords near each word: the nearest one, and for words of
    odd parity all those within four bits. Rows are padded with -1."""
    table, _ = _golay()
    errors = table[_syndrome(x)]
    near = np.where(errors >= 0, (x[:, None] ^ errors) >> 11, -1)
    near[np.bitwise_count(x) % 2 == 0, 1:] = -1
    return near


def keys(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every key of every fingerprint."""
    rows, found, parts, shift = [], [], [], 0
    for i, n in enumerate(SEGMENTS):
        parts.append((fp >> np.uint64(shift) & np.uint64((1 << n) - 1)).astype(np.int64))
        shift += n
        rows.append(np.arange(len(fp)))
        found.append(parts[i] | i << 32)
    near = [codewords(x) for x in parts]
    odd = [np.bitwise_count(x).astype(np.int64) % 2 for x in parts]
    for i, j in ((0, 1), (0, 2), (1, 2)):
        row, a, b = np.nonzero((near[i] >= 0)[:, :, None] & (near[j] >= 0)[:, None, :])
        rows.append(row)
        found.append(near[i][row, a] << 12 | near[j][row, b] | (odd[i] ^ odd[j])[row] << 24 | (i + j + 2) << 32)
    return np.concatenate(rows), np.concatenate(found)


# --- links ----------------------------------------------------------------------------


def forest(fp: np.ndarray, max_bits: int, first: int | None = None) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the fingerprints within ``max_bits`` of each other.

    Each fingerprint is taken up once and compared with those not reached yet, so a group
    of near copies costs about one comparison a member. With ``first``, only pairs with one
    of the first ``first`` and one of the rest count.
    """
    side = np.arange(len(fp)) < (len(fp) if first is None else first)
    rest, edges = np.arange(len(fp)), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(fp[rest] ^ fp[at]) <= max_bits
            if first is not None:
                near &= side[rest] != side[at]
            reached = rest[near]
            edges += [(fp[at], fp[i]) for i in reached]
            queue += reached.tolist()
            rest = rest[~near]
    return edges


def _linked(key: np.ndarray, fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints of equal keys; rows are sorted by key."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    for step in range(1, 9):  # small groups, all at once
        at = starts[(sizes > step) & (sizes <= 9)]
        size = sizes[(sizes > step) & (sizes <= 9)]
        for off in range(int(size.max(initial=0)) - step):
            i = at[size > off + step] + off
            near = np.bitwise_count(fp[i] ^ fp[i + step]) <= max_bits
            yield fp[i[near]], fp[i[near] + step]
    for a, n in zip(starts[sizes > 9], sizes[sizes > 9], strict=True):
        if edges := forest(fp[a : a + n], max_bits):
            yield tuple(np.array(edges, np.uint64).T)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(key, fp) arrays that hold all rows of each of their keys."""
    key, fp = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for b in batches:
        key = np.r_[key, b["key"].to_numpy()]
        fp = np.r_[fp, b["fp"].to_numpy().view(np.uint64)]
        cut = np.searchsorted(key, key[-1]) if len(key) else 0
        if cut:
            yield key[:cut], fp[:cut]
            key, fp = key[cut:], fp[cut:]
    if len(key):
        yield key, fp


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``max_bits`` (up to 4)
    of each other, though not every pair of a group. ``fps`` has the long column ``fp``."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")

    def spread(batches):
        for b in batches:
            fp = b["fp"].to_numpy().view(np.uint64)
            for i in range(0, len(fp), CHUNK):
                row, key = keys(fp[i : i + CHUNK])
                yield pa.record_batch({"key": pa.array(key), "fp": pa.array(fp[i + row].view(np.int64))})

    def within(batches):
        for key, fp in _runs(batches):
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.repeat(np.diff(np.r_[starts, len(key)]), np.diff(np.r_[starts, len(key)]))
            small = sizes <= BLOCK
            found = [np.zeros((2, 0), np.uint64), *(np.stack(x) for x in _linked(key[small], fp[small], max_bits))] if small.any() else [np.zeros((2, 0), np.uint64)]
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.record_batch({"key": pa.nulls(len(a), pa.int64()), "a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})
            big = fp[~small].view(np.int64)
            yield pa.record_batch({"key": pa.array(key[~small]), "a": pa.array(big), "b": pa.array(big)})

    def between(key, table):
        fp, mine = table["fp"].to_numpy().view(np.uint64), table["block"].to_numpy()
        same = key[1].as_py() == key[2].as_py()
        order = np.argsort(mine, kind="stable")
        edges = forest(fp[order], max_bits, None if same else int((mine == mine.min()).sum()))
        a, b = np.array(edges, np.uint64).reshape(-1, 2).T
        return pa.table({"a": np.ascontiguousarray(a).view(np.int64), "b": np.ascontiguousarray(b).view(np.int64)})

    keyed = fps.select("fp").distinct().mapInArrow(spread, "key long, fp long")
    first = materialize(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(within, "key long, a long, b long"), "simhash-links")
    big = first.filter("key is not null").select("key", F.col("a").alias("fp"))
    blocks = big.join(big.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("n")), "key").withColumn("block", F.pmod(F.xxhash64("fp"), "n"))
    cells = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "fp"
    )
    return first.filter("key is null").select("a", "b").union(cells.groupBy("key", "i", "j").applyInArrow(between, "a long, b long")).distinct()


def _with_roots(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes``, one row a fingerprint, with the ``root`` that all fingerprints of a group share."""
    roots = smallest_reachable(links(classes, max_bits)).withColumnRenamed("node", "fp")
    return classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (columns doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of links reaches, the document
    itself included. Null texts and texts without words have fingerprint zero and are
    linked like any other. Rows with a null doc_id take part and get the smallest id of
    their group, null when all its ids are null. Repeated rows each get their row.
    """
    fps = materialize(fingerprints(docs, shingle_words).drop("row"), "fingerprints")
    classes = materialize(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    classes = _with_roots(classes, max_bits)
    least = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return fps.join(classes.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group of ``docs``: the one with the smallest doc_id.

    Documents without a doc_id come last. Of those that share the doc_id, or have none, the one with
    the smallest hash of its text stays. Exact repeats of a row are one document.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    classes = materialize(fingerprints(docs, shingle_words).groupBy("fp").agg(F.min(order).alias("best")), "fingerprint-classes")
    kept = _with_roots(classes, max_bits).groupBy("root").agg(F.min("best").alias("best")).select(F.col("best.doc_id").alias("_id"), F.col("best.row").alias("_row"))
    packed = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("row"), F.struct(*docs.columns).alias("doc"))
    chosen = packed.join(kept, (F.col("row") == F.col("_row")) & F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    return chosen.dropDuplicates(["id", "row"]).select("doc.*")
