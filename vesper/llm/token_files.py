"""Token ids of a corpus in a fixed-width packed file format.

Every id takes as few bits as the vocabulary needs, so any id's place follows from its
number. A set of files is a folder with two Parquet tables, which any store that Spark
reaches can hold and whose writes survive lost tasks:

``blocks``  (shard, block, doc_ids, n_tokens, packed): the ids of consecutive documents as
            one little-endian bit string, with each document's count.
``index``   (shard, block, start, size, bits): the number of ids before the block, the ids in
            it, and the bits of an id. Reading one range needs the blocks it names only.

Shards and blocks are in ascending order of doc_id.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A block ends with the document that brings it to this many ids.
BLOCK_TOKENS = 1 << 18
#: Pieces of text whose ids a task remembers.
MEMORY = 1_200_000
#: Documents encoded at a time.
GROUP = 64

#: Letters with the space before them, up to white space or ASCII punctuation; else all up to
#: white space; or white space. The tokenizer cuts the text at each of these places too.
PIECES = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\s!-@\[-`{-~]|\Z)| ?\S+|\s+(?!\S)|\s")


class Encoder:
    """Ids of whole texts from a byte-level BPE file of the ``tokenizers`` library.

    Words repeat, so each distinct piece goes through the library once and its ids are
    reused, as are those of each word with the space before it. Texts in which pieces could
    be cut differently (special tokens, control characters that only Python takes for white
    space) go through the library whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.whole = [*"\x1c\x1d\x1e\x1f", *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _join(self, cut: list[list[str]]) -> list[bytes]:
        """Ids of texts that are cut into pieces."""
        new = list(set().union(*cut).difference(self.pieces))
        self.pieces.update(zip(new, self._library(new), strict=True))
        return [b"".join(map(self.pieces.__getitem__, p)) for p in cut]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > MEMORY or len(self.pieces) > MEMORY:
            self.words.clear()
            self.pieces.clear()
        split = [t.split(" ") for t in texts]
        new = set().union(*(s[1:] for s in split)).difference(self.words)
        # more than one white-space character in a row: such texts are cut as a whole
        runs = {w for w in new if not w or w[0].isspace()}
        new = list(new - runs)
        self.words.update(zip(new, self._join([PIECES.findall(" " + w) for w in new]), strict=True))
        starts = self._join([PIECES.findall(s[0]) for s in split])
        out = []
        for text, start, words in zip(texts, starts, split, strict=True):
            if any(t in text for t in self.whole):
                ids = self._library([text])[0]
            elif runs and not runs.isdisjoint(words[1:]):
                ids = self._join([PIECES.findall(text)])[0]
            else:
                ids = b"".join([start, *map(self.words.__getitem__, words[1:])])
            out.append(np.frombuffer(ids, "<u4"))
        for w in new:  # words joined by a line break hardly ever come again
            if "\n" in w:
                del self.words[w]
        return out


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _encoded(batch: pa.RecordBatch, path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, shard, ids) of each row."""
    for i in range(0, batch.num_rows, GROUP):
        part = batch.slice(i, GROUP)
        texts = [t or "" for t in part["text"].to_pylist()]
        yield from zip(part["doc_id"].to_pylist(), part["shard"].to_pylist(), _encoder(path)(texts), strict=True)


def vocabulary_bits(path: str) -> int:
    """Bits that the largest id of a tokenizer file needs."""
    from tokenizers import Tokenizer

    return max(1, (max(Tokenizer.from_file(path).get_vocab(with_added_tokens=True).values())).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a little-endian string of ``bits`` bits each."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` on, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, first * bits // 8).astype("<u4")
    low = first * bits // 8
    raw = np.frombuffer(packed, np.uint8, -(-(first + count) * bits // 8) - low, low)
    each = np.unpackbits(raw, bitorder="little")[first * bits - 8 * low :][: count * bits].reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").astype("<u4") @ (1 << 8 * np.arange(-(-bits // 8), dtype="<u4"))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 0) -> None:
    """Encode the whole text of every row of ``docs`` (doc_id, text) and write the files.

    A null text is empty; ``end_id`` follows each document. Rows without a doc_id come
    first, and rows that repeat a doc_id follow each other. ``path`` must not exist.
    """
    bits = vocabulary_bits(tokenizer)
    tail = np.array([] if end_id is None else [end_id], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, parts, total, block, shard = [], [], [], 0, 0, None

        def row():
            packed = pack(np.concatenate(parts), bits)
            return pa.record_batch(
                {"shard": [shard], "block": [block], "doc_ids": pa.array([ids], pa.list_(pa.int64())), "n_tokens": pa.array([counts], pa.list_(pa.int64())), "packed": pa.array([packed], pa.binary())}
            )

        for b in batches:
            for doc, shard, found in _encoded(b, tokenizer):
                found = np.concatenate([found, tail])
                ids.append(doc)
                counts.append(len(found))
                parts.append(found)
                total += len(found)
                if total >= BLOCK_TOKENS:
                    yield row()
                    ids, counts, parts, total, block = [], [], [], 0, block + 1
        if ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("shard", F.spark_partition_id().cast("long"))
    blocks = ordered.mapInArrow(encode, "shard long, block long, doc_ids array<long>, n_tokens array<long>, packed binary")
    blocks.write.option("compression", "zstd").parquet(f"{path}/blocks")

    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("all"))
    before = shards.select("shard", (F.sum("all").over(Window.orderBy("shard")) - F.col("all")).alias("before"))
    start = F.col("before") + F.sum("size").over(Window.partitionBy("shard").orderBy("block")) - F.col("size")
    sizes.join(before, "shard").select("shard", "block", start.alias("start"), "size", F.lit(bits).alias("bits")).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files.

    ``start`` counts the ids before the document, ``ids_crc32`` is the unsigned CRC-32 of its
    ids as little-endian 32-bit integers, and ``ids`` holds them as such bytes.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(b.num_rows):
                counts = np.array(b["n_tokens"][r].as_py(), np.int64)
                first = np.cumsum(counts) - counts
                packed, bits = b["packed"][r].as_buffer(), b["bits"][r].as_py()
                ids = [unpack(packed, bits, a, n).tobytes() for a, n in zip(first.tolist(), counts.tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": b["doc_ids"][r].values,
                        "start": pa.array(first + b["start"][r].as_py()),
                        "n_tokens": pa.array(counts),
                        "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )

    blocks, index = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/index")
    return blocks.join(index, ["shard", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """Ids number ``start`` to ``start + count`` of the corpus, from the blocks that hold them."""
    index = spark.read.parquet(f"{path}/index").filter((F.col("start") < start + count) & (F.col("start") + F.col("size") > start))
    parts = []
    for r in spark.read.parquet(f"{path}/blocks").join(F.broadcast(index), ["shard", "block"]).select("start", "size", "bits", "packed").orderBy("start").toLocalIterator():
        first = max(0, start - r["start"])
        parts.append(unpack(r["packed"], r["bits"], first, min(r["size"], start + count - r["start"]) - first))
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
