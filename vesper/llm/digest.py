"""SHA-256 of values joined in order, for lists too long to hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digest of no values.
EMPTY = hashlib.sha256().hexdigest()


def joined_sha256(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], value: str, separator: str) -> DataFrame:
    """(*key, sha256): lowercase digest of each key's ``value`` strings, in ``order``, joined by ``separator``.

    The key columns are longs without nulls. A task reads its sorted rows as a stream and holds one
    digest, not the list.
    """
    mark = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for b in batches:
            done = []
            for *k, v in zip(*(b[c].to_pylist() for c in (*key, "_value")), strict=True):
                if k == at:
                    digest.update(mark)
                else:
                    if at is not None:
                        done.append((*at, digest.hexdigest()))
                    at, digest = k, hashlib.sha256()
                digest.update(v.encode())
            yield table(done)
        if at is not None:
            yield table([(*at, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * (len(key) + 1)
        kinds = [pa.int64()] * len(key) + [pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=[*key, "sha256"])

    rows = df.withColumn("_value", F.col(value))
    return rows.repartition(*key).sortWithinPartitions(*key, *order).select(*key, "_value").mapInArrow(run, ", ".join(f"{k} long" for k in key) + ", sha256 string")
