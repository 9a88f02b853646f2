"""Exact nearest-neighbour joins between a table of queries and a table of vectors.

Plan (for every search job in the library):

1. Both sides are cut into blocks inside each group (a collection, or a collection
   and tenant). The number of blocks of a group comes from its row count.
2. A group of one block a side is one task. The blocks of larger groups are packed, one
   row each, and every query block meets every corpus block of its group in a Cartesian
   product, which spreads a hot group over many tasks. The corpus blocks are written to the
   shared work folder once and tasks read them from there, so what is shuffled follows the
   tables however many blocks a row meets. A task passes a long run of corpus blocks by one
   query block, so that few lists of best rows leave.
3. NumPy scores a pair of blocks as a matrix product in double and re-checks the
   shortlisted pairs with the direct per-pair formula, so ranking is exact. A query keeps
   its best ``k`` (ties by the smaller id) from block to block; their worst distance
   rules out most of the next block at once.
4. Only each task's top ``k`` rows leave it; a window per query merges the tasks' lists
   into the final ranking.

No side is collected to the driver and no group of many blocks becomes one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from vesper.session import materialize

CORPUS_BLOCK_ROWS = 16384
QUERY_BLOCK_ROWS = 16384
#: A block of queries meets the corpus in one task, or in parts if there would be fewer tasks than ``LEAST_TASKS`` or
#: more blocks in a part than ``PART_BLOCKS``. Each part sends on the best rows of every query.
LEAST_TASKS = 96
PART_BLOCKS = 128
#: Rows that one task finds within the radius of its queries and puts in order: at most about so many, or fewer to keep ``LEAST_TASKS`` busy.
FOUND_ROWS = 1 << 24
LEAST_FOUND_ROWS = 1 << 20
#: One in so many corpus rows is looked at to foresee how many will be found, which sets the size of blocks and nothing else.
FORESEEN = 64
#: Packed blocks are rows of megabytes: the writer looks at its buffer after each, and tasks can share out a file.
BLOCK_FILES = {"parquet.block.size": 1 << 23, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.enable.dictionary": False}
_CHUNK_ELEMS = 1 << 22  # query chunk x corpus block entries scored at once
_TILE = 1024  # rows of each side: a tile of single-precision products stays in a core's cache

METRICS = ("cosine", "euclidean", "dot", "manhattan", "poincare")

BEST_SCHEMA = "_qid bigint, _cid bigint, distance double, _k int"


def _matrix(arr: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    """Rows of a list<float> Arrow column as an (n, d) float64 matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if n == 0:
        return np.zeros((0, 0))
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(n, -1)


#: Rounding error of a cosine in double precision, for each element.
ROUNDING = float(np.finfo(np.float64).eps)


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", x, x))


def _cosine_distances(q: np.ndarray, c: np.ndarray, den: np.ndarray) -> np.ndarray:
    """Cosine distances of rows whose lengths have the product ``den``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        sim = np.where(den == 0, 0.0, np.einsum("ij,ij->i", q, c) / np.where(den == 0, 1.0, den))
    # vectors of one direction are at distance 0, not at a rounding error on either side of it
    return np.where(np.abs(1.0 - sim) < q.shape[1] * ROUNDING, 0.0, 1.0 - sim)


def pair_distances(metric: str, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Distances from each row of ``q`` to the same row of ``c``, in double."""
    if metric == "cosine":
        return _cosine_distances(q, c, _lengths(q) * _lengths(c))
    if metric == "dot":
        return -np.einsum("ij,ij->i", q, c)
    if metric == "sign_hamming":
        return ((c > 0) != (q > 0)).sum(axis=1).astype(np.float64)
    diff = c - q
    if metric == "manhattan":
        return np.abs(diff).sum(axis=1)
    d2 = np.einsum("ij,ij->i", diff, diff)
    if metric == "euclidean":
        return np.sqrt(d2)
    if metric == "poincare":
        den = (1.0 - np.einsum("ij,ij->i", q, q)) * (1.0 - np.einsum("ij,ij->i", c, c))
        with np.errstate(divide="ignore", invalid="ignore"):
            out = np.arccosh(np.maximum(1.0 + 2.0 * d2 / np.where(den <= 0, 1.0, den), 1.0))
        return np.where(den <= 0, np.inf, out)
    raise ValueError(f"unknown metric {metric!r}")


def exact_distances(metric: str, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Distances from one vector ``q`` to each row of ``c``, in double."""
    return pair_distances(metric, np.repeat(q[None], len(c), axis=0), c)


def _shortlisted(metric: str, q: np.ndarray, c: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Distances of the pairs (``q[i]``, ``c[j]``), a bounded number of pairs at a time."""
    step = max(1, _CHUNK_ELEMS // 16 // max(c.shape[1], 1))
    chunks = [(i[s : s + step], j[s : s + step]) for s in range(0, len(i), step)]
    if metric == "cosine" and len(i) > len(q) + len(c):
        q_len, c_len = _lengths(q), _lengths(c)
        parts = [_cosine_distances(q[a], c[b], q_len[a] * c_len[b]) for a, b in chunks]
    else:
        parts = [pair_distances(metric, q[a], c[b]) for a, b in chunks]
    return np.concatenate(parts) if parts else np.zeros(0)


def _approx_block(metric: str, q: np.ndarray, c: np.ndarray, c_sq: np.ndarray, c_norm: np.ndarray) -> np.ndarray:
    """Distance matrix for a query chunk by matrix products (used to shortlist)."""
    if metric == "sign_hamming":
        sq = np.where(q > 0, 1.0, -1.0)
        sc = np.where(c > 0, 1.0, -1.0)
        return (q.shape[1] - sq @ sc.T) / 2.0
    if metric in ("cosine", "dot", "euclidean", "poincare"):
        g = q @ c.T
        if metric == "dot":
            return -g
        q_sq = np.einsum("ij,ij->i", q, q)
        if metric == "cosine":
            den = np.sqrt(q_sq)[:, None] * c_norm[None, :]
            with np.errstate(divide="ignore", invalid="ignore"):
                sim = np.where(den == 0, 0.0, g / np.where(den == 0, 1.0, den))
            return 1.0 - sim
        d2 = np.maximum(q_sq[:, None] + c_sq[None, :] - 2.0 * g, 0.0)
        if metric == "euclidean":
            return np.sqrt(d2)
        den = (1.0 - q_sq)[:, None] * (1.0 - c_sq)[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            arg = 1.0 + 2.0 * d2 / np.where(den <= 0, 1.0, den)
            out = np.arccosh(np.maximum(arg, 1.0))
        return np.where(den <= 0, np.inf, out)
    # manhattan has no product form; score it directly in bounded chunks
    return np.abs(q[:, None, :] - c[None, :, :]).sum(axis=2)


def _chunk_rows(metric: str, nc: int, d: int) -> int:
    per_row = nc * (d if metric == "manhattan" else 1)
    return max(1, _CHUNK_ELEMS // max(per_row, 1))


class Best:
    """The k rows of least distance found so far for each query of a block, ties by smaller id.

    ``bound`` is the distance of each query's k-th row, infinite until it has k.
    """

    def __init__(self, qids: np.ndarray, ks: np.ndarray):
        self.qids, self.ks = qids, ks
        self.bound = np.full(len(qids), np.inf)
        self.at, self.ids, self.distances = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, at: np.ndarray, ids: np.ndarray, distances: np.ndarray) -> None:
        """Rows found for the queries at the places ``at``."""
        changed = np.zeros(len(self.qids), bool)
        changed[at] = True
        old = changed[self.at]
        rest = self.at[~old], self.ids[~old], self.distances[~old]
        at, ids, distances = np.append(self.at[old], at), np.append(self.ids[old], ids), np.append(self.distances[old], distances)
        order = np.lexsort((ids, distances, at))
        at = at[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        keep = rank < self.ks[at]
        at, ids, distances = at[keep], ids[order][keep], distances[order][keep]
        last = rank[keep] == self.ks[at] - 1
        self.bound[at[last]] = distances[last]
        self.at, self.ids, self.distances = (np.append(a, b) for a, b in zip(rest, (at, ids, distances), strict=True))

    def table(self) -> pa.Table:
        return _table(self.qids[self.at], self.ids, self.distances, self.ks[self.at])


def _within(metric: str, q: np.ndarray, c: np.ndarray, bound: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``q``, in ``c``) of all pairs within each query's finite ``bound``, and of a few beyond it.

    A pair is within when a product of two short vectors made from its rows reaches a limit. Products in single
    precision are fast; the limit leaves room for their rounding.
    """
    q_sq, c_sq = np.einsum("ij,ij->i", q, q), np.einsum("ij,ij->i", c, c)
    if metric == "manhattan":
        rows = _chunk_rows(metric, *c.shape)
        for s in range(0, len(q), rows):
            limit = bound[s : s + rows]
            i, j = np.nonzero(_approx_block(metric, q[s : s + rows], c, c_sq, c_sq) <= (limit + 1e-9 * (1 + limit))[:, None])
            yield i + s, j
        return

    def positive(x):
        return np.where(x > 0, x, 1.0)

    if metric == "cosine":
        a, b, least = q / positive(np.sqrt(q_sq))[:, None], c / positive(np.sqrt(c_sq))[:, None], 1.0 - bound
    elif metric == "dot":
        q_len, c_len = positive(np.sqrt(q_sq)), positive(np.sqrt(c_sq.max()))
        a, b, least = q / q_len[:, None], c / c_len, -bound / (q_len * c_len)
    elif metric == "sign_hamming":
        a, b, least = np.where(q > 0, 1.0, -1.0), np.where(c > 0, 1.0, -1.0), q.shape[1] - 2.0 * bound
    else:
        # |q - c|^2 <= room + bend * (1 - |c|^2), solved for 2qc - |c|^2
        if metric == "euclidean":
            middle = c.mean(axis=0)
            q, c, bend = q - middle, c - middle, np.zeros(len(q))
            q_sq, c_sq = np.einsum("ij,ij->i", q, q), np.einsum("ij,ij->i", c, c)
            room = bound * bound
        else:
            bend, room = (np.cosh(np.minimum(bound, 300.0)) - 1.0) / 2.0 * (1.0 - q_sq), 0.0
        size = positive(c_sq.max())
        a = np.column_stack([2.0 * q / ((1.0 + bend) * np.sqrt(size))[:, None], np.full(len(q), -1.0)])
        b = np.column_stack([c / np.sqrt(size), c_sq / size])
        least = (q_sq - room - bend) / ((1.0 + bend) * size)
    lengths = np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b).max())
    least = least - 4.0 * np.finfo(np.float32).eps * (a.shape[1] + 4) * (lengths + np.abs(least))
    with np.errstate(over="ignore", invalid="ignore"):
        a, b, least = a.astype(np.float32), b.astype(np.float32), least.astype(np.float32)
        tile = np.empty(_TILE * _TILE, np.float32)
        for s in range(0, len(a), _TILE):
            for t in range(0, len(b), _TILE):
                aa, bb, limit = a[s : s + _TILE], b[t : t + _TILE], least[s : s + _TILE]
                product = np.matmul(aa, bb.T, out=tile[: len(aa) * len(bb)].reshape(len(aa), len(bb)))
                # "not below" keeps what overflowed
                some = np.flatnonzero(~(product.max(axis=1) < limit))
                if len(some):
                    i, j = np.nonzero(~(product[some] < limit[some, None]))
                    yield some[i] + s, j + t


def _first_k(metric: str, ks: np.ndarray, q: np.ndarray, c: np.ndarray, allowed) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``q``, in ``c``) of each query's k nearest rows, and of those within a small tolerance of the k-th."""
    c_sq = np.einsum("ij,ij->i", c, c)
    c_norm = np.sqrt(c_sq)
    rows = _chunk_rows(metric, *c.shape)
    for s in range(0, len(q), rows):
        approx = _approx_block(metric, q[s : s + rows], c, c_sq, c_norm)
        for i, row in enumerate(approx, start=s):
            mask = allowed(i)
            row = row if mask is None else np.where(mask, row, np.inf)
            k = int(min(ks[i], len(c) if mask is None else mask.sum()))
            if k <= 0:
                continue
            kth = np.partition(row, k - 1)[k - 1]
            if np.isfinite(kth):
                at = np.flatnonzero(row <= kth + 1e-9 * (1.0 + abs(kth)))
            else:
                at = np.arange(len(c)) if mask is None else np.flatnonzero(mask)
            yield np.full(len(at), i), at


def add_nearest(best: Best, metric: str, q: np.ndarray, cids: np.ndarray, c: np.ndarray, allowed=None) -> None:
    """Add a corpus block's rows to each query's ``best``. Shortlisted pairs are re-scored one by one, so the order is exact.

    ``allowed(i)`` may return a boolean mask of the corpus rows query ``i`` may see.
    """
    # queries without a bound get one from the first rows; each further part doubles the rows seen, so few of it are within the bound
    ends = [1024 + 8 * int(best.ks.max(initial=0))] if np.isinf(best.bound).any() else [len(c)]
    while ends[-1] < len(c):
        ends.append(2 * ends[-1])
    for part in (slice(start, end) for start, end in zip([0, *ends], ends)):
        cc, ids = c[part], cids[part]
        if not len(cc):
            continue

        def seen(i: int):
            mask = allowed(i) if allowed is not None else None
            return None if mask is None else mask[part]

        found = []
        bounded, free = np.flatnonzero(np.isfinite(best.bound)), np.flatnonzero(np.isinf(best.bound))
        shortlists = chain(
            ((bounded[i], j) for i, j in _within(metric, q[bounded], cc, best.bound[bounded])),
            ((free[i], j) for i, j in _first_k(metric, best.ks[free], q[free], cc, lambda i: seen(free[i]))),
        )
        for i, j in _batched(shortlists):
            if allowed is not None:
                starts = np.flatnonzero(np.diff(i, prepend=-1))
                keep = [np.ones(len(js), bool) if (m := seen(one)) is None else m[js] for one, js in zip(i[starts], np.split(j, starts[1:]))]
                keep = np.concatenate(keep)
                i, j = i[keep], j[keep]
            d = _shortlisted(metric, q, cc, i, j)
            keep = d <= best.bound[i]
            found.append((i[keep], ids[j[keep]], d[keep]))
        if found:
            best.add(*(np.concatenate(x) for x in zip(*found)))


def _batched(pairs: Iterator[tuple[np.ndarray, np.ndarray]], least: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer, larger arrays."""
    held, n = [], 0
    for pair in pairs:
        held.append(pair)
        n += len(pair[0])
        if n >= least:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, n = [], 0
    if n:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _table(a, b, d, kk) -> pa.Table:
    return pa.table(
        {
            "_qid": pa.array(a, pa.int64()),
            "_cid": pa.array(b, pa.int64()),
            "distance": pa.array(d, pa.float64()),
            "_k": pa.array(kk, pa.int32()),
        }
    )


def _pass_matrix(fids: np.ndarray, passes: pa.ChunkedArray, nc: int):
    """Boolean corpus-row x filter matrix from each row's list of passed filter ids."""
    if isinstance(passes, pa.ChunkedArray):
        passes = passes.combine_chunks()
    uf = np.unique(fids[fids != NO_FILTER])
    lens = passes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = passes.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(nc), lens)
    m = np.zeros((nc, max(len(uf), 1)), dtype=bool)
    if len(uf) and len(flat):
        idx = np.searchsorted(uf, flat)
        idx_c = np.minimum(idx, len(uf) - 1)
        hit = uf[idx_c] == flat
        m[rows[hit], idx_c[hit]] = True
    col = {int(f): j for j, f in enumerate(uf)}

    def allowed(i: int):
        f = int(fids[i])
        if f == NO_FILTER:
            return None
        j = col.get(f)
        return m[:, j] if j is not None else np.zeros(nc, dtype=bool)

    return allowed


def _both(a, b):
    """Rows that both masks allow; a mask of None allows all."""

    def allowed(i: int):
        x, y = a(i), b(i)
        return y if x is None else x & y

    return allowed


#: Scores a block of queries against blocks of the corpus, one after another.
Scorer = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


def _alike(a: np.ndarray, b: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``a``, in ``b``) of all bit codes that differ in at most ``most`` bits, a bounded number at a time."""
    codes, first = np.unique(a[order := np.argsort(a, kind="stable")], return_index=True)
    for code, same in zip(codes, np.split(order, first[1:])):
        near = np.flatnonzero(np.bitwise_count(b ^ code) <= most)
        step = max(1, _CHUNK_ELEMS // 4 // max(len(near), 1))
        for i in (same[s : s + step] for s in range(0, len(same) if len(near) else 0, step)):
            yield np.repeat(i, len(near)), np.tile(near, len(i))


def _top_k_of_codes(metric: str, most: int) -> Scorer:
    """Ranks only the corpus rows whose bit code is near the query's."""

    def score(left: pa.Table, rights: Iterator[pa.Table]) -> Iterator[pa.Table]:
        q, codes = _matrix(left.column("_qvec"), left.num_rows), left.column("_qcode").to_numpy()
        best = Best(left.column("_qid").to_numpy(), left.column("_k").to_numpy())
        for right in rights:
            c, ids = _matrix(right.column("_cvec"), right.num_rows), right.column("_cid").to_numpy()
            for i, j in _batched(_alike(codes, right.column("_ccode").to_numpy(), most), _CHUNK_ELEMS // 4):
                d = _shortlisted(metric, q, c, i, j)
                keep = d <= best.bound[i]
                best.add(i[keep], ids[j[keep]], d[keep])
        yield best.table()

    return score


def _top_k(metric_fixed: str | None, filtered: bool, bounded: bool = False) -> Scorer:
    def score(left: pa.Table, rights: Iterator[pa.Table]) -> Iterator[pa.Table]:
        metric = metric_fixed or str(left.column("_metric")[0].as_py()).lower()
        q = _matrix(left.column("_qvec"), left.num_rows)
        qids, ks = left.column("_qid").to_numpy(), left.column("_k").to_numpy()
        best = Best(qids, ks)
        for right in rights:
            c = _matrix(right.column("_cvec"), right.num_rows)
            allowed = None
            if filtered:
                allowed = _pass_matrix(left.column("_fid").to_numpy(), right.column("_passes"), len(c))
            if bounded:
                allowed = _both(allowed, _inside(left, right)) if filtered else _inside(left, right)
            add_nearest(best, metric, q, right.column("_cid").to_numpy(), c, allowed)
        yield best.table()

    return score


def _inside(left: pa.Table, right: pa.Table):
    lo, hi, at = left.column("_lo").to_numpy(), left.column("_hi").to_numpy(), right.column("_at").to_numpy()
    return lambda i: (at >= lo[i]) & (at <= hi[i])


NO_FILTER = -1  # filter id of a query that sees every corpus row of its group


def _blocks(df: DataFrame, groups: list[str], rows_per_block: int, name: str) -> DataFrame:
    """Per group: number of blocks so each holds about ``rows_per_block`` rows."""
    return df.groupBy(*groups).agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(rows_per_block))).cast("int").alias(name)
    )


def _packed(df: DataFrame, groups: list[str], block: str, name: str) -> DataFrame:
    """One row per group and block, with the block's other columns as an Arrow stream in ``name``."""
    keys = [*groups, block]
    schema = StructType([*df.select(*groups).schema.fields]).add(block, IntegerType()).add(name, BinaryType())

    def pack(rows: pa.Table) -> pa.Table:
        one = rows.select(keys).slice(0, 1)
        rows = rows.drop_columns(groups + [block]).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as out:
            out.write_table(rows)
        return one.append_column(name, pa.array([sink.getvalue().to_pybytes()], pa.binary()))

    # rows that already lie together by group would otherwise be packed by one task a group
    return df.repartition(*keys).groupBy(*keys).applyInArrow(pack, schema)


def _unpacked(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def score_blocks(
    q: DataFrame, c: DataFrame, groups: list[str], query_block_rows: int, corpus_block_rows: int, score: Scorer, schema: str, found_rows: DataFrame | None = None
) -> DataFrame:
    """What ``score`` finds between all queries and all corpus rows of their group.

    ``q`` needs ``_qid``, ``c`` needs ``_cid``; rows of one id share a block. ``score`` gets a block of
    queries with some or all corpus blocks of its group, and no empty block. With ``found_rows`` (groups, ``_found``: about
    how many rows will be found) it always gets all, and blocks of queries are small enough to hold what they find.
    """
    q, c = q.dropna(subset=groups), c.dropna(subset=groups)
    nb = _blocks(q, groups, query_block_rows, "_nqb").join(_blocks(c, groups, corpus_block_rows, "_ncb"), groups)
    if found_rows is not None:
        least = [F.ceil(F.col("_found") / FOUND_ROWS), F.least(F.ceil(F.col("_found") / LEAST_FOUND_ROWS), F.lit(LEAST_TASKS))]
        nb = nb.join(found_rows, groups, "left").withColumn("_nqb", F.greatest("_nqb", *least).cast("int"))
    # groups of several blocks are few, at most one for each block's worth of rows
    several = F.when(F.greatest("_nqb", "_ncb") > 1, F.struct(*groups, "_nqb", "_ncb"))
    n_groups, large = nb.agg(F.count("*"), F.collect_list(several)).first()

    def together(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(score(left, iter([right]))) if left.num_rows and right.num_rows else []
        return pa.concat_tables(found) if found else empty

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((tuple(b.column(k)[i].as_py() for k in (*groups, "_qb")), b.column("_q")[i], b.column("_c")[i]) for b in batches for i in range(b.num_rows))
        for _, same in groupby(rows, key=lambda row: row[0]):
            first = next(same)
            for found in score(_unpacked(first[1]), (_unpacked(row[2]) for row in chain([first], same))):
                yield from found.to_batches()

    def cogrouped(q: DataFrame, c: DataFrame) -> DataFrame:
        return q.groupBy(*groups).cogroup(c.groupBy(*groups)).applyInArrow(together, schema)

    empty = _no_rows(schema)
    if not large:
        return cogrouped(q, c)
    first_q, first_c = (list(accumulate((g[n] for g in large), initial=0)) for n in ("_nqb", "_ncb"))
    fields = [*q.select(*groups).schema.fields, *(StructField(n, IntegerType()) for n in ("_nqb", "_ncb", "_q0", "_c0"))]
    sizes = F.broadcast(q.sparkSession.createDataFrame([(*g, i, j) for g, i, j in zip(large, first_q, first_c)], StructType(fields)))

    def numbered(df: DataFrame, row: str, n: str, start: str, block: str) -> DataFrame:
        number = F.col(start) + F.pmod(F.xxhash64(row), F.col(n))
        return df.join(sizes, groups).withColumn(block, number.cast("int")).drop("_nqb", "_ncb", "_q0", "_c0")

    n_q, n_c = first_q[-1], first_c[-1]
    parts = 1 if found_rows is not None else min(n_c, max(-(-LEAST_TASKS // n_q), -(-n_c // PART_BLOCKS)))
    # blocks have numbers of their own, from 0, which deal them out evenly
    many_q = _packed(numbered(q, "_qid", "_nqb", "_q0", "_qb"), groups, "_qb", "_q").repartitionById(n_q, "_qb")
    many_c = materialize(_packed(numbered(c, "_cid", "_ncb", "_c0", "_cb"), groups, "_cb", "_c"), "blocks", **BLOCK_FILES).coalesce(parts)
    # a task holds the blocks of the right side and passes those of the left side by them
    found = many_c.hint("shuffle_replicate_nl").join(many_q, groups).mapInArrow(pairs, schema)
    if len(large) == n_groups:
        return found
    return found.union(cogrouped(q.join(sizes, groups, "left_anti"), c.join(sizes, groups, "left_anti")))


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}


def _no_rows(schema: str) -> pa.Table:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in schema.split(", "))]).empty_table()


def _sides(queries, corpus, groups, qid, qvec, cid, cvec, kcol, metric_col, q_extra=(), c_extra=()):
    q = queries.select(
        *[F.col(g).alias(g) for g in groups],
        F.col(qid).cast("bigint").alias("_qid"),
        F.col(qvec).alias("_qvec"),
        kcol.cast("int").alias("_k"),
        *([F.lower(F.col(metric_col)).alias("_metric")] if metric_col else []),
        *q_extra,
    )
    c = corpus.select(
        *[F.col(g).alias(g) for g in groups], F.col(cid).cast("bigint").alias("_cid"), F.col(cvec).alias("_cvec"), *c_extra
    )
    return q, c


def knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    k: int | Column | str,
    metric: str | None = None,
    metric_col: str | None = None,
    groups: list[str] | None = None,
    qid: str = "query_id",
    qvec: str = "query_vector",
    cid: str = "point_id",
    cvec: str = "vector",
    query_filter: str | None = None,
    corpus_passes: str | None = None,
    query_range: tuple[Column, Column] | None = None,
    corpus_at: Column | None = None,
    codes: tuple[str, str, int] | None = None,
    corpus_block_rows: int = CORPUS_BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Exact k nearest corpus rows for every query row.

    ``k`` is an int or a per-query column. The metric is fixed (``metric``) or read
    from a query column (``metric_col``) that is constant within each group.
    ``groups`` are equality keys both sides share (search stays inside a group).
    With ``query_filter`` (a bigint filter id per query, ``NO_FILTER`` for none) and
    ``corpus_passes`` (array<bigint> of the filter ids each corpus row passes), each
    query ranks only the rows that pass its filter, so k rows return whenever k pass.
    With ``query_range`` (lowest and highest value, bigint) and ``corpus_at``, each query ranks
    only the rows whose value lies in its range, both ends included.
    With ``codes`` (a bigint column of each side, and a number of bits) each query ranks only the rows
    whose code differs from its own in at most so many bits; it takes a fixed metric and no other limit.
    Returns (qid, rank, cid, distance); ties by smaller cid, rank from 1.
    Vectors must already be valid (same length within a group, finite).
    """
    groups = list(groups or [])
    kcol = F.lit(k) if isinstance(k, int) else (F.col(k) if isinstance(k, str) else k)
    if metric is None and metric_col is None:
        raise ValueError("give metric or metric_col")
    filtered = query_filter is not None
    q_extra = [F.coalesce(F.col(query_filter), F.lit(NO_FILTER).cast("bigint")).alias("_fid")] if filtered else []
    c_extra = [F.col(corpus_passes).alias("_passes")] if filtered else []
    if query_range is not None:
        q_extra += [c.cast("bigint").alias(name) for c, name in zip(query_range, ("_lo", "_hi"), strict=True)]
        c_extra.append(corpus_at.cast("bigint").alias("_at"))
    if codes is not None:
        if filtered or query_range is not None or metric is None:
            raise ValueError("codes need a fixed metric and take no filter or range")
        q_extra.append(F.col(codes[0]).cast("bigint").alias("_qcode"))
        c_extra.append(F.col(codes[1]).cast("bigint").alias("_ccode"))
    q, c = _sides(queries, corpus, groups, qid, qvec, cid, cvec, kcol, metric_col, q_extra, c_extra)
    q = q.filter(F.col("_k") > 0)
    if not groups:
        q = q.withColumn("_g", F.lit(0))
        c = c.withColumn("_g", F.lit(0))
        groups = ["_g"]
    score = _top_k_of_codes(metric.lower(), codes[2]) if codes else _top_k(metric.lower() if metric else None, filtered, query_range is not None)
    cells = score_blocks(q, c, groups, query_block_rows, corpus_block_rows, score, BEST_SCHEMA)
    w = Window.partitionBy("_qid").orderBy("distance", "_cid")
    ranked = cells.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("_k"))
    return ranked.select(
        F.col("_qid").alias(qid), F.col("rank").cast("int").alias("rank"), F.col("_cid").alias(cid), "distance"
    )


# --- other scores over the same blocks --------------------------------------------


def softmax_denominators(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    temperature: float,
    groups: list[str] | None = None,
    qid: str = "query_id",
    qvec: str = "query_vector",
    cid: str = "point_id",
    cvec: str = "vector",
    corpus_block_rows: int = CORPUS_BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Per query: sum over all corpus rows of exp((cos - 1) / T), i.e. the softmax
    denominator of exp(cos / T) scaled by exp(-1 / T) so no term overflows."""
    groups = list(groups or [])
    q, c = _sides(queries, corpus, groups, qid, qvec, cid, cvec, F.lit(1), None)
    if not groups:
        q = q.withColumn("_g", F.lit(0))
        c = c.withColumn("_g", F.lit(0))
        groups = ["_g"]
    t = float(temperature)

    def score(left: pa.Table, rights: Iterator[pa.Table]) -> Iterator[pa.Table]:
        qm = _matrix(left.column("_qvec"), left.num_rows)
        sums = np.zeros(len(qm))
        for right in rights:
            cm = _matrix(right.column("_cvec"), right.num_rows)
            c_norm = np.sqrt(np.einsum("ij,ij->i", cm, cm))
            chunk = _chunk_rows("cosine", *cm.shape)
            for s in range(0, len(qm), chunk):
                sims = 1.0 - _approx_block("cosine", qm[s : s + chunk], cm, c_norm * c_norm, c_norm)
                sums[s : s + chunk] += np.exp((sims - 1.0) / t).sum(axis=1)
        yield pa.table({"_qid": left.column("_qid"), "_s": pa.array(sums, pa.float64())})

    cells = score_blocks(q, c, groups, query_block_rows, corpus_block_rows, score, "_qid bigint, _s double")
    return cells.groupBy(F.col("_qid").alias(qid)).agg(F.sum("_s").alias("denominator"))


def range_join(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    radius: str,
    metric_col: str,
    groups: list[str],
    qid: str = "query_id",
    qvec: str = "query_vector",
    cid: str = "point_id",
    cvec: str = "vector",
) -> DataFrame:
    """(qid, rank, cid, distance, radius) of all corpus rows of a query's group within its ``radius``, a column.

    A distance above the radius by a rounding error only (1e-12 of it) counts as within. rank runs from 1 by
    distance, ties by smaller cid. What is found may grow with the product of both tables, so it is ranked in the task
    that finds it and never shuffled: each task passes the whole corpus of a group by a block of queries.
    """
    q, c = _sides(queries, corpus, groups, qid, qvec, cid, cvec, F.lit(1), metric_col, [F.col(radius).cast("double").alias("_radius")])

    def near(left: pa.Table, rights: Iterator[pa.Table]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(place of the query, cid, distance) of what is found, one corpus block after another."""
        metric, qm = left.column("_metric")[0].as_py(), _matrix(left.column("_qvec"), left.num_rows)
        limit = left.column("_radius").to_numpy()
        limit = limit + 1e-12 * (1 + np.abs(limit))
        for right in rights:
            cm, cids = _matrix(right.column("_cvec"), right.num_rows), right.column("_cid").to_numpy()
            for i, j in _batched(_within(metric, qm, cm, limit)):
                d = _shortlisted(metric, qm, cm, i, j)
                keep = d <= limit[i]
                yield i[keep].astype(np.min_scalar_type(len(qm))), cids[j[keep]], d[keep]

    def count(left: pa.Table, rights: Iterator[pa.Table]) -> Iterator[pa.Table]:
        found = sum((np.bincount(i, minlength=left.num_rows) for i, _, _ in near(left, rights)), np.zeros(left.num_rows, np.int64))
        yield pa.table({"_qid": left.column("_qid"), "_n": found})

    def ranked(left: pa.Table, rights: Iterator[pa.Table]) -> Iterator[pa.Table]:
        qids, radii = left.column("_qid").to_numpy(), left.column("_radius").to_numpy()
        found = list(near(left, rights))
        if not found:
            return
        at, ids, distances = (np.concatenate(x) for x in zip(*found))
        del found
        order = np.argsort(at, kind="stable")
        ends = np.cumsum(np.bincount(at, minlength=len(qids)))
        for i, (start, end) in enumerate(zip([0, *ends], ends)):
            if start == end:
                continue
            d, c = distances[order[start:end]], ids[order[start:end]]
            by = np.argsort(d)
            if (np.diff(d[by]) == 0).any():
                by = np.lexsort((c, d))
            n = end - start
            yield pa.table({"_qid": np.full(n, qids[i]), "rank": np.arange(1, n + 1, dtype=np.int32), "_cid": c[by], "distance": d[by], "_radius": np.full(n, radii[i])})

    some = c.filter(F.pmod(F.xxhash64("_cid"), F.lit(FORESEEN)) == 0)
    counts = score_blocks(q, some, groups, QUERY_BLOCK_ROWS, CORPUS_BLOCK_ROWS, count, "_qid bigint, _n bigint")
    foreseen = q.select(*groups, "_qid").join(counts, "_qid").groupBy(*groups).agg((F.sum("_n") * FORESEEN).alias("_found"))
    schema = "_qid bigint, rank int, _cid bigint, distance double, _radius double"
    cells = score_blocks(q, c, groups, QUERY_BLOCK_ROWS, CORPUS_BLOCK_ROWS, ranked, schema, foreseen)
    return cells.select(F.col("_qid").alias(qid), "rank", F.col("_cid").alias(cid), "distance", F.col("_radius").alias(radius))


def similarity_self_join(
    corpus: DataFrame,
    *,
    threshold: float,
    groups: list[str] | None = None,
    cid: str = "point_id",
    cvec: str = "vector",
    corpus_block_rows: int = CORPUS_BLOCK_ROWS,
) -> DataFrame:
    """All pairs (a, b), a < b, with cosine similarity >= threshold (zero vectors: 0).

    Blocks are scored as matrix products and re-checked pair by pair
    near the threshold; only qualifying pairs leave the task.
    """
    groups = list(groups or [])
    if not groups:
        corpus = corpus.withColumn("_g", F.lit(0))
        groups = ["_g"]
    base = corpus.select(*[F.col(g).alias(g) for g in groups], F.col(cid).cast("bigint").alias("_cid"), F.col(cvec).alias("_cvec"))
    q = corpus.select(*[F.col(g).alias(g) for g in groups], F.col(cid).cast("bigint").alias("_qid"), F.col(cvec).alias("_qvec"))
    thr = float(threshold)

    def score(left: pa.Table, rights: Iterator[pa.Table]) -> Iterator[pa.Table]:
        qm, qids = _matrix(left.column("_qvec"), left.num_rows), left.column("_qid").to_numpy()
        for right in rights:
            cm, cids = _matrix(right.column("_cvec"), right.num_rows), right.column("_cid").to_numpy()
            for i, j in _batched(_within("cosine", qm, cm, np.full(len(qm), 1.0 - thr))):
                i, j = i[qids[i] < cids[j]], j[qids[i] < cids[j]]
                exact = 1.0 - _shortlisted("cosine", qm, cm, i, j)
                keep = exact >= thr
                yield pa.table({"a": qids[i[keep]], "b": cids[j[keep]], "similarity": exact[keep]})

    return score_blocks(q, base, groups, corpus_block_rows, corpus_block_rows, score, "a bigint, b bigint, similarity double")
