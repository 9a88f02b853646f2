"""Near-duplicate groups of embedding vectors by NN-descent.

Two vectors are linked when their cosine reaches a threshold t. A group of near copies may hold a
large share of all vectors, so its pairs are neither written nor compared:

1. Equal vectors are one point. Points are put in the order of random projections, where similar
   ones come close to each other, and compared in blocks. In a block, a leader takes the points within
   half of t's angle; these are all linked to each other, by the triangle inequality. Leaders go
   on to the next order until few find another leader that near.
2. Over the leaders, NN-descent refines lists of nearest neighbours: the points that name a
   point, or that it names, are compared with each other, and each keeps the best. A list that is full of
   neighbours near enough to matter is doubled.
3. Neighbouring leaders' members are compared in double precision, in blocks. This gives each member's
   number of links, and the links between leaders give the groups.
4. An audit compares a fixed number of vectors with all others. While the recall is too low, more orders
   and rounds follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesper.llm.components import smallest_reachable
from vesper.session import materialize

#: Points that are compared with each other where they meet in an order.
BLOCK = 256
#: Neighbours a list starts with, and random orders that fill it.
NEIGHBOURS, ORDERS = 8, 4
#: Members of a cell, and neighbours of one pivot, that a task compares at a time.
CELL, PIVOT = 2048, 64
#: A round is the last when it finds leaders for no more than this share of points, or no more than this
#: share of the neighbours that matter.
SETTLED = 0.001
#: Vectors that the audit compares with all others, and the recall it asks for.
AUDIT, RECALL = 2000, 0.98
#: Above the rounding errors of single precision.
SLACK = 1e-5


def _matrix(column: pa.Array, kind: str = "f8") -> np.ndarray:
    """Rows of equal length from a column of packed numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit): each vector divided by its length, as packed doubles; null for a vector that
    is null or zero or holds a component that is null or not finite."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            units = []
            for v in b["v"]:
                x = np.array([np.nan], "f8") if not v.is_valid or v.values.null_count else v.values.to_numpy()
                most = np.abs(x).max(initial=0)
                x = x / most if 0 < most < np.inf else None
                units.append(None if x is None else (x / np.linalg.norm(x)).tobytes())
            yield pa.record_batch({"vec_id": b["vec_id"], "unit": pa.array(units, pa.binary())})

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v")).mapInArrow(run, "vec_id long, unit binary")


def in_blocks(points: DataFrame, seeds: range, compare, schema: str) -> DataFrame:
    """``compare(ids, units)`` on blocks of points that are close in the random order of each seed.

    The order is cut into blocks by place alone, so equal keys never make a large block.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for seed in seeds:
                sizes = np.array([len(u) for u in b["unit"].to_pylist()])
                for size in np.unique(sizes):
                    rows = b.filter(pa.array(sizes == size))
                    planes = np.random.default_rng([seed, int(size)]).standard_normal((size // 8, 62))
                    key = (_matrix(rows["unit"]) @ planes > 0) @ (1 << np.arange(61, -1, -1))
                    series = pa.array(np.full(len(rows), seed * 2**32 + size))
                    yield pa.record_batch({"series": series, "key": pa.array(key), "id": rows["id"], "unit": rows["unit"]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            held = b if held is None else pa.concat_batches([held, b])
            while len(held) >= 2 * BLOCK:
                n = int((held["series"].to_numpy()[:BLOCK] == held["series"][0].as_py()).sum())
                yield compare(held["id"].to_numpy()[:n], _matrix(held["unit"][:n]))
                held = held[n:]
        while held is not None and len(held):
            n = int((held["series"].to_numpy()[: 2 * BLOCK] == held["series"][0].as_py()).sum())
            yield compare(held["id"].to_numpy()[:n], _matrix(held["unit"][:n]))
            held = held[n:]

    keyed = points.select("id", "unit").mapInArrow(place, "series long, key long, id long, unit binary")
    return keyed.repartitionByRange("series", "key", "id").sortWithinPartitions("series", "key", "id").mapInArrow(run, schema)


def find_leaders(points: DataFrame, near: float, seed: int) -> tuple[DataFrame, int]:
    """(id, unit, leader) for ``points`` (id, unit), and the next unused seed.

    Every point has a cosine of ``near`` or more with its leader; most lead themselves.
    """

    def attach(ids: np.ndarray, units: np.ndarray) -> pa.RecordBatch:
        close = units @ units.T >= near
        leader, free = ids.copy(), np.ones(len(ids), bool)
        for i in np.flatnonzero(close.sum(axis=1) > 1):
            if free[i]:
                taken = close[i] & free
                leader[taken], free[taken] = ids[i], False
        moved = leader != ids
        return pa.record_batch({"id": pa.array(ids[moved]), "next": pa.array(leader[moved])})

    total = points.count()
    led, active = points.select("id", F.col("id").alias("leader")), points
    while True:
        moves = materialize(in_blocks(active, range(seed, seed + 1), attach, "id long, next long"), "leaders")
        seed += 1
        moved = moves.count()
        if moved:
            to = moves.select(F.col("id").alias("leader"), "next")
            led = materialize(led.join(to, "leader", "left").select("id", F.coalesce("next", "leader").alias("leader")), "led")
            active = materialize(active.join(moves, "id", "left_anti"), "active")
        if moved <= SETTLED * total:
            break

    # A leader's leader may be too far from a member, which then leads itself.
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, leader = b["id"].to_numpy(), b["leader"].to_numpy()
            fits = np.array([np.frombuffer(u) @ np.frombuffer(v) >= near for u, v in zip(b["unit"].to_pylist(), b["of"].to_pylist(), strict=True)], bool)
            yield pa.record_batch({"id": b["id"], "unit": b["unit"], "leader": pa.array(np.where(fits, leader, ids))})

    members = led.filter("id <> leader").join(points, "id").join(active.select(F.col("id").alias("leader"), F.col("unit").alias("of")), "leader")
    members = members.select("id", "leader", "unit", "of").mapInArrow(check, "id long, unit binary, leader long")
    return materialize(active.select("id", "unit", F.col("id").alias("leader")).union(members), "cells"), seed


LIST = "array<struct<away:float,id:long>>"


def _nearest(ids: np.ndarray, sims: np.ndarray, size: np.ndarray, floor: np.ndarray) -> pa.RecordBatch:
    """Each point's ``size`` nearest others among ``ids`` that are nearer than ``floor``."""
    np.fill_diagonal(sims, -2)
    order = np.argsort(-sims, axis=1, kind="stable")[:, : int(size.max(initial=0))]
    best = np.take_along_axis(sims, order, axis=1)
    good = (best > floor[:, None]) & (np.arange(order.shape[1]) < size[:, None]) & (best > -2)
    found = pa.StructArray.from_arrays([pa.array(-best[good], pa.float32()), pa.array(ids[order[good]])], ["away", "id"])
    offsets = pa.array(np.r_[0, np.cumsum(good.sum(axis=1))], pa.int32())
    return pa.record_batch({"id": pa.array(ids), "found": pa.ListArray.from_arrays(offsets, found)}).filter(pa.array(good.any(axis=1)))


def _best(found: Column, size: Column) -> Column:
    """The nearest ``size`` of a list with repeats; a repeat may differ by a rounding error."""
    ranked = F.array_sort(F.array_distinct(F.transform(found, lambda x: F.struct((F.round(x["away"], 6)).cast("float").alias("away"), x["id"].alias("id")))))
    return F.slice(ranked, F.lit(1), size)


def first_lists(points: DataFrame, seeds: range, size: int) -> DataFrame:
    """(id, found): neighbours that points meet in the random orders ``seeds``."""
    compare = lambda ids, units: _nearest(ids, units @ units.T, np.full(len(ids), size), np.full(len(ids), -2.0))
    return in_blocks(points, seeds, compare, f"id long, found {LIST}")


def refine(graph: DataFrame, points: DataFrame, round_: int) -> DataFrame:
    """(id, found): nearer neighbours of ``graph`` (id, size, near) among their neighbours' neighbours."""
    named = graph.select(F.col("id").alias("a"), F.explode("near.id").alias("b"))
    both = named.union(named.select("b", "a")).distinct().union(graph.select("id", "id")).toDF("pivot", "id")
    # A point that very many name is a pivot in pieces, dealt anew each round.
    pieces = both.groupBy("pivot").agg(F.ceil(F.count("*") / PIVOT).alias("pieces"))
    floor = F.when(F.size("near") < F.col("size"), -2.0).otherwise(-F.element_at("near.away", -1)).cast("float")
    rows = both.join(graph.select("id", "size", floor.alias("floor")), "id").join(points.select("id", "unit"), "id").join(pieces, "pivot")
    rows = rows.select("pivot", F.pmod(F.xxhash64("id", F.lit(round_)), "pieces").alias("piece"), "id", "size", "floor", "unit")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            short = pa.array([np.frombuffer(u).astype("f4").tobytes() for u in b["unit"].to_pylist()], pa.binary())
            yield b.set_column(b.schema.get_field_index("unit"), "unit", short)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            held = b if held is None else pa.concat_batches([held, b])
            pivot, piece = held["pivot"].to_numpy(), held["piece"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (pivot[1:] != pivot[:-1]) | (piece[1:] != piece[:-1])])
            yield from groups(held, starts[:-1], starts[1:])
            held = held[starts[-1] :] if len(starts) else held
        if held is not None and len(held):
            yield from groups(held, np.array([0]), np.array([len(held)]))

    def groups(b: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, size, floor, units = b["id"].to_numpy(), b["size"].to_numpy(), b["floor"].to_numpy(), b["unit"]
        found = []
        for i, j in zip(starts, ends, strict=True):
            m = _matrix(units[i:j], "f4")
            found.append(_nearest(ids[i:j], m @ m.T, size[i:j], floor[i:j]))
        if found:
            yield pa.concat_batches(found)

    schema = "pivot long, piece long, id long, size int, floor float, unit binary"
    dealt = rows.mapInArrow(single, schema).repartition("pivot", "piece").sortWithinPartitions("pivot", "piece")
    return dealt.mapInArrow(run, f"id long, found {LIST}")


def descend(points: DataFrame, graph: DataFrame | None, least: DataFrame, seed: int) -> DataFrame:
    """(id, size, near): each point's nearest neighbours, nearest first, ``away`` being minus the cosine.

    ``least`` (id, least) says from which cosine on a neighbour matters. ``graph``, if given, is a
    former result to go on from.
    """
    if graph is None:
        graph = points.select("id", F.lit(NEIGHBOURS).alias("size"), F.array().cast(LIST).alias("near"))
    found, round_ = first_lists(points, range(seed, seed + ORDERS), NEIGHBOURS), 0
    while True:
        new = found.groupBy("id").agg(F.flatten(F.collect_list("found")).alias("found"))
        merged = graph.join(new, "id", "left").withColumn("old", F.col("near")).withColumn("near", _best(F.concat("near", F.coalesce("found", F.array().cast(LIST))), F.col("size")))
        full = (F.size("near") == F.col("size")) & (-F.element_at("near.away", -1) >= F.col("least"))
        matter = F.filter("near", lambda x: -x["away"] >= F.col("least"))["id"]
        size = F.when(full, F.col("size") * 2).otherwise(F.col("size")).cast("int").alias("size")
        grown = merged.join(least, "id").select("id", size, "near", full.alias("full"), F.size(matter).alias("matter"), F.size(F.array_except(matter, "old.id")).alias("new"))
        graph = materialize(grown, "neighbours")
        matters, changed, saturated = graph.agg(F.sum("matter"), F.sum("new"), F.count_if("full")).first()
        graph = graph.select("id", "size", "near")
        if round_ and not saturated and (changed or 0) <= SETTLED * (matters or 0):
            return graph
        round_ += 1
        found = refine(graph, points, round_)


def count_links(cells: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """(id, leader, other, n): how many vectors of cell ``other`` each member is linked to, if any.

    ``cells`` has id, unit, leader and n (equal vectors); ``pairs`` has the leaders a and b.
    """
    blocks = cells.withColumn("blocks", F.lit(1)).join(cells.groupBy("leader").agg(F.ceil(F.count("*") / CELL).alias("parts")), "leader").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    counts = blocks.groupBy("leader").agg(F.first("parts").alias("parts"))
    ends = pairs.join(counts.toDF("a", "parts_a"), "a").join(counts.toDF("b", "parts_b"), "b")
    tasks = ends.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts_a") - 1))).withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts_b") - 1)))
    members = blocks.select("leader", "part", "id", "unit", "n")
    sides = [tasks.select("a", "b", "i", "j", F.col(x).alias("leader"), F.col(y).alias("part")).join(members, ["leader", "part"]) for x, y in (("a", "i"), ("b", "j"))]

    def compare(key, table):
        table = table.combine_chunks()
        one = pc.equal(table["leader"], key[0])
        a, b = table.filter(one), table.filter(pc.invert(one))
        linked = _matrix(a["unit"]) @ _matrix(b["unit"]).T >= threshold
        to_b, to_a = linked @ b["n"].to_numpy(), a["n"].to_numpy() @ linked
        n = pa.array(np.r_[to_b, to_a].astype("i8"))
        both = pa.concat_tables([a.select(["id", "leader"]), b.select(["id", "leader"])])
        other = pa.array(np.r_[np.full(len(a), key[1].as_py()), np.full(len(b), key[0].as_py())])
        return both.append_column("other", other).append_column("n", n).filter(pc.greater(n, 0))

    return sides[0].unionByName(sides[1]).groupBy("a", "b", "i", "j").applyInArrow(compare, "id long, leader long, other long, n long")


def recall(points: DataFrame, links: DataFrame, threshold: float, sample: int = AUDIT) -> float:
    """Share of the links of ``sample`` points that ``links`` (id, n_links) holds.

    The points are chosen by a hash, and compared with all others. 1 where they have no link.
    """
    chosen = points.join(links, "id").orderBy(F.xxhash64("id")).limit(sample).select("unit", "n_links").collect()
    by_size: dict[int, list] = {}
    for r in chosen:
        by_size.setdefault(len(r.unit), []).append(r)
    known = {size: (np.stack([np.frombuffer(r.unit) for r in rows]), [r.n_links for r in rows]) for size, rows in by_size.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {size: np.zeros(len(m), "i8") for size, (m, _) in known.items()}
        for b in batches:
            sizes = np.array([len(u) for u in b["unit"].to_pylist()])
            for size in np.unique(sizes):
                if size in counts:
                    rows = b.filter(pa.array(sizes == size))
                    for i in range(0, len(rows), BLOCK):
                        part = rows[i : i + BLOCK]
                        counts[size] += (known[size][0] @ _matrix(part["unit"]).T >= threshold) @ part["n"].to_numpy()
        for size, n in counts.items():
            yield pa.record_batch({"size": pa.array(np.full(len(n), size)), "at": pa.array(np.arange(len(n))), "n": pa.array(n)})

    true = points.select("unit", "n").mapInArrow(run, "size long, at long, n long").groupBy("size", "at").agg((F.sum("n") - 1).alias("n")).collect()
    links_of = sum(r.n for r in true)
    return 1.0 if not links_of else sum(min(r.n, known[r.size][1][r.at]) for r in true) / links_of


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, least_recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of at least ``threshold``, ``component_id`` is the
    smallest vec_id that a chain of links reaches, and ``kept`` marks the row that has it. Vectors that
    are null or zero, or hold a component that is null or not finite, have no links; so have
    vectors of different lengths. Repeated rows are linked to each other. ``threshold`` must be positive.
    """
    units = materialize(unit_vectors(vectors), "units")
    equal = units.filter("unit is not null").groupBy("unit").agg(F.count("*").alias("n"), F.min("vec_id").alias("first_id"))
    points = materialize(equal.withColumn("id", F.monotonically_increasing_id()), "points")
    half = float(np.sqrt((1 + threshold) / 2)) + 1e-12
    cells, seed = find_leaders(points.select("id", "unit"), half, 0)
    cells = materialize(cells.join(points.select("id", "n", "first_id"), "id"), "cells")
    inside = materialize(cells.groupBy("leader").agg(F.sum("n").alias("held"), F.count("*").alias("members"), F.min("first_id").alias("first_id")), "held")
    leaders = cells.filter("id = leader").select("id", "unit")

    # Members lie within half of the threshold's angle of their leader, single points at it.
    angle = float(np.arccos(threshold))
    reach = F.when(F.col("members") > 1, angle / 2).otherwise(0.0)
    spread = inside.select(F.col("leader").alias("id"), reach.alias("reach"))
    widest = spread.agg(F.max("reach")).first()[0] or 0.0
    least = spread.select("id", (F.cos(F.lit(angle + widest) + F.col("reach")) - SLACK).alias("least"))
    graph = None
    while True:
        graph = descend(leaders, graph, least, seed)
        seed += ORDERS
        named = graph.select("id", F.explode("near").alias("x")).select(F.least("id", "x.id").alias("a"), F.greatest("id", "x.id").alias("b"), (-F.col("x.away")).alias("cosine"))
        named = named.join(spread.toDF("a", "reach_a"), "a").join(spread.toDF("b", "reach_b"), "b")
        pairs = named.filter(F.col("cosine") >= F.cos(angle + F.col("reach_a") + F.col("reach_b")) - SLACK).select("a", "b").distinct()
        across = materialize(count_links(cells, pairs, threshold), "links")
        outside = across.groupBy("id").agg(F.sum("n").alias("outside"))
        links = cells.join(inside.select("leader", "held"), "leader").join(outside, "id", "left")
        links = materialize(links.select("id", "leader", (F.col("held") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links")), "link-counts")
        if recall(points, links, threshold) >= least_recall:
            break

    roots = smallest_reachable(across.select(F.col("leader").alias("a"), F.col("other").alias("b"))).toDF("leader", "root")
    rooted = inside.select("leader", "first_id").join(roots.distinct(), "leader", "left").withColumn("root", F.coalesce("root", "leader"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("leader", "component_id")
    known = points.select("unit", "id").join(links, "id").join(groups, "leader").select("unit", "n_links", "component_id")
    rows = units.join(known, "unit", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
