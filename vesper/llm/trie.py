"""Prefix trie of conversations, with subtree totals by the Euler-tour technique.

Conversations that begin with the same turns share the nodes of those turns. A node stands for
one sequence of first turns; its members are the conversations that begin with it. What it costs
to store or compute a shared beginning once shows in the totals of the node's subtree.

1. A turn's hash covers its place, role and text; a prefix is named by the 128-bit XOR of its turns'
   hashes. Names come from running totals, so one very long conversation is spread over tasks.
2. Each node has two arcs, into it and out of it. Together they form one tour of the tree. Each
   arc knows the next one: down to the first child, across to the next sibling, or up.
3. List ranking by pointer jumping gives every arc its place in the tour: in each round an arc
   learns how far it is to the arc that its successor points to, so the rounds follow the logarithm
   of the tree's size, not its depth.
4. Running sums along the tour give each subtree's totals as the difference between its two arcs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.operators.running import running
from vesper.session import materialize


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, size, a, b, up_a, up_b): every beginning of every conversation.

    ``a`` and ``b`` name the sequence of the first ``depth`` turns, ``up_a`` and ``up_b`` that without
    its last turn, whose text has ``size`` characters. Depth 0 is the empty beginning.
    """
    said = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    placed = running(said, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "text"], {"depth": ("sum", F.lit(1))})
    hashed = placed.select("conv_id", "depth", F.length("text").alias("size"), F.xxhash64("depth", "role", "text").alias("own_a"), F.xxhash64("text", "role", "depth").alias("own_b"))
    named = running(hashed, ["conv_id"], ["depth"], {"a": ("bit_xor", F.col("own_a")), "b": ("bit_xor", F.col("own_b"))})
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", zero.alias("depth"), F.lit(0).alias("size"), *(zero.alias(c) for c in ("a", "b", "up_a", "up_b")))
    below = named.select("conv_id", "depth", "size", "a", "b", F.expr("a ^ own_a").alias("up_a"), F.expr("b ^ own_b").alias("up_b"))
    return roots.union(below)


def list_rank(arcs: DataFrame) -> DataFrame:
    """(id, after): how many arcs of a list come after each, from (id, next); the last has no next."""
    arcs = materialize(arcs.select("id", "next", F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("after")), "tour")
    while not (open_arcs := arcs.filter("next is not null")).isEmpty():
        far = arcs.select(F.col("id").alias("next"), F.col("next").alias("far"), F.col("after").alias("more"))
        jumped = open_arcs.join(far, "next").select("id", F.col("far").alias("next"), (F.col("after") + F.col("more")).alias("after"))
        arcs = materialize(jumped.union(arcs.filter("next is null")), "tour")
    return arcs.select("id", "after")


def tour(nodes: DataFrame) -> DataFrame:
    """(id, next): the arcs of one walk around the tree of ``nodes`` (at, first_child, last_child).

    Node ``at`` is entered by arc 2 * at and left by arc 2 * at + 1. Siblings have successive numbers;
    the root has number 1.
    """
    enter = nodes.select((2 * F.col("at")).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * F.col("at") + 1).alias("next"))
    parents = nodes.filter("last_child is not null").select(F.col("last_child").alias("at"), (2 * F.col("at") + 1).alias("up"))
    leave = nodes.select("at").join(parents, "at", "left")
    leave = leave.select((2 * F.col("at") + 1).alias("id"), F.when(F.col("at") > 1, F.coalesce("up", 2 * F.col("at") + 2)).alias("next"))
    return enter.union(leave)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text. Turns are taken by ``turn``, null first, then by role
    and text; null roles and texts are empty. ``conversations`` (conv_id) may name conversations
    without turns, which belong to the root only. Repeated rows are turns of their own. Without
    any conversation there is no node, not even a root.

    Nodes: ``at`` (their number), ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of the subtree) and
    ``saved_tokens`` (characters that the subtree's members share, each counted once for every
    member but one). Ends: (at, conv_id), one row a conversation.
    """
    found = materialize(prefixes(turns.withColumn("conv_id", F.col("conv_id").cast("long")), conversations), "prefixes")
    nodes = found.groupBy("depth", "up_a", "up_b", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").cast("long").alias("size"))
    nodes = materialize(running(nodes, [], ["depth", "up_a", "up_b", "a", "b"], {"at": ("sum", F.lit(1))}), "nodes")
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    children = children.agg(F.count("*").alias("n_children"), F.min("at").alias("first_child"), F.max("at").alias("last_child"))
    nodes = materialize(nodes.join(children, ["depth", "a", "b"], "left"), "nodes")

    ranked = list_rank(tour(nodes)).withColumn("at", F.expr("id div 2"))
    worth = nodes.select("at", F.when(F.col("n_children").isNull(), 1).otherwise(0).alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    entered = F.col("id") % 2 == 0
    steps = ranked.join(worth, "at").select("at", F.when(entered, 1).otherwise(-1).alias("way"), (-F.col("after")).alias("place"), *(F.when(entered, F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")))
    sums = running(steps, [], ["place"], {"leaves": ("sum", F.col("leaf")), "saves": ("sum", F.col("saved"))})
    # Up to leaving a node, less what came before entering it.
    totals = sums.groupBy("at").agg(F.sum(F.col("leaf") - F.col("way") * F.col("leaves")).alias("n_leaves"), F.sum(F.col("saved") - F.col("way") * F.col("saves")).alias("saved_tokens"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(totals, "at").join(parents, ["depth", "up_a", "up_b"], "left")
    last = found.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*")
    ends = last.join(nodes.select("depth", "a", "b", "at"), ["depth", "a", "b"]).select("at", "conv_id")
    columns = ["at", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"]
    return whole.select(*columns), ends
