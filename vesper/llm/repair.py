"""Cheapest repair of conversations whose turns are broken, with a letter for every edit.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given the other role, deleted, or inserted without a text. Of all
cheapest repairs the one whose letters come first in ASCII order is taken.

Cost and letters are one big integer: the cost is its high digits, and each turn owns two low
digits for the letters of its edits, D 1, I 2, K 3 and R 4, the first turn's on top. A turn's
letters end with its own edit and only I comes before that, so no turn's letters begin another's,
and padding them with zeros keeps the ASCII order. Every edit therefore adds a fixed number, and
the least sum over the states (nothing yet, after system, after user, after assistant) decides both
cost and ties.

Long conversations are read in blocks. After each, the letters so far are replaced by their rank
among the four states, all that later turns need of them, so integers stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesper.operators.running import running
from vesper.session import materialize

#: Turns whose letters share one integer.
BLOCK = 256
SPACES = " \t\n\x0b\x0c\r"
COST = {"K": 0, "R": 3, "I": 3, "D": 4}
#: Added where a truncated turn stays.
TRUNCATED = 3
DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}
START, SYSTEM, USER, ASSISTANT = range(4)
#: What each state still needs for a sound end.
ENDS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}


def other(state: int) -> int:
    """The state after a turn that fits: user, or assistant after user."""
    return ASSISTANT if state == USER else USER


@lru_cache(1 << 16)
def options(state: int, initial: str, fault: str) -> tuple[tuple[int, int, str], ...]:
    """(next state, cost, letters) for each way to treat a turn."""
    found = []
    for before in ("", "I"):
        at, cost = (other(state), COST["I"]) if before else (state, 0)
        found.append((at, cost + COST["D"], before + "D"))
        if fault in "bd":
            continue
        cost += TRUNCATED * (fault == "t")
        found.append((other(at), cost + COST["R"], before + "R"))
        if initial == "s" and at == START:
            found.append((SYSTEM, cost, before + "K"))
        elif initial == "ua"[at == USER]:
            found.append((other(at), cost, before + "K"))
    return tuple(found)


@lru_cache(1 << 16)
def cheapest(codes: str, entering: tuple[int | None, ...]) -> tuple[tuple[int | None, ...], tuple]:
    """Treat the turns of ``codes``, an initial and a fault for each, from states worth ``entering``
    (cost * 4 + rank of the letters so far).

    Returns what the states are worth afterwards, and for each the state it came from and its letters.
    """
    n = len(codes) // 2
    low = 6 * n
    worth = [None if e is None else e << low for e in entering]
    ways: list[tuple] = [(s, ()) for s in range(4)]
    for i in range(n):
        least, best = [None] * 4, [None] * 4
        for s in range(4):
            if worth[s] is None:
                continue
            for to, cost, letters in options(s, codes[2 * i], codes[2 * i + 1]):
                digits = DIGIT[letters[0]] << 3 | (DIGIT[letters[1]] if len(letters) > 1 else 0)
                value = worth[s] + (cost << low + 2) + (digits << 6 * (n - 1 - i))
                if least[to] is None or value < least[to]:
                    least[to], best[to] = value, (ways[s][0], (ways[s][1], s, letters))
        worth, ways = least, best
    # letters so far, the older rank on top, as a new rank
    order = {v: i for i, v in enumerate(sorted(v & (4 << low) - 1 for v in worth if v is not None))}
    after = tuple(None if v is None else (v >> low + 2) << 2 | order[v & (4 << low) - 1] for v in worth)
    return after, tuple(ways)


def edits_of(state: int, letters: str) -> tuple[int, list[tuple[str, str | None]]]:
    """The state after ``letters``, without K; and each with the role it gives."""
    found = []
    for x in letters:
        if x in "IR":
            state = other(state)
            found.append((x, "user" if state == USER else "assistant"))
        else:
            found.append((x, None))
    return state, found


def repair_one(blocks: list[str]) -> Iterator[tuple[int, int, str, str | None, int]]:
    """(place, step, edit, role, cost) of a conversation's edits, last turn first; places count from 1."""
    worth, passed = (0, None, None, None), []
    for codes in blocks:
        worth, ways = cheapest(codes, worth)
        passed.append((codes, ways))
    # No state's letters begin another's, so their ranks decide ties whatever follows.
    at = min(((w >> 2) + COST["I"] * len(ENDS[s]), w & 3, s) for s, w in enumerate(worth) if w is not None)[2]
    place = sum(len(c) for c in blocks) // 2 + 1
    for step, (edit, role) in reversed([*enumerate(edits_of(at, ENDS[at])[1])]):
        yield place, step, edit, role, COST[edit]
    for codes, ways in reversed(passed):
        came, chain = ways[at]
        for i in reversed(range(len(codes) // 2)):
            chain, before, letters = chain
            place -= 1
            for step, (edit, role) in reversed([*enumerate(edits_of(before, letters)[1])]):
                yield place, step, edit, role, COST[edit] + TRUNCATED * (codes[2 * i + 1] == "t" and edit in "KR")
        at = came


def judge_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text, initial, fault) for every turn of ``turns``.

    Turns are taken by ``turn``, null first, then by role and text; null roles and texts are empty.
    The first fault counts: blank (b), duplicate of an earlier turn of the conversation (d),
    truncated (t, the last character that is no white space does not end a sentence), or none (-).
    """
    said = turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    placed = materialize(running(said, ["conv_id"], [F.col("turn").asc_nulls_first(), "role", "text"], {"place": ("sum", F.lit(1))}), "placed-turns")
    firsts = placed.groupBy("conv_id", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b")).agg(F.min("place").alias("place"))
    firsts = firsts.select("conv_id", "place", F.lit(True).alias("first"))
    said = F.rtrim("text", F.lit(SPACES))
    fault = F.when(said == "", "b").when(F.col("first").isNull(), "d").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    return materialize(placed.join(firsts, ["conv_id", "place"], "left").select("conv_id", "place", "turn", "role", "text", initial.alias("initial"), fault.alias("fault")), "judged-turns")


def plan_edits(judged: DataFrame) -> DataFrame:
    """(conv_id, place, step, edit, role, cost): the edits of the cheapest repairs, in this order.

    Inserted turns stand before the turn at ``place``; those at the end have the place after the last.
    ``role`` is the new role, null where the turn keeps its own or goes. A task holds two bytes a turn
    of one conversation.
    """
    code = F.struct("place", F.concat("initial", "fault").alias("code"))
    blocks = judged.groupBy("conv_id", F.expr(f"(place - 1) div {BLOCK}").alias("block")).agg(F.array_join(F.transform(F.sort_array(F.collect_list(code)), lambda x: x["code"]), "").alias("codes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None
        for b in batches:
            rows = []
            for conv, codes in zip(b["conv_id"].to_pylist(), b["codes"].to_pylist(), strict=True):
                if held and conv != at:
                    rows += [(at, *e) for e in repair_one(held)]
                    held = []
                at = conv
                held.append(codes)
            yield table(rows)
        if held:
            yield table([(at, *e) for e in repair_one(held)])

    kinds = {"conv_id": pa.int64(), "place": pa.int64(), "step": pa.int32(), "edit": pa.string(), "role": pa.string(), "cost": pa.int64()}

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    schema = "conv_id long, place long, step int, edit string, role string, cost long"
    return materialize(blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(run, schema), "edits")


def repaired_turns(judged: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, place, step, role, text): the sound conversations, in order of place and step."""
    own = judged.select("conv_id", "place", F.col("role").alias("_role"), F.col("text").alias("_text"))
    left = edits.filter("edit <> 'D'").join(own, ["conv_id", "place"], "left")
    return left.select("conv_id", "place", "step", F.coalesce("role", "_role").alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("_text")).alias("text"))


def repair_report(judged: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each conversation.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles cannot follow each other, ``audit`` has the letter of every edit.
    """
    pairs = judged.select("conv_id", "place", F.col("initial").alias("first")).join(judged.select("conv_id", (F.col("place") - 1).alias("place"), F.col("initial").alias("second")), ["conv_id", "place"])
    illegal = pairs.groupBy("conv_id").agg(F.count_if(~F.concat("first", "second").isin("su", "ua", "au")).alias("illegal"))
    numbers = judged.filter("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).cast("long").alias("gaps"))
    faults = judged.groupBy("conv_id").agg(*(F.count_if(F.col("fault") == x).alias(name) for x, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))))
    letters = F.transform(F.sort_array(F.collect_list(F.struct("place", "step", "edit"))), lambda x: x["edit"])
    costs = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(letters, "").alias("audit"))
    joined = faults.join(numbers, "conv_id", "left").join(illegal, "conv_id", "left").join(costs, "conv_id", "left")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *zero, F.coalesce("audit", F.lit("")).alias("audit"))
