"""Conversation repair against a search of all edits, over chat turns made up for the test."""

import heapq
import random
import re

import pytest

from vesper.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"
SOUND = re.compile(r"(s?(ua)+)?")


def _cheapest(codes):
    """(cost, letters) by trying edits in order of cost and letters, without states or integers."""
    n, seen = len(codes) // 2, set()
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, i, out = heapq.heappop(heap)
        if i == n and SOUND.fullmatch(out):
            return cost, letters
        if (i, out) in seen or len(out) > n + 3:
            continue
        seen.add((i, out))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, letters + "I", i, out + role))
        if i < n:
            initial, fault = codes[2 * i : 2 * i + 2]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, out))
            if fault not in "bd":
                more = cost + 3 * (fault == "t")
                heapq.heappush(heap, (more, letters + "K", i + 1, out + initial))
                for role in "ua":
                    heapq.heappush(heap, (more + 3, letters + "R", i + 1, out + role))
    raise AssertionError


@pytest.mark.parametrize("block", [256, 2])
def test_edits_are_the_cheapest_and_first_in_order(block):
    rng = random.Random(4)
    for _ in range(700):
        codes = "".join(rng.choice("suuaa-") + rng.choice("-----tbd") for _ in range(rng.randint(0, 6)))
        blocks = [codes[i : i + 2 * block] for i in range(0, len(codes), 2 * block)]
        edits = sorted(repair.repair_one(blocks))
        assert (sum(e[4] for e in edits), "".join(e[2] for e in edits)) == _cheapest(codes), codes


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def test_repaired_turns_and_report(spark):
    rows = [
        *[(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")],
        *[(2, 0, "user", "One."), (2, 4, "user", "Two."), (2, 5, "assistant", "cut of")],
        *[(3, None, None, None), (3, 1, "user", " \n\x0b")],
        *[(4, 1, "assistant", "Same."), (4, 1, "assistant", "Same."), (4, 2, "tool", "É?\t")],
        (5, 7, "system", "Alone. "),
    ]
    judged = repair.judge_turns(_table(spark, rows))
    edits = repair.plan_edits(judged)
    report = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(judged, edits).collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 0, 1, 1, 6, "KIKK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 1, 0, 2, 10, "RDR"),
        5: (0, 0, 0, 0, 0, 4, "D"),
    }
    said = {}
    for r in sorted(repair.repaired_turns(judged, edits).collect()):
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    assert said[1] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")]
    assert said[2] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "cut of")]
    assert [r for r, _ in said[4]] == ["user", "assistant"]
    assert set(said) == {1, 2, 4}


def test_long_conversation_and_no_rows(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(2001)]
    judged = repair.judge_turns(_table(spark, rows))
    report = repair.repair_report(judged, repair.plan_edits(judged)).collect()
    assert [(r.cost, len(r.audit), r.illegal) for r in report] == [(3, 2002, 0)]
    judged = repair.judge_turns(_table(spark, []))
    assert repair.repair_report(judged, repair.plan_edits(judged)).count() == 0
