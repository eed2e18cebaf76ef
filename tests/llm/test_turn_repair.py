"""Repair of conversations, against all edits tried one by one."""

from __future__ import annotations

import random
import re
from functools import cache

from pyspark.sql import functions as F

from tendermart.llm import turn_repair
from tendermart.storage import Workspace

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best edits for turns (role initial, fault)."""
    @cache
    def rest(i: int, last: str, added: int = 0) -> tuple[int, str]:
        ways = [(0, "", (0, ""))] if i == len(turns) and last in ("", "a") else []
        if added < 3:
            ways.append((3, "I", rest(i, AFTER[last], added + 1)))
        if i < len(turns):
            initial, fault = turns[i]
            ways.append((4, "D", rest(i + 1, last)))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                ways.append((3 + extra, "R", rest(i + 1, AFTER[last])))
                if initial == AFTER[last] or (initial, last) == ("s", ""):
                    ways.append((extra, "K", rest(i + 1, initial)))
        return min(((cost + more, edit + edits) for cost, edit, (more, edits) in ways), default=(10 ** 6, ""))
    return rest(0, "")


def test_edits_are_the_cheapest_and_first(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "SEGMENT_TURNS", 7)  # conversations span several segments
    pick = random.Random(11)
    # Made-up turns with every fault.
    rows = [(conv, turn, pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             pick.choice([f"Text {pick.random()}.", f"Text {pick.random()}", "Again!", " \n", None]))
            for conv in range(150) for turn in range(pick.choice([1, 2, 5, 9, 30]))]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "Lost.")], "conv_id long, turn long, role string, text string")
    workspace = Workspace(spark, "test")
    graded = workspace.write("graded", turn_repair.graded_turns(turns, workspace))
    repaired, costs = turn_repair.repair_turns(graded, workspace)
    report = turn_repair.repair_report(turns, spark.range(152).select(F.col("id").alias("conv_id")), Workspace(spark, "test"))
    report = {r.conv_id: r for r in report.collect()}
    costs = {r.conv_id: r.cost for r in costs.collect()}
    steps = {conv: [] for conv in range(150)}
    for row in sorted(repaired.collect(), key=lambda r: (1 << 63 if r.place is None else r.place, r.step)):
        steps[row.conv_id].append(row)
    for conv in range(150):
        own = [(r, x) for c, _, r, x in rows if c == conv]
        faults = ["blank" if not (x or "").strip() else "duplicate" if turn in own[:i] else None if x[-1] in ".!" else "truncated"
                  for i, turn in enumerate(own) for x in [turn[1]]]
        wanted = cheapest([((role or "?")[0], fault) for (role, _), fault in zip(own, faults)])
        assert (costs[conv], "".join(step.edit for step in steps[conv])) == wanted == (report[conv].cost, report[conv].audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(step.role[0] for step in steps[conv] if step.role))
        assert [step.text for step in steps[conv] if step.edit in "KR"] == [
            text for (_, text), edit in zip(own, wanted[1].replace("I", "")) if edit != "D"]
        pairs = [f"{(a or '?')[0]}{(b or '?')[0]}" for (a, _), (b, _) in zip(own, own[1:])]
        assert report[conv].illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert (report[conv].blank, report[conv].duplicate) == (faults.count("blank"), faults.count("duplicate"))
    assert (report[150].cost, report[150].audit, report[150].gaps) == (0, "", 0) and len(report) == 152


def test_odd_turn_numbers(spark):
    # Made-up turns: without a number, shared by two rows, and a very long text.
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "x" * 500_000 + "."), (1, 7, "user", "Bye."), (1, 7, "user", "Bye.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = turn_repair.repair_report(turns, turns, Workspace(spark, "test")).collect()
    assert (row.gaps, row.duplicate, row.illegal) == (3, 1, 1)
    assert (row.cost, row.audit) == cheapest([("u", None), ("a", None), ("u", None), ("u", "duplicate")])
    assert turn_repair.repair_report(turns.limit(0), turns.limit(0), Workspace(spark, "test")).isEmpty()
