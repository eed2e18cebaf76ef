"""Repair of conversations whose turns are damaged or out of order.

Turns are put in order by ranges of conversation and turn and cut into segments, so one
conversation may span many tasks. Each segment is summed up as a map between cost vectors
(see `turn_costs`); the maps of a conversation, one short row for many turns, are applied
from its end, and then each segment reads off its own edits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermart.llm.turn_costs import CUT, INITIALS, ROLES, SOUND, SYSTEM, THEN, UNUSABLE, USER, segment_map, tables, trace
from tendermart.storage import Workspace

SEGMENT_TURNS = 10_000
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Roles inserted after the last turn, by the state there: an exchange after a lone system turn, or an answer.
CLOSING = {SYSTEM: [USER, THEN[USER]], USER: [THEN[USER]]}


def graded_turns(turns: DataFrame, workspace: Workspace) -> DataFrame:
    """(conv_id, turn, role, text, place, fault) in order: `place` grows with conversation and turn,
    nulls first. `fault` is the first that holds of `blank` (only white space), `duplicate` (role and
    text came before) and `truncated` (no closing mark at the end); else null. Rows that share a turn go by
    role, then by a hash of their text. A null role or text is empty, and turns without a conv_id
    take no part."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        text.alias("text"), F.xxhash64(F.lit(1), text).alias("h1"), F.xxhash64(F.lit(2), text).alias("h2"))
    order = ["conv_id", "turn", "role", "h1", "h2"]
    rows = workspace.write("rows", rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()))
    # The first of equal turns is found by an aggregate and joined by its place, which no other row has.
    first = rows.groupBy("conv_id", "role", "h1", "h2").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    kept = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(kept == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(kept, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.join(first, "place", "left").select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def _symbol(role: Column, fault: Column) -> Column:
    """The turn's symbol (see `turn_costs`) as a letter from A."""
    initial = F.lit(len(INITIALS) - 1)
    for place, letter in enumerate(INITIALS[:-1]):
        initial = F.when(role.startswith(letter), place).otherwise(initial)
    kind = F.when(fault.isNull(), SOUND).when(fault == "truncated", CUT).otherwise(UNUSABLE)
    return F.char(65 + 3 * initial + kind)


def _symbols(letters: str) -> np.ndarray:
    return np.frombuffer(letters.encode(), np.uint8).astype(np.int64) - 65


def _map_of(letters: pd.Series) -> pd.Series:
    return letters.map(lambda text: segment_map(_symbols(text)).ravel())


def _joined(segments: pd.Series) -> pd.DataFrame:
    """Apply the maps of a conversation from its last segment to its first: the whole cost, the state
    after the last turn, and for each segment the vector after it and the state before it."""
    vectors, rows = tables().vectors, []
    for found in segments:
        after, cost, chain = 0, 0, []  # vector 0 is that of the end
        for segment in reversed(found):
            before, adds, *states = np.reshape(segment["map"], (len(vectors), -1))[after].tolist()
            chain.append((segment["segment"], after, states))
            after, cost = before, cost + adds
        state, ends = 0, []
        for segment, vector, states in reversed(chain):
            ends.append({"segment": segment, "after": vector, "state": state})
            state = states[state]
        rows.append((cost + int(vectors[after][0]), state, ends))
    return pd.DataFrame(rows, columns=["cost", "closing", "ends"])


def _traced(letters: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([[{"edits": e, "state": s} for e, s in zip(*trace(_symbols(text), vector, start))]
                      for text, vector, start in zip(letters, after, state)], dtype=object)


def repair_turns(graded: DataFrame, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits that leave each conversation with the role initials `(s?(ua)+)?`.

    Returns the repaired turns (conv_id, place, edit, role, text) and the conversations (conv_id,
    cost). `edit` is K for a turn that stays, R for one with a new role, I for an empty turn put in, and
    D for one that goes, whose role and text are null. Turns with equal `place` follow each other as
    `step` says; those put in at the end have a null place. Among equally cheap edits, those whose
    letters come first in the alphabet are taken."""
    map_of = F.pandas_udf(_map_of, "array<int>")
    joined_maps = F.pandas_udf(_joined, "struct<cost: long, closing: int, ends: array<struct<segment: long, after: int, state: int>>>")
    traced = F.pandas_udf(_traced, "array<struct<edits: string, state: int>>")
    segment = F.floor(F.col("place") / SEGMENT_TURNS)
    ordered = F.array_sort(F.collect_list(F.struct("place", "symbol")))
    segments = workspace.write("segments", graded.select(
        "conv_id", segment.alias("segment"), "place", _symbol(F.col("role"), F.col("fault")).alias("symbol"))
        .groupBy("conv_id", "segment").agg(ordered.alias("turns"))
        .select("conv_id", "segment", "turns.place", F.array_join("turns.symbol", "").alias("letters")))
    maps = segments.select("conv_id", F.struct("segment", map_of("letters").alias("map")).alias("segment"))
    joined = workspace.write("conversations", maps.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("segment")).alias("segments")).select("conv_id", joined_maps("segments").alias("found")).select(
        "conv_id", "found.*"))
    ends = joined.select("conv_id", F.explode("ends").alias("end")).select("conv_id", "end.*")
    edits = segments.join(ends, ["conv_id", "segment"]).select(F.explode(F.arrays_zip(
        "place", traced("letters", "after", "state").alias("found"))).alias("turn")).select("turn.place", "turn.found.*")
    roles = F.create_map(*[F.lit(x) for state, role in ROLES.items() for x in (state, role)])
    then = F.array(*[F.lit(state) for state in THEN])
    # Each letter's state: a turn that is put in moves on to the next one.
    state = F.aggregate(F.sequence(F.lit(0), F.col("step")), F.col("state"), lambda s, _: F.get(then, s))
    steps = graded.join(edits, "place").select("conv_id", "place", "role", "text", "state", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    new_role = F.get(F.array(*[roles[F.lit(s)] if s in ROLES else F.lit(None) for s in range(4)]), state)
    repaired = steps.select(
        "conv_id", "place", "step", "edit",
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", new_role).alias("role"),
        F.when(F.col("edit").isin("K", "R"), F.col("text")).when(F.col("edit") == "I", "").alias("text"))
    closing = F.create_map(*[x for s, then in CLOSING.items() for x in (F.lit(s), F.array(*[F.lit(ROLES[t]) for t in then]))])
    closed = joined.select("conv_id", F.posexplode(closing[F.col("closing")]).alias("step", "role")).select(
        "conv_id", F.lit(None).cast("long").alias("place"), "step", F.lit("I").alias("edit"), "role", F.lit("").alias("text"))
    return repaired.union(closed), joined.select("conv_id", "cost")


def repair_report(turns: DataFrame, conversations: DataFrame, workspace: Workspace) -> DataFrame:
    """One row for each conv_id in `conversations`: missing turn numbers, faults, neighbours in the
    wrong order, the cost and letters of the repair, and a digest of the repaired turns. One without
    turns has zeros and empty texts. The digest takes a whole conversation at once."""
    graded = workspace.write("graded", graded_turns(turns, workspace))
    repaired, costs = repair_turns(graded, workspace)
    is_fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = graded.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"), is_fault("blank"), is_fault("duplicate"),
                                           is_fault("truncated"))
    # Neighbours are joined by their position, so a long conversation needs no window of its own.
    initial = F.left("role", F.lit(1))
    near = graded.select("conv_id", "place", initial.alias("initial"), F.floor(F.col("place") / SEGMENT_TURNS).alias("segment"))
    within = Window.partitionBy("conv_id", "segment").orderBy("place")
    near = near.withColumn("before", F.lag("initial").over(within))
    edges = near.groupBy("conv_id", "segment").agg(F.min_by("initial", "place").alias("initial"), F.max_by("initial", "place").alias("last"))
    edges = edges.withColumn("before", F.lag("last").over(Window.partitionBy("conv_id").orderBy("segment")))
    pairs = near.select("conv_id", "before", "initial").union(edges.select("conv_id", "before", "initial")).where("before IS NOT NULL")
    illegal = pairs.groupBy("conv_id").agg(F.count_if(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"))
    last = F.coalesce("place", F.lit((1 << 63) - 1))
    audits = repaired.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        last.alias("place"), "step", "edit", F.concat("role", F.lit(":"), "text").alias("line")))).alias("steps"))
    audits = audits.select("conv_id", F.array_join("steps.edit", "").alias("audit"), F.array_join("steps.line", "\n").alias("repaired"))
    found = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    for part in (faults, illegal, costs, audits):
        found = found.join(part, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
