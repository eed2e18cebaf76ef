"""From canonical candidates to the mart: upsert, child replacement,
entity resolution and bridges.

Loads are applied in run order (period, then source order within a run).
For each process id the latest run that carried it writes the header, and
its children are exactly those of that run: earlier children vanish. Within
one run, copies of a process keep the last header and the union of their
children, a repeated item or award id keeping its last row. All of this is
expressed as aggregates keyed by process id (`max_by`) and semi-joins, so
there is no per-process delete and no driver-side loop.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.common import Canonical, union_all
from tendermart.storage import Folder


def winning_runs(processes: DataFrame) -> DataFrame:
    """Per process id: the winning candidate (latest run, last in source
    order) and the winning run's period."""
    return processes.groupBy("process_id").agg(
        F.max_by("cand_id", F.struct("period", "_ord")).alias("win_cand"),
        F.max("period").alias("win_period"),
    )


def upsert_headers(processes: DataFrame) -> DataFrame:
    """One header per process id: every column from the latest run's last
    candidate, nulls included."""
    cols = [c for c in processes.columns if c != "process_id"]
    return processes.repartition("process_id").groupBy("process_id").agg(
        F.max_by(F.struct(*cols), F.struct("period", "_ord")).alias("h")).select("process_id", "h.*")


def in_winning_run(children: DataFrame, wins: DataFrame | None) -> DataFrame:
    """Children of each process's winning candidate only: a process repeated
    within its latest run (a listing row seen on several snapshots) takes
    the children of its last candidate, as its header does. Without `wins`, only winners' children
    are there."""
    if wins is None:
        return children
    w = wins.select(F.col("win_cand").alias("_wc"))
    return children.join(w, children["cand_id"] == w["_wc"], "left_semi")


# Up to so many repeated ids are sent to every task; more of them are found by moving all rows to their id.
FEW_IDS = 100_000


def last_of_id(rows: DataFrame, key: str, position: str) -> DataFrame:
    """The last row of each id, by `_cord` and `position`. Ids seldom repeat, so rows go to their id before
    they are compared."""
    rest = [c for c in rows.columns if c != key]
    return rows.repartition(key).groupBy(key).agg(
        F.max_by(F.struct(*rest), F.struct("_cord", position)).alias("x")).select(key, "x.*")


def last_of_written(rows: DataFrame, key: str, position: str) -> DataFrame:
    """`last_of_id` for rows that are read from a written table: the ids alone are counted first, and only
    the rows whose id repeats are moved and compared."""
    repeated = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key)
    ids = [row[key] for row in repeated.limit(FEW_IDS + 1).collect()]
    if not ids:
        return rows.select(key, *[c for c in rows.columns if c != key])
    if len(ids) > FEW_IDS:
        return last_of_id(rows, key, position)
    few = F.broadcast(rows.sparkSession.createDataFrame([(i,) for i in ids], f"{key} string"))
    return rows.join(few, key, "left_anti").unionByName(last_of_id(rows.join(few, key, "left_semi"), key, position))


def replace_children(canon: Canonical, wins: DataFrame | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(items, awards, award_items) of the winning runs; a repeated item or
    award id keeps its last row."""
    last = last_of_written if wins is None else last_of_id
    items = last(in_winning_run(canon.items, wins).where(F.col("item_id").isNotNull()), "item_id", "item_pos")
    awards_w = in_winning_run(canon.awards, wins).where(F.col("award_id").isNotNull())
    awards = last(awards_w, "award_id", "award_pos")
    award_items = awards_w.select("award_id", F.explode("item_ids").alias("item_id")).where(
        F.col("item_id").isNotNull()).distinct()
    return items, awards, award_items


def latest_candidates(canon: Canonical, wins: DataFrame | None = None) -> Canonical:
    """Each process's winning candidate only, with its children."""
    wins = winning_runs(canon.processes) if wins is None else wins
    return Canonical(**{part.name: in_winning_run(getattr(canon, part.name), wins) for part in fields(canon)})


def latest_of_sources(sources: dict[str, Canonical], workspace: Folder | None = None) -> Canonical:
    """Each process's winning candidate over all sources, given by their keys, with its children.

    With a workspace, the winners are worked out once and not anew for each kind of child. A source
    all of whose candidates win is taken as it is, so that its children need not be looked up."""
    canon = union_all(list(sources.values()))
    if workspace is None:
        return latest_candidates(canon)
    wins = workspace.write("winners", winning_runs(canon.processes))
    replaced = canon.processes.select("source_key", "cand_id").join(wins, F.col("cand_id") == F.col("win_cand"), "left_anti")
    mixed = {row.source_key for row in replaced.select("source_key").distinct().collect()}
    return union_all([latest_candidates(part, wins) if key in mixed else part for key, part in sources.items()])


def dimension(known: DataFrame, kind: str, created: DataFrame) -> DataFrame:
    """Entity dimension: existing entities of the kind, never updated, plus
    the ones created by this load."""
    old = known.where(F.col("entity_kind") == kind).select(
        "entity_id", F.col("entity_id").cast("string").alias("entity_key"), "country_code", "source_system",
        "tax_id", "source_id", "name_normalised",
        F.col("supplier_type") if kind == "supplier" else F.lit(None).cast("string").alias("supplier_type"))
    new = created.select(
        "entity_id", "entity_key", "country_code", "source_system", "tax_id", "source_id", "name_normalised",
        F.col("supplier_type") if "supplier_type" in created.columns else F.lit(None).cast("string").alias(
            "supplier_type"))
    return old.unionByName(new)
