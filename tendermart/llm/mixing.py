"""Mixing sources to target weights by entropy balancing.

Of all ways to repeat or thin out documents that give each source its target of
words, the mix takes the one nearest to the corpus in relative entropy. That
problem's dual has one variable per source, which tilts the rates of its documents
exponentially; Newton iterations over the sources' pre-aggregated words solve it.
The rates are then rounded into copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendermart.sources.tables import table_path
from tendermart.storage import Workspace

MAX_COPIES = 2
# Weights of the sources in order, repeating, and the mix's size as a share of the corpus.
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
# Newton steps stop when every source is this near its target, relatively.
TOLERANCE = 1e-9
MAX_STEPS = 50


def count_words(text: Column | str) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   cap: float = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    The sources in code point order, null last, share `share` of all words by weight.
    None gets more than `cap` times its own; what is above goes to the others by
    weight. Filled in the order of words per weight, the capped sources come first, so
    running sums find the level at which the rest share what is left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(cap)
    rows = totals.withColumn("weight", weight).withColumn("full", full)
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    level = rows.withColumn("level", left / F.sum("weight").over(after))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))).over(everything)
    capped = F.least("full", F.coalesce(F.col("open_level") * F.col("weight"), "full"))
    return level.withColumn("open_level", open_level).select("source", "source_size", capped.alias("target"))


def _rate(prior: Column | str, tilt: Column | str, cap: float) -> Column:
    return F.least(F.lit(float(cap)), F.col(prior) * F.exp(tilt))


def balance_rates(sizes: DataFrame, targets: DataFrame, workspace: Workspace, cap: float = MAX_COPIES) -> DataFrame:
    """(source, tilt): the dual solution for rows (source, prior, size).

    A document's rate is its prior times exp(tilt), at most `cap`. Each step sums the
    words that the current tilts give and those still free to grow, per source, from
    one row per source and prior. It moves a tilt by the gap in log words over that
    slope, which never overshoots after the first step.
    """
    words = workspace.write("words", sizes.groupBy("source", "prior").agg(F.sum("size").alias("size")))
    tilts = workspace.write("tilts-0", targets.select("source", "target", F.lit(0.0).alias("tilt")))
    for step in range(1, MAX_STEPS + 1):
        rate = _rate("prior", "tilt", cap)
        given = F.sum(F.col("size") * rate)
        free = F.sum(F.when(rate < cap, F.col("size") * rate).otherwise(0.0))
        current = (words.join(tilts, words["source"].eqNullSafe(tilts["source"])).drop(words["source"])
                   .groupBy("source", "target", "tilt").agg(given.alias("given"), free.alias("free")))
        gap = F.log("target") - F.log("given")
        moved = (F.col("given") > 0) & (F.col("target") > 0) & (F.abs(gap) > TOLERANCE)
        slope = F.when(F.col("free") > 0, F.col("free")).otherwise(F.when(gap < 0, F.col("given")))
        move = F.coalesce(F.when(moved, gap * F.col("given") / slope), F.lit(0.0))
        tilts = workspace.write(f"tilts-{step}", current.select("source", "target", (F.col("tilt") + move).alias("tilt"),
                                                                (move != 0).alias("moved")))
        if tilts.where("moved").isEmpty():
            break
    return tilts.select("source", "tilt")


def mix(docs: DataFrame, targets: DataFrame, workspace: Workspace, cap: int = MAX_COPIES) -> DataFrame:
    """Add source_size, target and taken, the words that the mix takes of a document, to
    rows (doc_id, source, size, prior).

    The hash of a document decides whether its rate is rounded up or down to copies. The
    words that a source is then short of are taken from its documents in hash order, and
    those too many are given back, so one document at the edge may be cut. Rows that are
    alike get the same copies. A source without words takes none.
    """
    tilts = balance_rates(docs, targets, workspace, cap)
    goals = targets.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    goals = workspace.write("goals", goals.withColumnRenamed("source", "s"))
    chance = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) / float(1 << 40)
    rows = docs.join(goals, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rows = workspace.write("copies", rows.withColumn(
        "copies", F.floor(_rate("prior", "tilt", cap) + chance)).withColumn(
        "copies", F.least("copies", F.lit(cap)) * F.col("size")))
    # Of n rows, a task orders about the square root of n, and as many parts of a source follow each other.
    parts = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("size", "doc_id"), F.lit(parts)))
    sums = rows.groupBy("source", "part").agg(F.sum("copies").alias("copies"), F.sum("size").alias("size"),
                                              F.first("target").alias("target"))
    source = Window.partitionBy("source")
    before = source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         (F.round("target") - F.sum("copies").over(source)).cast("long").alias("short"),
                         F.coalesce(F.sum("copies").over(before), F.lit(0)).alias("copies_before"),
                         F.coalesce(F.sum("size").over(before), F.lit(0)).alias("size_before"))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).drop("s", "p")
    inside = (Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    taken_before = F.col("copies_before") + F.coalesce(F.sum("copies").over(inside), F.lit(0))
    room_before = cap * (F.col("size_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))) - taken_before
    rows = rows.withColumns({"taken_before": taken_before, "room_before": room_before})
    added = F.greatest(F.lit(0), F.least(F.col("short") - F.col("room_before"), cap * F.col("size") - F.col("copies")))
    removed = F.greatest(F.lit(0), F.least(-F.col("short") - F.col("taken_before"), F.col("copies")))
    taken = F.col("copies") + F.when(F.col("short") > 0, added).otherwise(-removed)
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    workspace = Workspace(spark, "mixing")
    sizes = workspace.write("sizes", docs.select("doc_id", "source", count_words("text").alias("size"), F.lit(1.0).alias("prior")))
    return mix(sizes, workspace.write("targets", source_targets(sizes)), workspace).drop("source")


def mixed_documents(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """The mix itself: each row of `docs` as often as the mix takes it, always whole. Where
    the mix takes a source's last document in part, the nearer number of copies is taken,
    so a source may miss its target by half a document. Rows with equal doc_id, source and
    number of words get the same copies."""
    key = ["doc_id", "source", "size"]
    sized = docs.withColumn("size", count_words("text"))
    sizes = workspace.write("sizes", sized.select(*key, F.lit(1.0).alias("prior")))
    mixed = mix(sizes, workspace.write("targets", source_targets(sizes)), workspace)
    mixed = mixed.groupBy(*key).agg(F.min("taken").alias("taken")).where("taken > 0")
    taken = mixed.select(*(F.col(name).alias(f"_{name}") for name in key), F.col("taken").alias("_taken"))
    rows = sized.join(taken, (F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
                              & (F.col("size") == F.col("_size"))))
    copies = F.floor(F.col("_taken") / F.col("size") + 0.5).cast("int")
    rows = rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
    return rows.select(docs.columns)
