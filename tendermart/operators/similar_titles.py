"""Pairs of titles that share most of their words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.storage import Workspace


def similar_titles(titles: DataFrame, group_cols: list[str], similarity: float, workspace: Workspace) -> DataFrame:
    """(group_cols, asked_title, title): for each title marked `asked`, those of its group, itself included,
    with at least `similarity` (above 0) of the words of either in common.

    `titles` has one row per group and title, its distinct words joined by spaces. Two titles this much alike
    share one of their rarest words, so only titles that do are compared."""
    own = [*group_cols, "title"]
    words = workspace.write("words", titles.withColumn("word", F.explode(F.split("title", " "))))
    known = workspace.write("known", words.groupBy(*group_cols, "word").agg(F.count("*").alias("holding")))
    rarest_first = F.array_sort(F.collect_list(F.struct("holding", "word")))
    kept = F.size("words") - F.ceil(F.size("words") * similarity - 1e-9) + 1
    rare = workspace.write("rare", words.join(known, [*group_cols, "word"]).groupBy(*own, "asked").agg(rarest_first.alias("words")).select(
        *own, "asked", F.size("words").alias("length"), F.explode(F.slice("words.word", F.lit(1), kept.cast("int"))).alias("word")))
    asked = rare.where("asked").select(*group_cols, "word", F.col("title").alias("asked_title"), F.col("length").alias("asked_length"))
    lengths = F.least("length", "asked_length") / F.greatest("length", "asked_length")
    pairs = asked.join(rare, [*group_cols, "word"]).where(lengths >= similarity).select(*group_cols, "asked_title", "title").distinct()
    both = [F.split(name, " ") for name in ("asked_title", "title")]
    return pairs.where(F.size(F.array_intersect(*both)) / F.size(F.array_union(*both)) >= similarity)
