"""The canonical record, held as flat DataFrames, and shared plan helpers.

A canonical process is split into a header row and child rows (items,
awards, buyers). Children carry `cand_id`, the id of the candidate record
that produced them, so a later candidate of the same process can replace
them wholesale. Nested arrays appear only where they are bounded by one
award (its item ids and suppliers).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermart.storage import Workspace

# Writes a named stage that is read more than once and gives back the written table.
Keep = Callable[[str, DataFrame], DataFrame]


def not_kept(name: str, df: DataFrame) -> DataFrame:
    """Leaves a stage unwritten, so that it runs each time it is read."""
    return df


def ord_key(a, b=None, c=None):
    """Source order of a candidate within its run, as a sortable struct:
    landing position for files, (fetch time, page, row) for listings."""
    z = F.lit(0).cast("long")
    return F.struct(a.cast("long").alias("a"), (b if b is not None else z).cast("long").alias("b"),
                    (c if c is not None else z).cast("long").alias("c"))


@dataclass
class Canonical:
    processes: DataFrame
    items: DataFrame
    awards: DataFrame
    buyers: DataFrame

    def union(self, other: "Canonical") -> "Canonical":
        return Canonical(**{
            f.name: getattr(self, f.name).unionByName(getattr(other, f.name), allowMissingColumns=True)
            for f in fields(self)
        })

    def tagged(self, source_key: str, country_code: str, source_system: str) -> "Canonical":
        """Stamp the source on child frames (headers already carry it)."""
        lit = [F.lit(source_key).alias("source_key"), F.lit(country_code).alias("country_code"),
               F.lit(source_system).alias("source_system")]
        return Canonical(
            processes=self.processes,
            items=self.items.select("*", *lit),
            awards=self.awards.select("*", *lit),
            buyers=self.buyers.select("*", *lit),
        )

    def award_suppliers(self) -> DataFrame:
        """One row per (award, supplier) in order."""
        return self.awards.select(
            "cand_id", "period", "_cord", "source_key", "country_code", "source_system", "process_id", "award_id",
            "award_pos", F.posexplode("suppliers").alias("supplier_pos", "s"),
        ).select("cand_id", "period", "_cord", "source_key", "country_code", "source_system", "process_id",
                 "award_id", "award_pos", "supplier_pos", "s.*")

    def award_items(self) -> DataFrame:
        return self.awards.select(
            "cand_id", "period", "_cord", "process_id", "award_id", "award_pos", F.explode("item_ids").alias("item_id")
        ).where(F.col("item_id").isNotNull())


def union_all(parts: list[Canonical]) -> Canonical:
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def dense_rank_desc(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "rank") -> DataFrame:
    """Add `out_col`: the dense rank of `value_col` (largest first) within
    each group, as `dense_rank()` over a window would, without holding a
    whole group in one task.

    The distinct (group, value) pairs are range-partitioned and written with
    the number of their partition. Each partition numbers its own pairs, the
    sizes of the partitions before it give its first position, and a rank is
    the position less the group's first one. Rows with a null value get a null
    rank; group keys must not be null."""
    order = [*(F.col(c).asc() for c in group_cols), F.desc(value_col)]
    pairs = df.select(*group_cols, value_col).where(F.col(value_col).isNotNull()).distinct()
    pairs = Workspace(df.sparkSession, "ranks").write(
        "pairs", pairs.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pairs.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy(*order)
    placed = pairs.join(starts, "_part").withColumn("_pos", F.col("_start") + F.row_number().over(inside))
    first = placed.groupBy(*group_cols).agg(F.min("_pos").alias("_first"))
    ranks = placed.join(first, group_cols).select(
        *group_cols, value_col, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(out_col))
    return df.join(ranks, [*group_cols, value_col], "left")
