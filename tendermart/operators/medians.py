"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendermart.storage import Workspace


def exact_medians(df: DataFrame, group_cols: list[str], value_col: str, workspace: Workspace) -> DataFrame:
    """(group_cols, median, size, low, high): the middle value of each group as a double, for an even number of
    values the mean of the middle two, which are `low` and `high` as they stand. Null values don't count; a group
    without others has no row.

    Equal values are counted first. Distinct ones are put in order by ranges, so a large group spans
    many tasks, and the counts of the ranges before give each value its place in the group."""
    values = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, F.col(value_col).alias("_value")).agg(
        F.count("*").alias("_times"))
    order = [*group_cols, "_value"]
    values = workspace.write("values", values.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group_cols]
    parts = values.groupBy(*group_cols, "_part").agg(F.sum("_times").alias("_sum"))
    of_group = Window.partitionBy(*group_cols)
    before = of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(c).alias(f"_{c}") for c in group_cols], F.col("_part").alias("_range"), "_sum",
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"), F.sum("_sum").over(of_group).alias("_size"))
    middle = [F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1]
    # Only ranges that hold a middle value are put in order.
    parts = parts.where((F.col("_before") < middle[1]) & (middle[0] <= F.col("_before") + F.col("_sum")))
    placed = values.join(parts, [F.col("_part") == F.col("_range"), *same])
    upto = Window.partitionBy(*group_cols, "_part").orderBy("_value")
    placed = placed.withColumn("_last", F.col("_before") + F.sum("_times").over(upto))
    holds = [(F.col("_last") - F.col("_times") < place) & (place <= F.col("_last")) for place in middle]
    low, high = (F.max(F.when(hold, F.col("_value"))) for hold in holds)
    return placed.where(holds[0] | holds[1]).groupBy(*group_cols).agg(
        ((low.cast("double") + high.cast("double")) / 2).alias("median"), F.first("_size").alias("size"),
        low.alias("low"), high.alias("high"))
