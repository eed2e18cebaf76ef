"""Groups of ids that are linked through shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.storage import Workspace


def linked_groups(names: DataFrame, workspace: Workspace) -> DataFrame:
    """(id, group): for each id of `names` (id, name), the smallest id it reaches through any number
    of shared names.

    Ids are linked to names and never to each other, so a name that very many ids share costs one
    row for each. Every id points at a smaller one of its group, at first at itself. In each round,
    a name tells its ids the smallest target's target among them; each id, and the one it points at,
    take over what is smaller. Paths halve at least, so the rounds grow with the logarithm of the
    longest chain."""
    names = workspace.write("names", names.select("id", "name").distinct())
    groups = workspace.write("groups-0", names.select("id", F.col("id").alias("group")).distinct())
    step = 0
    while True:
        ends = groups.select(F.col("id").alias("group"), F.col("group").alias("end"))
        ahead = workspace.write(f"ends-{step}", groups.join(ends, "group"))
        heard = names.join(ahead.select("id", "end"), "id").groupBy("name").agg(F.min("end").alias("least"))
        least = names.join(heard, "name").groupBy("id").agg(F.min("least").alias("least"))
        told = ahead.join(least, "id")
        found = told.select("id", "least").union(told.select("group", "least")).union(ahead.select("id", "end"))
        step += 1
        after = workspace.write(f"groups-{step}", found.toDF("id", "group").groupBy("id").agg(F.min("group").alias("group")))
        if after.join(groups, ["id", "group"], "left_anti").isEmpty():
            return after
        groups = after
