"""Shards of nearly equal bytes, with equal texts kept together.

Karmarkar-Karp differencing: every item starts as a partition of its own, with its
bytes in one of the shards and none in the others. The two partitions with the
largest spread are combined in opposite order, the fullest shard of one with the
emptiest of the other, until one partition is left. Spark first reduces the texts
to a bounded number of items: large groups of equal texts stand alone, and small
ones are bundled by hash.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendermart.sources.tables import table_path
from tendermart.storage import Workspace

SHARDS = 40
# Bytes that each row takes besides its text.
ROW_BYTES = 16
# Bundles of small groups per shard. A group larger than a mean bundle stands alone,
# so there are at most twice as many items, whatever the size of the data.
BUNDLES_PER_SHARD = 250
# Rows that are numbered by one task.
NUMBERED_ROWS = 100_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by Karmarkar-Karp differencing."""
    heap = []
    for item, size in enumerate(sizes):
        sums = [0] * (shards - 1) + [size]
        heap.append((-size, item, sums, [None] * (shards - 1) + [item]))
    heapq.heapify(heap)
    # A shard's items form a binary tree, so combining two shards costs one node.
    while len(heap) > 1:
        _, order, sums, items = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        both = [(a + b, i, (left, right) if left is not None and right is not None else right if left is None else left)
                for i, (a, b, left, right) in enumerate(zip(sums, reversed(other), items, reversed(more)))]
        both.sort(key=lambda shard: shard[:2])
        sums = [total for total, _, _ in both]
        heapq.heappush(heap, (sums[0] - sums[-1], order, sums, [tree for _, _, tree in both]))
    found = [0] * len(sizes)
    for shard, tree in enumerate(heap[0][3] if heap else []):
        trees = [] if tree is None else [tree]
        while trees:
            node = trees.pop()
            if isinstance(node, tuple):
                trees += node
            else:
                found[node] = shard
    return found


def balance_bytes(rows: DataFrame, workspace: Workspace, shards: int = SHARDS) -> DataFrame:
    """Add `shard` to `rows` (text_hash, size, ...): rows with equal text_hash share
    one, and the sums of `size` are nearly equal. Only a group larger than a whole
    shard leaves its own shard fuller than the rest."""
    groups = workspace.write("groups", rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")))
    bundles = shards * BUNDLES_PER_SHARD
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    alone = F.col("bytes") * bundles > total
    bundle = F.pmod(F.xxhash64("text_hash"), F.lit(bundles))
    items = (groups.withColumns({"alone": alone, "item": F.when(alone, F.col("text_hash")).otherwise(bundle)})
             .groupBy("alone", "item").agg(F.sum("bytes").alias("bytes")).collect())
    items.sort(key=lambda item: (item.bytes, item.alone, item["item"]))
    placed = [(item.alone, item["item"], shard)
              for item, shard in zip(items, difference([item.bytes for item in items], shards))]
    placed = rows.sparkSession.createDataFrame(placed, "alone boolean, item long, shard int")
    large = placed.where("alone").select(F.col("item").alias("text_hash"), F.col("shard").alias("own"))
    small = placed.where("NOT alone").select(F.col("item").alias("bundle"), F.col("shard").alias("shared"))
    return (rows.withColumn("bundle", bundle).join(F.broadcast(large), "text_hash", "left")
            .join(F.broadcast(small), "bundle", "left")
            .withColumn("shard", F.coalesce("own", "shared")).drop("bundle", "own", "shared"))


def number_slots(rows: DataFrame, order: list[str], workspace: Workspace) -> DataFrame:
    """Add `slot`: positions from 0 without gaps within each shard. A shard's rows are
    numbered in parts, by hash, and the sizes of the parts before give each its start."""
    rows = workspace.write("sharded", rows)
    parts = max(1, rows.count() // NUMBERED_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*order))
    return (rows.withColumn("own", own).join(starts, ["shard", "part"])
            .withColumn("slot", (F.col("start") + F.col("own") - 1).cast("long")).drop("part", "own", "start"))


def shard_documents(docs: DataFrame, workspace: Workspace, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of `docs` (doc_id, text).
    A null text takes the bytes of an empty one; repeated rows each get a slot."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = balance_bytes(rows, workspace, shards)
    return number_slots(placed, ["doc_id", "text_hash"], workspace).drop("text_hash")


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    placed = shard_documents(docs, Workspace(spark, "sharding"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
