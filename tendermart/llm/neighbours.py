"""Approximate nearest neighbours on shifted space-filling curves.

Vectors are projected at random to a few dimensions and put in order along a Hilbert
curve, several times with other projections and shifts. Spark range-partitions each
curve into blocks. A query looks at the blocks around its own place on every curve;
what it finds there is ranked by the exact measure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendermart.llm.hilbert import hilbert_keys
from tendermart.sources.tables import table_path
from tendermart.storage import Workspace

NEIGHBOURS = 20
CURVES = 6
DIMENSIONS = 3
BITS = 20
# Share of a curve that a query looks at. Vectors without any structure need this much
# for a recall above 0.9; clustered ones do with far less.
WINDOW = 0.3
# Vectors in a block.
BLOCK_ROWS = 4096
SEED = 11


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def curve_keys(vectors: np.ndarray, longest: float, curves: int = CURVES) -> np.ndarray:
    """Places on each curve, (vectors, curves).

    One more component lifts every vector to the length of the longest, so that a large
    inner product means a small distance. Each projection is shifted by its own offset
    before it is cut into cells, so cell borders lie elsewhere on every curve.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    lifted = np.c_[vectors, np.sqrt(np.maximum(0, longest**2 - lengths**2))] / longest
    random = np.random.default_rng(SEED)
    keys = []
    for _ in range(curves):
        axes = np.linalg.qr(random.normal(size=(lifted.shape[1], DIMENSIONS)))[0]
        place = lifted @ axes * np.sqrt(lifted.shape[1]) + random.uniform(-0.25, 0.25, axes.shape[1])
        cells = (1 << BITS) / (1 + np.exp(-1.702 * place))  # about even cells for projected directions
        keys.append(hilbert_keys(np.minimum(cells.astype(np.int64), (1 << BITS) - 1), BITS))
    return np.stack(keys, axis=1)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k largest inner products of each query in a block, ties to smaller ids."""
    found = []
    for start in range(0, len(queries), 256):
        products = queries[start:start + 256] @ vectors.T
        for query_id, query, row in zip(query_ids[start:], queries[start:], products):
            row = np.where(ids == query_id, -np.inf, row)
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= least - 1e-9 * abs(least)) & (row > -np.inf)) if len(row) > k else np.flatnonzero(row > -np.inf)
            exact = (vectors[near] * query).sum(axis=1)  # the same for equal vectors wherever they stand
            order = np.lexsort((ids[near], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, workspace: Workspace, k: int = NEIGHBOURS, curves: int = CURVES,
            window: float = WINDOW) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` vectors with the largest inner product
    found for each row of `vectors` (vec_id, embedding) where `is_query` holds.

    A query is not its own neighbour. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows without vec_id; repeated rows count
    once. Of identical vectors only the k + 1 with the smallest ids are kept as
    candidates, since no others can be among the nearest k.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", vector.alias("vector"), is_query.alias("asks"))
    rows = rows.where(_usable(F.col("vector"))).distinct()
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = workspace.write("vectors", rows.withColumn("held", copy <= k + 1).where("held OR asks"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not count:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    @F.pandas_udf("array<long>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(curve_keys(np.stack(batch), longest, curves)))

    blocks = -(-count // BLOCK_ROWS)
    keyed = rows.select("*", F.posexplode(places("vector")).alias("curve", "key"))
    placed = (keyed.repartitionByRange(blocks * curves, "curve", "key", "vec_id")
              .withColumn("block", F.spark_partition_id()))
    placed = workspace.write("curves", placed)
    reach = int(np.ceil(window * blocks / 2))
    held = placed.where("held").select("curve", "block", "vec_id", "vector")
    around = F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach))
    asked = placed.where("asks").select("curve", around.alias("block"), "vec_id", "vector")

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(queries["vec_id"].to_numpy(), np.stack(queries["vector"]),
                     block["vec_id"].to_numpy(), np.stack(block["vector"]), k)

    found = asked.groupBy("curve", "block").cogroup(held.groupBy("curve", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 20 == 0, Workspace(spark, "neighbours"))
