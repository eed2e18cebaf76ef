"""The distributed dense rank against Spark's window `dense_rank`."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tendermart.operators.common import dense_rank_desc
from tendermart.plans.reports import spend_ranking
from tests.conftest import data_dir


def _window_rank(df, groups, value):
    w = Window.partitionBy(*groups).orderBy(F.desc(value))
    return df.withColumn("rank", F.when(F.col(value).isNotNull(), F.dense_rank().over(w)).cast("int"))


def test_dense_rank_matches_window_rank_with_ties_and_nulls(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["A", "B", "C"]), f"k{i}", None if i % 17 == 0 else Decimal(rng.randint(-5, 40)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k string, v decimal(38,6)").repartition(5)
    got = sorted(tuple(r) for r in dense_rank_desc(df, ["g"], "v").select("g", "k", "v", "rank").collect())
    want = sorted(tuple(r) for r in _window_rank(df, ["g"], "v").select("g", "k", "v", "rank").collect())
    assert got == want


def test_spend_ranking_ranks_like_a_window(spark):
    got = spend_ranking(spark, data_dir("sf0.001"))
    want = _window_rank(got.drop("rank"), ["party_kind", "currency_code"], "total_awarded")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
