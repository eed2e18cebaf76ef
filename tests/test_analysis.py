"""Analyses of the mart, recomputed in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from tendermart.operators.components import linked_groups
from tendermart.operators.medians import exact_medians
from tendermart.plans.jobs import ocds_all_suppliers, ocds_processes, relational_processes
from tendermart.plans.warehouse import mart_for
from tendermart.storage import Workspace
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def words(text: str | None) -> list[str]:
    bare = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M"))
    return re.findall(r"[^\W_]+", bare.lower())


def landed(folder: str, table: str, *columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {', '.join(columns)} FROM '{data_dir(folder)}/{table}.parquet'").fetchall()


def awards_of(spark, folder: str):
    """Awards, the first buyer of each process and the suppliers of each award."""
    mart = mart_for(spark, data_dir(folder))
    buyers, suppliers = {}, defaultdict(set)
    for m in sorted(mart.buyer_mentions.collect(), key=lambda m: m.buyer_pos):
        buyers.setdefault(m.process_id, m.source_id)
    for m in mart.supplier_mentions.collect():
        if m.source_id is not None:
            suppliers[m.award_id].add(m.source_id)
    return mart.awards.collect(), buyers, suppliers


def found(df) -> Counter:
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


def test_one_name_may_link_very_many_ids(spark):
    pick = random.Random(1)
    rows = [(f"{i:06}", "hub") for i in range(5000, 25_000)] + [("007000", "x"), ("000001", "x")]
    chain = pick.sample(range(100_000, 999_999), 60)  # a long chain in no order
    rows += [(str(i), f"c{at + step}") for at, i in enumerate(chain) for step in (0, 1)]
    groups = {r["id"]: r["group"] for r in linked_groups(spark.createDataFrame(rows, "id string, name string"), Workspace(spark, "test")).collect()}
    assert {groups[f"{i:06}"] for i in range(5000, 25_000)} == {"000001"} and {groups[str(i)] for i in chain} == {str(min(chain))}
    assert linked_groups(spark.createDataFrame([], "id string, name string"), Workspace(spark, "test")).isEmpty()


def test_medians_of_large_groups(spark):
    pick = random.Random(2)
    rows = [("hot", None, pick.choice([pick.random(), 0.5])) for _ in range(20_001)]
    rows += [(f"g{i % 40}", "x", pick.random()) for i in range(333)] + [("none", "x", None), ("one", None, -3.0)]
    df = spark.createDataFrame(rows, "a string, b string, v double")
    wanted = defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            wanted[a, b].append(v)
    got = {(r.a, r.b): (r.median, r["size"]) for r in exact_medians(df, ["a", "b"], "v", Workspace(spark, "test")).collect()}
    assert got == {k: (pytest.approx(statistics.median(v)), len(v)) for k, v in wanted.items()}
