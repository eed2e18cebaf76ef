"""Where a load writes its tables, and the mart built from a folder of
landed tables.

Every stage that several later stages read (parsed records, enriched award
lines, canonical candidates, issues, mart tables) is written once as a
Parquet table and read back. That cuts lineage, so each shared stage runs
exactly once, and a lost executor only recomputes from the last written
table. Tables go to a new folder under `spark.checkpoint.dir`, which Spark
deletes when the application ends.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tendermart.operators.common import Canonical
from tendermart.operators.entities import buyer_mentions, registry_from_known, resolve, supplier_mentions
from tendermart.operators.mart import dimension, in_winning_run, replace_children, upsert_headers, winning_runs
from tendermart.operators.quality import all_issues, quality_status
from tendermart.sources.tables import read_table
from tendermart.storage import PLAIN_VALUES, Workspace, side_by_side


@dataclass
class MartTables:
    canon: Canonical
    processes: DataFrame
    items: DataFrame
    awards: DataFrame
    award_items: DataFrame
    award_suppliers: DataFrame
    process_buyers: DataFrame
    buyers: DataFrame
    suppliers: DataFrame
    issues: DataFrame
    candidates: DataFrame
    buyer_mentions: DataFrame
    supplier_mentions: DataFrame
    buyer_entities: DataFrame
    supplier_entities: DataFrame


def materialise_canonical(ws: Workspace, canon: Canonical) -> Canonical:
    processes, items, awards = side_by_side(
        canon.processes.sparkSession,
        lambda: ws.write("cand_processes", canon.processes),
        lambda: ws.write("cand_items", canon.items),
        lambda: ws.write("cand_awards", canon.awards))
    return Canonical(processes=processes, items=items, awards=awards,
                     buyers=canon.buyers)  # read once, by their mentions


def load_mart(ws: Workspace, canon: Canonical, known_entities: DataFrame, latest: bool = False) -> MartTables:
    """Validate, resolve and upsert canonical candidates into a mart, writing
    every table of the mart. `latest` says that `canon` holds only the winning candidate of each process
    (see `latest_of_sources`), so that the children are not looked up again."""
    canon = materialise_canonical(ws, canon)

    def check() -> tuple[DataFrame, DataFrame]:
        issues = ws.write("issues", all_issues(canon.processes, canon.awards))
        return issues, ws.write("candidates", quality_status(canon.processes, issues))

    def parties(kind: str, mentions: DataFrame, carry: list[str]) -> tuple[DataFrame, DataFrame]:
        found = resolve(mentions, registry_from_known(known_entities, kind), carry,
                        keep=lambda name, df: ws.write(f"{kind}s_{name}", df))
        return ws.write(f"{kind}_mentions", found.mentions), ws.write(f"{kind}_entities", found.entities)

    (issues, cands), (bmen, bent), (smen, sent) = side_by_side(
        ws.spark,
        check,
        lambda: parties("buyer", buyer_mentions(canon.buyers), []),
        lambda: parties("supplier", supplier_mentions(canon.award_suppliers()), ["supplier_type"]))
    wins = None if latest else ws.write("winning_runs", winning_runs(cands))
    items, awards, award_items = replace_children(canon, wins)
    process_buyers = in_winning_run(bmen, wins).select(
        "process_id", F.col("entity_id").alias("buyer_id"), F.col("entity_key").alias("buyer_key")).where(F.col("buyer_id").isNotNull()).distinct()
    award_suppliers = in_winning_run(smen, wins).where(F.col("award_id").isNotNull()).select(
        "award_id", F.col("entity_id").alias("supplier_id"), F.col("entity_key").alias("supplier_key")).where(F.col("supplier_id").isNotNull()).distinct()
    tables = {
        "processes": upsert_headers(cands),
        "items": items,
        "awards": awards,
        "award_items": award_items,
        "award_suppliers": award_suppliers,
        "process_buyers": process_buyers,
        "buyers": dimension(known_entities, "buyer", bent),
        "suppliers": dimension(known_entities, "supplier", sent),
    }
    written = side_by_side(ws.spark, *[partial(ws.write, name, df) for name, df in tables.items()])
    return MartTables(
        canon=canon,
        **dict(zip(tables, written)),
        issues=issues,
        candidates=cands,
        buyer_mentions=bmen,
        supplier_mentions=smen,
        buyer_entities=bent,
        supplier_entities=sent,
    )


_CACHE: dict[tuple, MartTables] = {}
_LOCK = threading.Lock()


def mart_for(spark: SparkSession, base_dir: str, run_period: str = "202412",
             monthly: bool = False) -> MartTables:
    """The mart after loading every configured source landed in `base_dir` (all
    package months as one load or, with `monthly`, as one run each, in order; the
    listing snapshot labelled `run_period`). Built once per Spark application and input folder, then
    read from its written tables."""
    from tendermart.plans.inputs import all_sources

    key = (spark.sparkContext.applicationId, base_dir, run_period, monthly)
    with _LOCK:
        if key not in _CACHE:
            ws = Workspace(spark, "mart", PLAIN_VALUES)
            canon = all_sources(spark, base_dir, run_period, ws, monthly)
            _CACHE[key] = load_mart(ws, canon, read_table(spark, base_dir, "known_entities"), latest=not monthly)
        return _CACHE[key]


# Mart tables in the order a relational database needs them: dimensions
# before the tables whose foreign keys point at them.
PUBLISH_ORDER = ("buyers", "suppliers", "processes", "items", "awards", "award_items", "award_suppliers",
                 "process_buyers")


def flat_columns(df: DataFrame) -> DataFrame:
    """`df` without its struct, array and map columns."""
    return df.select(*[name for name, kind in df.dtypes if not kind.startswith(("struct", "array", "map"))])


def publish_mart(mart: MartTables, url: str, properties: dict[str, str], schema: str = "mart",
                 batch_size: int = 1000, connections: int = 8, mode: str = "overwrite") -> None:
    """Write the finished mart tables to a relational database over JDBC.

    Each table is written by at most `connections` tasks at once (the write
    is coalesced, never shuffled), each inserting in batches of
    `batch_size` rows, so the database sees a bounded number of sessions
    whatever the size of the cluster. Nested columns, which a relational table
    cannot hold, are left out. `properties` carries the driver class and
    credentials."""
    for name in PUBLISH_ORDER:
        df = flat_columns(getattr(mart, name))
        (df.coalesce(connections).write.mode(mode)
         .option("batchsize", str(batch_size)).option("numPartitions", str(connections))
         .jdbc(url, f"{schema}.{name}", properties=properties))
