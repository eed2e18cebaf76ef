"""Assemble canonical candidates for every configured source from a folder of
landed tables.

Routing of landed tables to catalogue sources:

* relational sources read `award_lines`, `notices`, `institutions` and
  `supplier_registry`;
* the OCDS source `ocds_source` (by default the first OCDS source in catalogue
  order) reads `release_records`, which carry no source column;
* a listing source reads the `listing_pages` whose URL starts with its URL
  template.

All package months of a historical source are one load, in which a process has
all its award lines and its last notice. Loaded month by month instead, each
month is a run that replaces what earlier ones wrote. A current-state listing
source is one snapshot run labelled `run_period`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.operators.common import Canonical, not_kept, union_all
from tendermart.operators.listing import ListingSource, listing_rows_parsed, normalise_listing
from tendermart.operators.mart import latest_of_sources
from tendermart.operators.ocds import ReleaseSource, normalise_releases
from tendermart.operators.relational import RelationalSource, dedupe_lookups, normalise_relational, prepare_lines
from tendermart.sources.listings import extract_listing_rows
from tendermart.sources.releases import parse_records, usable_releases
from tendermart.sources.tables import read_table, relational_tables
from tendermart.storage import side_by_side


def catalog_rows(spark: SparkSession, base_dir: str) -> list:
    """The source catalogue, a small fixed configuration table."""
    return read_table(spark, base_dir, "source_catalog").orderBy("sort_order", "source_key").collect()


def status_map_literal(entries) -> "F.Column":
    if not entries:
        return F.array().cast("array<struct<source_text:string,status:string>>")
    return F.array(*[F.struct(F.lit(e["source_text"]).alias("source_text"), F.lit(e["status"]).alias("status"))
                     for e in entries])


def listing_pages_for(pages: DataFrame, url_template: str) -> DataFrame:
    return pages.where(F.col("url").startswith(url_template))


def _of_periods(df: DataFrame, periods: list[str] | None) -> DataFrame:
    """The rows of some package months; registries without a month belong to all."""
    return df if periods is None or "period" not in df.columns else df.where(F.col("period").isin(periods))


def default_run_month(spark: SparkSession) -> str:
    """Current month as YYYYMM, the default label of a snapshot run."""
    return spark.range(1).select(F.date_format(F.current_date(), "yyyyMM")).first()[0]


def source_canonical(spark: SparkSession, base_dir: str, row, ocds_source: str | None = None,
                     run_period: str | None = None, ws=None, monthly: bool = False,
                     periods: list[str] | None = None) -> Canonical | None:
    """Canonical candidates of one catalogue source, or None when no landed
    table belongs to it. `periods` limits a historical source to the lines, notices
    and records of these package months. With a workspace `ws`, the per-row stage each shape
    shares between its frames (prepared lines, parsed records, parsed
    listing rows) and its process headers are written once and read back."""
    shape = row["shape"]
    keep = (lambda name, df: ws.write(f"{row['source_key']}_{name}", df)) if ws is not None else not_kept
    if shape == "relational":
        src = RelationalSource.from_row(row)
        tables = {name: _of_periods(df, periods) for name, df in relational_tables(spark, base_dir).items()}
        lookups = dedupe_lookups(tables)
        lookups["notices"] = keep("notices", lookups["notices"])
        lines = keep("lines", prepare_lines(tables, src, monthly, lookups))
        return normalise_relational(tables, src, monthly, lookups, lines, keep)
    if shape == "ocds":
        if ocds_source is not None and row["source_key"] != ocds_source:
            return None
        parsed = keep("records", usable_releases(parse_records(_of_periods(
            read_table(spark, base_dir, "release_records"), periods))))
        return normalise_releases(parsed, ReleaseSource.from_row(row), keep)
    if shape == "listing":
        pages = listing_pages_for(read_table(spark, base_dir, "listing_pages"), row["url_template"])
        rows = keep("rows", listing_rows_parsed(extract_listing_rows(pages)))
        period = run_period or default_run_month(spark)
        return normalise_listing(rows, pages, ListingSource.from_row(row), status_map_literal(row["status_map"]),
                                 period, keep)
    raise ValueError(f"unknown source shape {shape!r}")


def all_sources(spark: SparkSession, base_dir: str, run_period: str | None = None, ws=None,
                monthly: bool = False) -> Canonical:
    """Canonical candidates of every configured source, one schema. By default all
    periods are one load with one candidate per process; with `monthly`, each
    package month is a run of its own."""
    rows = catalog_rows(spark, base_dir)
    ocds = [r["source_key"] for r in rows if r["shape"] == "ocds"]
    found = side_by_side(spark, *[
        partial(source_canonical, spark, base_dir, r, ocds[0] if ocds else None, run_period, ws, monthly) for r in rows])
    parts = {r["source_key"]: part for r, part in zip(rows, found) if part is not None}
    return union_all(list(parts.values())) if monthly else latest_of_sources(parts, ws)
