"""Readers for landed source tables.

Every source column arrives as text. Readers keep the landing position
(`row_pos`) and package month (`period`) untouched and clean text values:
outer white space trimmed and blank turned into null, inner text kept.
Columns a dataset lacks are added as typed nulls so that downstream
operators see one fixed schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.functions.columns import clean_text
from tendermart.model import RELATIONAL_DATASETS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


# Landed tables that grow with the data and carry the per-row work.
GROWING_TABLES = frozenset({"award_lines", "notices", "supplier_registry", "release_records", "listing_pages"})


def spread(df: DataFrame) -> DataFrame:
    """`df`, redistributed over the cluster's cores when its scan yields
    fewer splits than there are cores (few large files that cannot be split,
    such as one-row-group Parquet or compressed text). A scan with enough
    splits is left alone, so no shuffle is added at scale."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def suit_wide_rows(spark: SparkSession) -> None:
    """Settings of the session for tables with many columns and for long texts.

    Java compiles no method of more than 8,000 bytes to machine code, so Spark splits what would
    become longer. Python gets rows by size: 10,000 pages or records at once can take gigabytes.
    Spark reads these settings when a plan runs, so they stay set."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    suit_wide_rows(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(df) if name in GROWING_TABLES else df


def clean_dataset(df: DataFrame, columns: tuple[str, ...], keep: tuple[str, ...] = ("period", "row_pos")) -> DataFrame:
    """Project `columns` as cleaned text (absent ones as null) plus the
    untouched bookkeeping columns that exist."""
    present = set(df.columns)
    out = [clean_text(F.col(c)).alias(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    out += [F.col(k) for k in keep if k in present]
    return df.select(*out)


def relational_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four relational datasets, cleaned. Institutions and the supplier
    registry carry no period: they are present in every package."""
    return {
        name: clean_dataset(read_table(spark, base_dir, name), cols)
        for name, cols in RELATIONAL_DATASETS.items()
    }


def source_config(spark: SparkSession, base_dir: str, source_key: str) -> DataFrame:
    """One catalogue row for a source key."""
    return read_table(spark, base_dir, "source_catalog").where(F.col("source_key") == source_key)


def source_row(spark: SparkSession, base_dir: str, source_key: str):
    """The catalogue row of one source as a Python Row. The catalogue is a
    small fixed configuration table (one row per configured source), so it
    is the one table read to the driver."""
    rows = source_config(spark, base_dir, source_key).limit(2).collect()
    if not rows:
        raise ValueError(f"unknown source {source_key!r}")
    return rows[0]
