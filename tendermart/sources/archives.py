"""Period archives: the ZIP packages a portal publishes per source and month.

`scan_zip_members` reads archives with Spark's `binaryFile` source and lists
their members inside the tasks (one archive per row, Arrow batches of rows),
so many archives are read in parallel. `check_dataset_files` then finds, per
archive, the folder that holds every file its source requires.
`extract_members` writes the members of valid archives to a shared folder,
streaming each member from the archive to its file, and
`read_relational_csv` reads one extracted dataset of every archive with
Spark's CSV reader.

Archive paths follow `<folder>/<source_key>/<YYYYMM>.zip`; the source and
month are taken from the path.
"""

from __future__ import annotations

import io
import os
import shutil
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tendermart.functions.columns import clean_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = (
    "archive string, source_key string, period string, member string, directory string, name string, "
    "is_dir boolean, size long, compressed_size long, crc long, error string"
)


def _source_and_period(path: str) -> tuple[str | None, str | None]:
    folder, file = os.path.split(path)
    stem = file[:-4] if file.lower().endswith(".zip") else file
    period = stem if len(stem) == 6 and stem.isdigit() else None
    return (os.path.basename(folder) or None), period


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            source, period = _source_and_period(path)
            base = dict(archive=path, source_key=source, period=period)
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    bad = zf.testzip()
                    if bad is not None:
                        raise zipfile.BadZipFile(f"corrupt member {bad}")
                    if not zf.infolist():
                        out.append(dict(base, member=None, directory=None, name=None, is_dir=None, size=None,
                                        compressed_size=None, crc=None, error=None))
                    for info in zf.infolist():
                        name = info.filename.rstrip("/")
                        directory, leaf = (name.rsplit("/", 1) if "/" in name else ("", name))
                        out.append(dict(base, member=info.filename, directory=directory, name=leaf,
                                        is_dir=info.is_dir(), size=info.file_size,
                                        compressed_size=info.compress_size, crc=info.CRC, error=None))
            except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError) as exc:
                out.append(dict(base, member=None, directory=None, name=None, is_dir=None, size=None,
                                compressed_size=None, crc=None, error=f"invalid archive: {exc}"))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in MEMBER_SCHEMA.split(", ")])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length, content) of every `*.zip` under `folder`, recursively."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true").load(folder).select("path", "length", "content"))


def scan_zip_members(spark: SparkSession, folder: str) -> DataFrame:
    """One row per member of every archive under `folder`; an archive that is
    not a valid ZIP gives one row with `error` set and no member."""
    archives = read_archives(spark, folder)
    return archives.select("path", "content").mapInPandas(_list_members, MEMBER_SCHEMA)


def check_dataset_files(members: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per archive: the folder holding every required file of its source
    (the root first, then the shallowest, then by name), else what is wrong.

    `status` is OK, INVALID_ARCHIVE, MISSING_FILES (no folder holds any
    required name, or some name is in no folder), SPLIT_DIRECTORIES (every
    name exists, but no single folder holds them all) or, for a pattern
    such as `*.json`, MULTIPLE_FILES when all folders together hold more than
    one match. Names compare exactly; a required name may be a `*.ext`
    pattern, matched case-insensitively on the extension."""
    req = catalog.select("source_key", F.explode("required_files").alias("required"))
    files = members.where(F.col("error").isNull() & ~F.col("is_dir")).select("archive", "directory", "name")
    is_pattern = F.col("required").startswith("*.")
    match = F.when(is_pattern, F.lower(F.col("name")).endswith(F.lower(F.substring("required", 2, 1 << 20)))
                   ).otherwise(F.col("name") == F.col("required"))
    arch = members.select("archive", "source_key", "period", "error").groupBy("archive", "source_key", "period").agg(
        F.max("error").alias("error"))
    need = arch.join(req, "source_key")
    hits = need.join(files, "archive").where(match).groupBy("archive", "directory", "required").agg(
        F.count(F.lit(1)).alias("matches"))
    n_required = req.groupBy("source_key").agg(F.count(F.lit(1)).alias("n_required"))
    per_dir = hits.groupBy("archive", "directory").agg(F.count(F.lit(1)).alias("found"))
    several = hits.where(is_pattern).groupBy("archive", "required").agg(F.sum("matches").alias("matches")).groupBy(
        "archive").agg(F.max("matches").alias("max_matches"))
    full = per_dir.join(arch.select("archive", "source_key"), "archive").join(n_required, "source_key").where(
        F.col("found") == F.col("n_required"))
    depth = F.when(F.col("directory") == "", 0).otherwise(F.size(F.split("directory", "/")))
    w = Window.partitionBy("archive").orderBy(depth, "directory")
    chosen = full.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "archive", F.col("directory").alias("dataset_dir"))
    anywhere = hits.select("archive", "required").distinct()
    missing = need.join(anywhere, ["archive", "required"], "left_anti").groupBy("archive").agg(
        F.array_sort(F.collect_list("required")).alias("missing_files"))
    out = arch.join(chosen, "archive", "left").join(missing, "archive", "left").join(several, "archive", "left")
    status = (
        F.when(F.col("error").isNotNull(), F.lit("INVALID_ARCHIVE"))
        .when(F.col("missing_files").isNotNull(), F.lit("MISSING_FILES"))
        .when(F.col("dataset_dir").isNull(), F.lit("SPLIT_DIRECTORIES"))
        .when(F.col("max_matches") > 1, F.lit("MULTIPLE_FILES"))
        .otherwise(F.lit("OK"))
    )
    return out.select("archive", "source_key", "period", status.alias("status"),
                      F.when(status == "OK", F.col("dataset_dir")).alias("dataset_dir"),
                      F.when(F.col("error").isNull(), F.coalesce("missing_files", F.array().cast("array<string>")))
                      .otherwise(F.array().cast("array<string>")).alias("missing_files"),
                      "error")


def _extract(out_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content, wanted in zip(batch["path"], batch["content"], batch["members"]):
                source, period = _source_and_period(path)
                target = os.path.join(out_dir, f"source_key={source}", f"period={period}")
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in wanted:
                        dest = os.path.join(target, os.path.basename(member))
                        os.makedirs(target, exist_ok=True)
                        with zf.open(member) as src, open(dest, "wb") as dst:
                            shutil.copyfileobj(src, dst, 1 << 20)
                        rows.append((path, member, dest))
            yield pd.DataFrame(rows, columns=["archive", "member", "extracted_path"])
    return run


def extract_members(spark: SparkSession, folder: str, checked: DataFrame, out_dir: str) -> DataFrame:
    """Write the required members of every OK archive to
    `out_dir/source_key=<s>/period=<p>/<name>` and return (archive, member,
    extracted_path). Each task streams the members of its archives."""
    members = scan_zip_members(spark, folder).where(F.col("error").isNull() & ~F.col("is_dir"))
    ok = checked.where(F.col("status") == "OK").select("archive", "dataset_dir")
    chosen = members.join(ok, "archive").where(F.col("directory") == F.col("dataset_dir")).groupBy(
        "archive").agg(F.collect_list("member").alias("members"))
    archives = read_archives(spark, folder).join(chosen, F.col("path") == F.col("archive")).select(
        "path", "content", "members")
    return archives.mapInPandas(_extract(out_dir), "archive string, member string, extracted_path string")


def read_relational_csv(spark: SparkSession, extracted_dir: str, file_name: str, columns: tuple[str, ...],
                        delimiter: str | None = ";") -> DataFrame:
    """One dataset of every extracted archive as text: headers and values
    trimmed, blank as null, a byte-order mark dropped, absent columns added
    as null. `source_key` and `period` come from the folder names."""
    raw = (spark.read.option("header", "true").option("sep", delimiter or ";").option("multiLine", "true")
           .option("escape", '"').option("encoding", "UTF-8").option("pathGlobFilter", file_name)
           .option("inferSchema", "false").csv(extracted_dir))
    renamed = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    present = set(renamed.columns)
    cols = [clean_text(F.col(f"`{c}`")).alias(c) if c in present else F.lit(None).cast("string").alias(c)
            for c in columns]
    return renamed.select(*cols, F.col("source_key").cast("string"), F.col("period").cast("string"))
